import random
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerlake.llm import queries
from layerlake.llm.knapsack import fit_budget, solve_bounded_knapsack
from layerlake.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import values


def create_corpus_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, source string")
    )


def test_knapsack_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        lengths, counts = np.array(rng.sample(range(1, 60), 4)), np.array(
            rng.choices(range(6), k=4)
        )
        budget = rng.randint(0, int(lengths @ counts))
        totals = {
            int(lengths @ choice)
            for choice in product(*[range(count + 1) for count in counts])
        }
        selected_counts = solve_bounded_knapsack(lengths, counts, budget)
        assert (selected_counts <= counts).all()
        assert lengths @ selected_counts == min(
            totals, key=lambda total: (abs(total - budget), total)
        )


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.random.default_rng(0).permutation(20_000) + 1
    counts = 10**9 // lengths
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget)
    assert (
        lengths @ selected_counts == budget
        and selected_counts / counts == pytest.approx(1 / 3, abs=0.001)
    )


@pytest.mark.parametrize(
    ("budget", "taken"), [(0, 0), (40_000, 0), (90_000, 1), (100_000, 1)]
)
def test_selects_long_document_only_if_closer_to_budget(budget, taken):
    assert fit_budget(np.array([100_000]), np.array([1]), budget).tolist() == [taken]


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 60, "é": 500, None: 430}
    rows = [
        (None, "word", source) for source, size in sizes.items() for _ in range(size)
    ]
    rows = [(doc_id, *row[1:]) for doc_id, row in enumerate(rows)]
    plan = plan_mix(create_corpus_df(spark, rows), MixConfig(cyclic_weights((5, 2, 1))))
    assert values(
        plan.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    ) == [
        (None, 430, pytest.approx(790 * 5 / 6), 658),
        ("B", 10, 30.0, 30),
        ("a", 60, 180.0, 180),
        ("é", 500, pytest.approx(790 / 6), 132),
    ]


def test_sample_sources_meet_their_targets(spark, data_dir):
    plan = queries.source_mix(spark, str(data_dir / "sf0.1"))
    assert all(
        abs(actual - target) <= 0.5
        for _, target, actual in values(plan.groupBy("source", "target").sum("taken"))
    )
    assert plan.filter("taken > 3 * size OR taken != copies * size").isEmpty()


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = create_corpus_df(
        spark, [(doc_id, "w " * (1 + doc_id % 3), "s") for doc_id in range(600)]
    )
    config = MixConfig(named_weights({"s": 1}), budget_share=0.5)
    baseline = values(plan_mix(docs, config), "doc_id", "taken")
    assert sum(sampled_size for _, sampled_size in baseline) == 600
    assert baseline == values(plan_mix(docs.repartition(5), config), "doc_id", "taken")
    assert baseline != values(
        plan_mix(docs, replace(config, seed=1)), "doc_id", "taken"
    )


def test_handles_edge_cases(spark):
    rows = [
        (None, "a b", None),
        (None, "a b", None),
        (1, None, None),
        (2, " ", "blank"),
    ]
    rows += [(3, "w " * 300_000, "unwanted")]
    docs = create_corpus_df(spark, rows)
    config = MixConfig(named_weights({None: 1, "blank": 1}))
    assert values(plan_mix(docs, config), "doc_id", "size", "target", "taken") == [
        (None, 2, 12.0, 6),
        (None, 2, 12.0, 6),
        (1, 0, 12.0, 0),
        (2, 0, 0.0, 0),
        (3, 300_000, 0.0, 0),
    ]
    assert Counter(values(mix_documents(docs, config))) == {values(docs)[0]: 6}
    assert (
        plan_mix(create_corpus_df(spark, []), queries.SOURCE_MIX_CONFIG).collect() == []
    )
