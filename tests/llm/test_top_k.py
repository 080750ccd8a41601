import random

import pytest
from pyspark.sql.functions import col

from layerlake.llm.top_k import quantize_vector, top_k_inner_products
from tests.llm.support import table, with_conflicting_columns
from tests.support import values

SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vec)), vec_id)
            for vec_id, vec in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def search(spark, queries, candidates, k, **options):
    input_dfs = (
        with_conflicting_columns(table(spark, rows, SCHEMA))
        for rows in (queries, candidates)
    )
    return values(top_k_inner_products(*input_dfs, k, skip_own_id=True, **options))


@pytest.mark.parametrize(
    ("lists", "spread"), [(1, 1000), (2, 1), (3, 1000), (9, 1 << 29)]
)
def test_matches_brute_force_with_ties_and_skew(spark, lists, spread):
    rng = random.Random(lists)
    rows = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(7)])
        for vec_id in range(-50, 250)
    ]
    rows = [(vec_id, rows[0][1] if vec_id % 3 == 0 else vec) for vec_id, vec in rows]
    assert search(spark, rows[::4], rows, 5, lists=lists, block_rows=40) == brute_force(
        rows[::4], rows, 5
    )


def test_handles_negative_score_thresholds(spark):
    candidates = [(vec_id, [-vec_id, -1 - vec_id % 7]) for vec_id in range(1, 60)]
    assert search(spark, [(0, [3, 5])], candidates, 4, block_rows=9) == brute_force(
        [(0, [3, 5])], candidates, 4
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid = [(1, [1, 2]), (2, [3]), (3, []), (4, [2, 2, 9])]
    edge_cases = [(None, [5, 5]), (5, None), (6, [1, None]), (1, [1, 2]), (4, [0, 0])]
    assert search(spark, valid + edge_cases, valid + edge_cases, 10) == brute_force(
        valid, valid, 10
    )
    assert search(spark, valid, [], 3) == search(spark, [], valid, 3) == []


def test_clamps_scores_to_long_range(spark):
    rows = [(1, [1 << 62]), (2, [1 << 62]), (3, [-(1 << 62)])]
    assert search(spark, rows[:1], rows, 2) == [
        (1, 1, 2, (1 << 63) - 1),
        (1, 2, 3, -(1 << 63)),
    ]


def test_quantize_vector_floors_and_rejects_non_finite_values(spark):
    rows = [
        ([0.5, -0.0001],),
        ([float("nan")],),
        ([float("-inf")],),
        ([1.0, None],),
        (None,),
    ]
    result_df = table(spark, rows, "embedding array<float>").select(
        quantize_vector(col("embedding"))
    )
    assert [row[0] for row in result_df.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
    ]
