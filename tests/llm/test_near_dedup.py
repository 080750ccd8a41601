import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerlake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from layerlake.llm.shingles import fast_sketch
from layerlake.llm.tiles import verified_links
from tests.llm.support import create_documents_df, generate_words
from tests.support import values

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force(texts, shingle_size):
    shingles = []
    for words in (text.encode().lower().split() for text in texts):
        shingles.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    components = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((components[left], components[right]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in enumerate(components)
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(2), SimilarityConfig(5, block_bytes=50_000)]
)
def test_matches_brute_force_on_clusters_near_threshold(spark, similarity):
    rng = random.Random(similarity.shingle_words)
    texts = []
    for cluster_size in (150, 40, 12, 5, 4, 3, 3, 3, 2, 2, 2):
        original = generate_words(rng, 25 * similarity.shingle_words)
        for _ in range(cluster_size):
            words = list(original)
            for _ in range(rng.randrange(1, 5)):
                words[rng.randrange(len(words))] = rng.choice(["x", "X", "y"])
            texts.append(rng.choice([" ", "\t\n"]).join(words))
    chain_words = generate_words(rng, 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    rng.shuffle(texts)
    result = find_near_duplicates(
        create_documents_df(spark, enumerate(texts)), similarity
    )
    assert values(result, *COLUMNS) == brute_force(texts, similarity.shingle_words)


def test_long_shared_passage_avoids_all_pairs_comparison(spark, monkeypatch):
    rng, candidate_counts = random.Random(0), []
    passage = generate_words(rng, 100)
    texts = [
        " ".join(passage + generate_words(rng, rng.randint(13, 30))) for _ in range(900)
    ]
    texts += [f"{text} more" for text in texts[::30]] + [
        " ".join(passage + generate_words(rng, 11)) for _ in range(3)
    ]

    def verified_links_spy(members, *args):
        candidate_counts.append(members.agg(F.sum("rows")).first()[0])
        return verified_links(members, *args)

    monkeypatch.setattr("layerlake.llm.tiles.verified_links", verified_links_spy)
    result = find_near_duplicates(
        create_documents_df(spark, enumerate(texts)),
        SimilarityConfig(2, block_bytes=100_000),
    )
    assert values(result, *COLUMNS) == brute_force(texts, 2)
    assert candidate_counts[-1] < 3 * len(texts)


@pytest.mark.parametrize("union", [5, 50, 5000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(union):
    estimates = []
    for seed in range(60):
        items = np.random.default_rng(seed).integers(
            1 << 63, size=union, dtype=np.uint64
        )
        full_sketch = fast_sketch(items, 512)
        subset_sketch = fast_sketch(items[: union * 4 // 5], 512)
        assert len(set(full_sketch)) == 512
        estimates.append(np.mean(full_sketch == subset_sketch))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) < 1.25 * np.sqrt(0.8 * 0.2 / 512)


def test_handles_edge_cases(spark):
    long_text = " ".join(generate_words(random.Random(0), 200_000, vocabulary=10**9))
    rows = [
        (None, "A"),
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a"),
        (4, "a"),
        (4, "Ä"),
        (5, "ä"),
        (6, "a b c d e"),
    ]
    rows += [(7, "a b c d e f"), (8, long_text), (9, f"{long_text} more")]
    docs = create_documents_df(spark, rows)
    assert values(find_near_duplicates(docs, SimilarityConfig(2)), *COLUMNS) == [
        (None, 1, 4, False),
        *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)],
        *[(doc_id, 1, doc_id, True) for doc_id in (4, 4, 5)],
        (6, 4, 6, True),
        (7, 5, 6, False),
        (8, 199_999, 8, True),
        (9, 200_000, 8, False),
    ]


def test_empty_input_preserves_schema(spark):
    result = drop_near_duplicates(create_documents_df(spark, []))
    assert (
        result.collect() == []
        and result.dtypes == create_documents_df(spark, []).dtypes
    )
