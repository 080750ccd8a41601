import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from layerlake.llm.exact_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import create_documents_df, generate_words, uses_python_udf
from tests.support import values

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(2, 6, 2), ChunkingConfig(2, 6, 2, hash_bits=1)],
)
def test_matches_group_by_text_despite_hash_collisions(spark, chunking):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["ab", "ba", "é", "é", " ", "𝄞\n"], k=rng.randrange(5)))
        for _ in range(400)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        group_ids = [
            other_id for other_id, other_text in enumerate(texts) if other_text == text
        ]
        expected.append(
            (
                doc_id,
                group_ids[-1],
                len(group_ids),
                doc_id == group_ids[-1],
                sha256(text.encode()).hexdigest(),
            )
        )
    assert (
        values(
            find_exact_duplicates(
                create_documents_df(spark, enumerate(texts)), chunking
            ),
            *COLUMNS,
            "text_sha256",
        )
        == expected
    )


def test_chunks_are_bounded_lossless_and_stable_after_insertion(spark):
    text = " ".join(generate_words(random.Random(1), 100_000)) + "ü" * 30_000
    chunking = ChunkingConfig()
    chunks_df = create_documents_df(spark, [(1, text), (2, f"inserted {text}")]).select(
        chunking.chunks(col("text"))
    )
    before, after = ([bytes(chunk) for chunk in row[0]] for row in chunks_df.collect())
    assert b"".join(before) == text.encode()
    assert all(
        chunking.min_bytes <= len(chunk) <= chunking.max_bytes for chunk in before[:-1]
    )
    assert len(set(before) & set(after)) > 0.9 * len(before) > 50


def test_handles_edge_cases(spark):
    long_text = "x" * 1_000_000
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (4, long_text),
        (5, long_text + "x"),
    ]
    docs = create_documents_df(spark, rows)
    result = find_exact_duplicates(docs)
    assert not uses_python_udf(result)
    assert values(result, *COLUMNS) == [
        (None, 3, 2, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]
    assert values(drop_exact_duplicates(docs)) == values(
        create_documents_df(spark, [rows[1], *rows[4:]])
    )
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
