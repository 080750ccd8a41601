import base64
import os
import random
from collections import defaultdict
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from layerlake.llm import queries
from layerlake.llm.packing import (
    SequenceLengths,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from layerlake.llm.tokenizer import DEFAULT_VOCABULARY, PRETOKENIZE_PATTERN, Tokenizer
from tests.llm.support import create_documents_df, generate_words
from tests.support import values


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


@pytest.fixture(scope="module")
def encoding():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_packs_chunks_by_best_fit_and_shrinks_sequences():
    placements = pack_best_fit([8, 7, 4, 2], SequenceLengths((4, 7, 10), overhead=1))
    assert placements == [(0, 0, 10), (1, 0, 7), (2, 0, 4), (0, 8, 10)]


def test_cost_model_selects_sequence_capacity():
    assert {
        capacity
        for *_, capacity in pack_best_fit([4] * 8, SequenceLengths((4, 16), overhead=0))
    } == {4}
    assert {
        capacity
        for *_, capacity in pack_best_fit([4] * 8, SequenceLengths((4, 16), overhead=1))
    } == {16}
    high_attention_cost = SequenceLengths((4, 8, 16), overhead=4, attention_parity=16)
    assert [
        capacity
        for *_, capacity in pack_best_fit([12, 4, 4, 4, 4], high_attention_cost)
    ] == [16, 16, 8, 8, 4]


def test_packing_round_trips_documents(spark, tokenizer, encoding):
    rng = random.Random(0)
    lengths = SequenceLengths((16, 64, 128))
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(1, 90))))
        for doc_id in range(200)
    ]
    rows += [(None, "ohne Nummer 𝄞"), (200, "<|endoftext|>"), (200, "<|endoftext|>")]
    docs_df = create_documents_df(spark, [*rows, (201, None), (202, "")])
    placements_df = pack_documents(docs_df, tokenizer, lengths, shard_pieces=64)
    sequences = dict(
        values(
            assemble_sequences(docs_df, placements_df, tokenizer),
            "sequence_id",
            "input_ids",
        )
    )
    tokens = defaultdict(list)
    token_counts = defaultdict(int)
    for chunk in placements_df.orderBy("start").collect():
        sequence = sequences[chunk["sequence_id"]]
        assert len(sequence) == chunk["capacity"] and (
            chunk["length"] == chunk["n_tokens"] or chunk["n_tokens"] > 128
        )
        tokens[chunk["doc_id"], chunk["copy"]] += sequence[
            chunk["offset"] : chunk["offset"] + chunk["length"]
        ]
        token_counts[chunk["sequence_id"]] += chunk["length"]
    decoded = [
        (doc_id, encoding.decode(ids[:-1])) for (doc_id, _), ids in tokens.items()
    ]
    assert sorted(decoded, key=str) == sorted(rows, key=str)
    assert all(
        len(sequences[seq_id]) == min(c for c in lengths.capacities if c >= used)
        for seq_id, used in token_counts.items()
    )
    assert values(placements_df) == values(
        pack_documents(docs_df.repartition(3), tokenizer, lengths, shard_pieces=64)
    )


def test_token_count_does_not_truncate_long_texts(spark, tokenizer, encoding):
    text = " \n ".join(generate_words(random.Random(0), 100_000))
    counts_df = create_documents_df(
        spark, [(1, text), (2, " " * 1_000_000), (3, "a" * 1_000_000)]
    ).select(tokenizer.count(col("text")))
    text_count, *repeated_char_counts = (row[0] for row in counts_df.collect())
    assert (
        text_count == len(encoding.encode_ordinary(text)) + 1
        and min(repeated_char_counts) > 10_000
    )


def test_packing_efficiency_on_sample_data(spark, data_dir):
    placements_df = queries.packed_documents(spark, str(data_dir / "sf0.01"))
    sequences_df = placements_df.groupBy("sequence_id", "capacity").agg(
        F.sum("length").alias("used")
    )
    assert sequences_df.agg(F.sum("used") / F.sum("capacity")).first()[0] > 0.995


def test_empty_input_returns_no_placements(spark, tokenizer):
    assert pack_documents(create_documents_df(spark, []), tokenizer).collect() == []
