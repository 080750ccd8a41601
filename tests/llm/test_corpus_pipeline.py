import random

import corpus_pipeline
from layerlake.llm.tokenizer import Tokenizer
from layerlake.workspace import materialize
from tests.llm.support import generate_words, table, with_conflicting_columns
from tests.support import values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(0)
    texts = [" ".join(generate_words(rng, 100)) for _ in range(9)]
    rows = [
        (doc_id, text, "w", "a" if doc_id < 2 else None, None)
        for doc_id, text in enumerate(texts[:8])
    ]
    rows += [(None, texts[8], None, None, 0), rows[5], (10, texts[2], "w", None, 0)]
    rows += [(11, f"{texts[3]} w1", "w", "a", 0)]
    rows += [(12, None, "w", "a", 0), (13, "", "w", "a", 0), (14, "1 2 3", "w", "a", 0)]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    ids_by_stage = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"), name)
        ids_by_stage[name] = values(docs, "doc_id")
    assert ids_by_stage["language_id"] == [None, 0, 1, 2, 3, 4, 5, 5, 6, 7, 10, 11]
    assert ids_by_stage["exact_dedup"] == [None, 0, 1, 3, 4, 5, 6, 7, 10, 11]
    assert ids_by_stage["near_dedup"] == [None, 0, 1, 3, 4, 5, 6, 7, 10]
    assert (
        len(ids_by_stage["source_mixing"]) == 9
        and ids_by_stage["source_mixing"].count(0)
        == ids_by_stage["source_mixing"].count(1)
        == 3
    )
    assert ids_by_stage["packing"] == ids_by_stage["source_mixing"]


def test_long_document_is_packed_without_truncation(spark, tmp_path):
    docs = table(
        spark,
        [(1, " ".join(generate_words(random.Random(1), 300_000)), "w", "a", 0)],
        DOCUMENT_SCHEMA,
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed_lengths = values(corpus_pipeline.run(spark, str(tmp_path)), "length")
    assert (
        sum(packed_lengths)
        == docs.select(Tokenizer(spark).count(docs["text"])).first()[0]
        > 300_000
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
