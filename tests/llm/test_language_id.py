"""Tests for language identification. The three languages defined here are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import format_string, lit

from layerlake.llm import queries
from layerlake.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from layerlake.llm.mixtures import fit_proportions, select_mixture
from tests.llm.support import create_documents_df, table
from tests.support import values

SYLLABLES = {"aa": "ka lo mi ra tu", "bb": "sch ung ver ei ßt", "cc": "да не ко ви пр"}
LABELLED_SCHEMA = "text string, lang string"


def generate_text(lang: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(lang, 200, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 6)
    ]
    return train_language_model(
        table(
            spark,
            [*rows, (None, "aa"), ("kalo", None), ("123", "digits")],
            LABELLED_SCHEMA,
        )
    )


def test_held_out_accuracy(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    labels = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, str(sample_dir))
        .join(labels, "doc_id")
        .collect()
    )
    assert len(rows) == labels.count() and all(0 <= row["score"] <= 1 for row in rows)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert (
        np.mean([row["lang"] == row["lang_pred"] for row in rows if row["held_out"]])
        > 0.97
    )


def test_detects_languages_and_proportions_in_mixed_documents(spark, model):
    rows = [
        (1, f"{generate_text('aa', 70)} {generate_text('cc', 30)}"),
        (2, f"{generate_text('bb', 200_000).upper()} {generate_text('aa', 1)}"),
    ]
    mixed, monolingual = (
        identify_languages(create_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert dict(mixed["languages"]) == pytest.approx({"aa": 0.7, "cc": 0.3}, abs=0.01)
    assert (mixed["lang_pred"], mixed["score"]) == ("aa", pytest.approx(0.7, abs=0.01))
    assert dict(monolingual["languages"]) == {"bb": 1.0}


def test_expectation_maximisation_converges_to_maximum_likelihood():
    likelihoods = np.random.default_rng(0).random((300, 2)) ** 4 * [1, 0.7]
    max_log_likelihood = max(
        np.log(likelihoods @ [weight, 1 - weight]).sum()
        for weight in np.linspace(0, 1, 1001)
    )
    assert fit_proportions(likelihoods, np.ones(300), np.array([0.01, 0.99]))[
        1
    ] == pytest.approx(max_log_likelihood, abs=0.6)


def test_selects_minority_language_over_similar_language():
    likelihoods = np.array([[1, 0.5, 0.001], [0.7, 1, 0.001], [0.001, 0.001, 1]])
    assert select_mixture(
        likelihoods, np.array([5000.0, 5000, 100]), np.ones(3), penalty=8
    ).members == [0, 2]


def test_handles_edge_cases(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    multilingual_text = " ".join(generate_text(lang, 50) for lang in SYLLABLES)
    rows = [
        (None, "kalomi"),
        (None, "kalomi"),
        (1, None),
        (2, ""),
        (3, "12 + ½ …"),
        (4, multilingual_text),
    ]
    docs = create_documents_df(spark, rows)
    result = values(identify_languages(docs, model), "doc_id", "lang_pred", "score")
    assert [row[1] for row in result[:2]] == ["aa", "aa"] and result[2:5] == [
        (n, "und", 0.0) for n in (1, 2, 3)
    ]
    assert values(filter_by_language(docs, model)) == values(
        create_documents_df(spark, rows[:2])
    )
    assert filter_by_language(docs, model, languages=["bb"]).collect() == []
    assert identify_languages(docs.limit(0), model).collect() == []


def test_empty_model_predicts_undetermined_and_keeps_all_documents(spark):
    empty_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    docs = create_documents_df(spark, [(1, "kalomi")])
    assert values(identify_languages(docs, empty_model), "lang_pred") == ["und"]
    assert values(filter_by_language(docs, empty_model)) == values(docs)


def test_ties_break_alphabetically_and_model_size_is_bounded(spark):
    training_df = spark.range(300).select(
        lit("kalo").alias("text"), format_string("l%03d", "id").alias("lang")
    )
    capped_model = train_language_model(training_df, max_cells=1 << 16)
    assert (
        len(capped_model.languages) == 300
        and capped_model.log_probabilities.size <= 1 << 16
    )
    assert values(
        identify_languages(create_documents_df(spark, [(1, "kalo")]), capped_model),
        "lang_pred",
    ) == ["l000"]
