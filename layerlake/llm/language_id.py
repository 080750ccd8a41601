"""Language identification that treats each document as a mixture of languages.

The method follows Lui, Lau and Baldwin, "Automatic Detection and Language Identification of
Multilingual Documents" (2014). Character n-grams give each word a likelihood in each language.
Expectation-maximisation estimates the document's language proportions from those, and a language
is added to the mixture only if it improves the log-likelihood by more than a penalty.

Training counts the n-grams of all labelled texts on the executors. Only the hashed counts, whose
number is bounded by `max_cells`, are collected and broadcast. Prediction requires no shuffle.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.pandas.types import from_arrow_type

from layerlake.llm.arrays import GOLDEN_GAMMA, iter_batch_slices, split_words
from layerlake.llm.mixtures import select_mixture

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_MAX_BUCKET_BITS = 18
_PSEUDO_COUNT = 0.05

# Limit on the bytes of text that a task scores at once, multiplied by the number of languages.
_WORKING_MEMORY_BYTES = 8 << 20

# Probability that a word is a name, a loanword or noise. Caps the influence of any single word.
_FOREIGN_WORD_PROBABILITY = 1e-3

_LANGUAGE_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(_LANGUAGE_SHARE_TYPE),
    }
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """The log-probability of each hashed character n-gram (columns) in each of the `languages` (rows)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    max_cells: int = 1 << 23,
) -> LanguageModel:
    """Train a character n-gram model on the labelled rows that contain at least one letter.

    If there are no such rows, the model has no languages. The model has at most `max_cells`
    parameters, so more languages means fewer hash buckets per language.
    """
    labelled_df = (
        docs.select(docs[lang_col], make_valid_utf8(docs[text_col]))
        .toDF("lang", "text")
        .dropna(subset="lang")
    )
    labels = sorted(
        row["lang"] for row in labelled_df.select("lang").distinct().collect()
    )
    bits = min(
        max((max_cells // max(len(labels), 1)).bit_length() - 1, 1), _MAX_BUCKET_BITS
    )
    partial_counts_df = labelled_df.mapInArrow(
        partial(_count_ngrams, labels, bits), "cell long, times long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    )
    counts = np.zeros((len(labels), 1 << bits))
    counts.flat[totals["cell"].to_numpy()] = totals["times"].to_numpy()
    nonempty_rows = np.flatnonzero(counts.any(axis=1))
    return LanguageModel(
        tuple(labels[index] for index in nonempty_rows),
        _log_probabilities(counts[nonempty_rows]),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    penalty: float = 8.0,
) -> DataFrame:
    """Add `lang_pred`, `score` and `languages` to every row, replacing columns of those names.

    `languages` lists the detected languages with their `share` of the text's letters, sorted by
    descending share and then by name. `lang_pred` is the top language. `score` is its share or, for
    monolingual text, its posterior probability. Each additional language must improve the
    log-likelihood by `penalty` plus half the logarithm of the word count.

    Text that is null or has no letters gets `und` and a score of 0, as does all text if the model
    has no languages. Texts are never truncated, duplicate rows get the same prediction, and empty
    input returns an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_probabilities)
    )

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, log_probabilities = broadcast_model.value
        for texts in batches:
            chunks = iter_batch_slices(
                texts, _WORKING_MEMORY_BYTES // max(len(languages), 8)
            )
            predictions = [
                pred
                for chunk in chunks
                for pred in _predict_languages(
                    texts[chunk], languages, log_probabilities, penalty
                )
            ]
            yield pa.array(predictions, _PREDICTION_TYPE)

    predictions_df = docs.withColumn(
        "languages", predict(make_valid_utf8(docs[text_col]))
    )
    return predictions_df.withColumns(
        {field.name: col("languages")[field.name] for field in _PREDICTION_TYPE}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows whose predicted language is in `languages` with a score of at least `min_score`.

    Rows are returned unchanged. `languages` defaults to all of the model's languages. A model with
    no languages cannot classify anything, so in that case all rows are kept.
    """
    if not model.languages:
        return docs
    predictions_df = identify_languages(
        docs.select(struct("*").alias("row"), docs[text_col].alias("text")), model
    )
    is_allowed_language = col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    return predictions_df.where(
        is_allowed_language & (col("score") >= min_score)
    ).select("row.*")


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Convert counts to log-probabilities, smoothed with a shared floor so unseen n-grams favour no language."""
    totals = counts.sum(axis=1, keepdims=True)
    floor = _PSEUDO_COUNT / np.median(totals) if len(counts) else 0.0
    return np.log(counts / totals + floor).astype(np.float32)


def _iter_hashed_ngrams(
    vocabulary: pa.Array, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and hash buckets of the n-grams in `vocabulary`, for each length from 1 up.

    Hashing is case-insensitive. Non-letters act as boundaries, which n-grams may start or end with.
    """
    code_points = np.frombuffer(
        " ".join(["", *vocabulary.to_pylist(), ""]).lower().encode("utf-32-le"),
        np.uint32,
    )
    is_letter = np.char.isalpha(code_points.view("U1"))
    word_ids = np.cumsum(code_points == ord(" "), dtype=np.int32) - 1
    symbols = (code_points * is_letter).astype(np.uint64) + np.uint64(1)
    hashes = symbols * GOLDEN_GAMMA
    has_alpha_interior = np.ones(len(code_points), bool)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        if length > 1:
            hashes = (
                (hashes[:-1] >> np.uint64(17)) ^ hashes[:-1] ^ symbols[length - 1 :]
            ) * GOLDEN_GAMMA
        if length > 2:
            is_valid = has_alpha_interior = (
                has_alpha_interior[: len(hashes)] & is_letter[length - 2 : -1]
            )
        else:
            is_valid = is_letter[: len(hashes)] | is_letter[length - 1 :]
        yield word_ids[: len(hashes)][is_valid], (
            hashes[is_valid] >> np.uint64(64 - bits)
        ).astype(np.int64)


def _count_ngrams(
    labels: Sequence[str], bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in one partition and yield the non-zero cells of the label-by-bucket matrix."""
    counts = np.zeros((len(labels), 1 << bits))
    for batch in batches:
        for label in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], label))
            label_counts = counts[labels.index(label)]
            for chunk in iter_batch_slices(texts):
                words = split_words(texts[chunk])
                word_counts = np.bincount(words.codes)
                for word_ids, buckets in _iter_hashed_ngrams(words.vocabulary, bits):
                    label_counts += np.bincount(
                        buckets, word_counts[word_ids], len(label_counts)
                    )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "times": counts.flat[cells].astype(np.int64)})


def _word_likelihoods(
    vocabulary: pa.Array, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's letter count and its likelihood per language, relative to its most likely language.

    N-grams of different lengths cover the same letters, so their log-likelihoods are averaged.
    """
    letter_counts = None
    log_scores = np.zeros((len(vocabulary), len(log_probabilities)))
    for word_ids, buckets in _iter_hashed_ngrams(
        vocabulary, log_probabilities.shape[1].bit_length() - 1
    ):
        if letter_counts is None:
            letter_counts = np.bincount(word_ids, minlength=len(vocabulary))
        for lang_index, lang_log_probs in enumerate(log_probabilities):
            log_scores[:, lang_index] += (
                np.bincount(word_ids, lang_log_probs[buckets], len(vocabulary))
                / _MAX_NGRAM_LENGTH
            )
    return (
        letter_counts,
        np.exp(log_scores - log_scores.max(axis=1, keepdims=True, initial=-np.inf))
        + _FOREIGN_WORD_PROBABILITY,
    )


def _predict_languages(
    texts: pa.Array,
    languages: Sequence[str],
    log_probabilities: np.ndarray,
    penalty: float,
) -> Iterator[dict]:
    words = split_words(texts)
    letter_counts, likelihoods = _word_likelihoods(words.vocabulary, log_probabilities)
    for word_ids in words.per_text():
        word_ids, counts = np.unique(
            word_ids[letter_counts[word_ids] > 0], return_counts=True
        )
        if len(word_ids) and languages:
            lang_indices, shares, score = select_mixture(
                likelihoods[word_ids],
                counts.astype(float),
                letter_counts[word_ids],
                penalty,
            )
            mixture = [
                {"lang": languages[lang_index], "share": share}
                for lang_index, share in zip(lang_indices, shares)
            ]
            yield {
                "lang_pred": mixture[0]["lang"],
                "score": score,
                "languages": mixture,
            }
        else:
            yield {"lang_pred": UNDETERMINED, "score": 0.0, "languages": []}
