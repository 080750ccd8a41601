"""Helpers for building document keys and selecting full rows by key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64
from pyspark.sql.types import BooleanType, LongType

from layerlake.llm.fanout import replicate_rows
from layerlake.operators.joins import split_by_keys
from layerlake.schemas import schema_of

DOC_KEY = "doc_key"

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_key(docs: DataFrame, id_col: str, *content_cols: str) -> Column:
    """Build a non-null document key that sorts by id, with null ids last.

    The key includes a content fingerprint, so rows are the same document only if both id and
    content match. It is cast up front to the type it has after materialization, because a cast on
    a join key would add a shuffle.
    """
    doc_id = docs[id_col]
    content = [docs[name] for name in content_cols]
    fingerprint = xxhash64(*content, *[column.isNull() for column in content])
    stored_type = schema_of(
        lacks_id=BooleanType(),
        id=docs.select(doc_id).schema[0].dataType,
        content=LongType(),
    )
    return struct(doc_id.isNull(), doc_id, fingerprint).cast(stored_type)


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return the `doc_key` and `text` of every row."""
    return docs.select(
        document_key(docs, id_col, text_col).alias(DOC_KEY),
        docs[text_col].alias("text"),
    )


def join_texts(selection: DataFrame, texts: DataFrame) -> DataFrame:
    """Join `selection` to the output of `select_keyed_texts` on `doc_key`.

    Texts are filtered by key first to avoid shuffling unselected documents.
    """
    return split_by_keys(texts, selection.select(DOC_KEY))[0].join(selection, DOC_KEY)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def select_documents(docs: DataFrame, key: Column, selection: DataFrame) -> DataFrame:
    """Return the full row for each `doc_key` in `selection`, replicated `copies` times.

    Rows are deduplicated by key, keeping the one with the lowest hash. Each task drops its local
    duplicates before the shuffle.
    """
    keyed_df = docs.select(key.alias(DOC_KEY), struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy(DOC_KEY).orderBy(xxhash64(col("row").cast("string")))
    )
    deduplicated_df = keyed_df.withColumn("nth", row_number).filter("nth = 1")
    selected_df = deduplicated_df.join(
        selection.filter("copies > 0").select(DOC_KEY, "copies"), DOC_KEY
    )
    return replicate_rows(selected_df, col("copies"), "copy").select("row.*")


def select_kept_documents(
    docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one full row for each document marked as `kept` in `decisions`."""
    selection = decisions.filter("kept").select(DOC_KEY, lit(1).alias("copies"))
    return select_documents(docs, document_key(docs, id_col, text_col), selection)
