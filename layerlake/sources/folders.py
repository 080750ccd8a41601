"""Hive-style `column=value` partitioning that handles arbitrary values and data skew.

A value that is unsafe in a directory name is replaced by its digest, and the original is stored in the data files.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    sha2,
    when,
    xxhash64,
)

from layerlake.operators.joins import null_safe_join

DIGEST_PREFIX = "sha256~"

# Spark's partition name for null, and the suffix of in-progress copies, which Hadoop hides.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_HIDDEN_SUFFIX = "._COPYING_"

# Escaping can triple a value's length, and common file systems limit names to 255 bytes.
_MAX_VALUE_BYTES = 80


def text_column(column: str) -> str:
    """Return the name of the column that stores the original value when partition column `column` is hashed."""
    return f"{column}_text"


def encode_partition_value(value: Column) -> Column:
    """Return `value` if it round-trips through a partition directory name, otherwise its digest."""
    return when(
        _needs_digest(value), concat(lit(DIGEST_PREFIX), sha2(value, 256))
    ).otherwise(value)


def encode_partition_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash unsafe partition values for storage, preserving the originals in `<column>_text` columns."""
    text_cols = {
        text_column(name): when(_needs_digest(col(name)), col(name)) for name in columns
    }
    return (
        df.withColumns(
            text_cols | {name: encode_partition_value(col(name)) for name in columns}
        )
        if columns
        else df
    )


def decode_partition_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse `encode_partition_columns`. Unhashed partitions are read separately to preserve partition pruning."""
    if not columns:
        return df
    has_digest = reduce(
        or_, [col(name).startswith(DIGEST_PREFIX) for name in columns]
    ).eqNullSafe(True)
    decoded_df = df.filter(has_digest).withColumns(
        {name: coalesce(text_column(name), name) for name in columns}
    )
    return df.filter(~has_digest).union(decoded_df).drop(*map(text_column, columns))


def repartition_for_write(
    df: DataFrame, keys: Sequence[str], skewed_keys_df: DataFrame
) -> DataFrame:
    """Shuffle each output partition to one task, salting those in `skewed_keys_df` by their `files` count."""
    if not skewed_keys_df.count():
        return df.repartition(*keys)
    salt = pmod(xxhash64(*df.columns), "files")
    return (
        null_safe_join(df, skewed_keys_df.select(*keys, "files"), keys, "left")
        .repartition(*keys, salt)
        .drop("files")
    )


def _needs_digest(value: Column) -> Column:
    is_reserved = (
        value.isin("", _HIVE_DEFAULT_PARTITION)
        | value.startswith(DIGEST_PREFIX)
        | value.endswith(_HIDDEN_SUFFIX)
    )
    return is_reserved | value.contains("\0") | (octet_length(value) > _MAX_VALUE_BYTES)
