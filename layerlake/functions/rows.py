"""Row-level and aggregate column expressions."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)


def any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, map(isnull, columns))


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the given columns, so a shuffle can move 8 bytes instead of a full row.

    `xxhash64` skips nulls, so null flags are hashed too. Two different rows collide with
    probability 2**-64. That is safe for comparing rows within a key; to distinguish an
    arbitrary number of rows, use `row_hash_128`.
    """
    return xxhash64(lit(seed), *columns, *[isnull(name) for name in columns])


def row_hash_128(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of the given columns as a struct of two longs, `high` and `low`."""
    return struct(
        row_hash(columns, seed=0).alias("high"), row_hash(columns, seed=1).alias("low")
    )


def has_multiple_distinct_rows(columns: Sequence[str]) -> Column:
    """Aggregate: check whether a group has more than one distinct row over the given columns."""
    content_hash = row_hash(columns)
    return F.min(content_hash) != F.max(content_hash)


def single_value_or_null(column: str) -> Column:
    """Aggregate: return the value shared by all rows in a group, or null if any is null or they differ."""
    return when(
        (F.min(column) == F.max(column)) & (count(column) == count("*")), F.min(column)
    )


def top_value_by_weight(value: Column | str, weight: str) -> Column:
    """Aggregate: return the non-null value with the highest weight, breaking ties by smallest value."""
    value = col(value) if isinstance(value, str) else value
    return F.min(when(value.isNotNull(), struct(-col(weight), value.alias("value"))))[
        "value"
    ]


def hll_sketch(column: str) -> Column:
    """Aggregate: build a mergeable HyperLogLog sketch (at most 16 kB) of the non-null values.

    The standard error is about 0.8 percent. Values are hashed first because the sketch does not
    support doubles and skips empty strings.
    """
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), lgConfigK=14)
