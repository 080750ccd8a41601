"""Grouped counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, count_distinct, row_number


def count_by(
    df: DataFrame, dimensions: Sequence[str], key: str, name: str
) -> DataFrame:
    """Count rows with a non-null `key`, grouped by `dimensions`. Null dimension values form their own group."""
    return df.groupBy(*dimensions).agg(count(key).alias(name))


def count_distinct_by(
    df: DataFrame, dimensions: Sequence[str], key: str, name: str
) -> DataFrame:
    """Return the exact distinct count of non-null `key` values, grouped by `dimensions`."""
    return df.groupBy(*dimensions).agg(count_distinct(key).alias(name))


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    name: str,
) -> DataFrame:
    """Return the top `k` rows per group, ranked from 1. Each task shuffles at most `k` rows per group."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(name, rank).filter(col(name) <= k)


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], one_in: int, name: str
) -> DataFrame:
    """Return the combinations of `columns` that account for at least 1 / `one_in` of all rows, with row counts.

    Partial aggregation runs before the shuffle, so frequent values add little shuffle volume.
    """
    total = df.select(count("*")).scalar()
    return (
        df.groupBy(*columns)
        .agg(count("*").alias(name))
        .filter(col(name) * one_in >= total)
    )
