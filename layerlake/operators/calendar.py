"""Snapshot date utilities. A table has at most one snapshot date per calendar day, regardless of its size."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    collect_list,
    concat,
    inline,
    lit,
    struct,
    transform,
)
from pyspark.sql.types import DateType, IntegerType

from layerlake.schemas import DATE_SCHEMA, DAY, schema_of
from layerlake.session import create_local_df

_CALENDAR_SCHEMA = schema_of(
    DATE_SCHEMA,
    day_number=IntegerType(),
    previous_date=DateType(),
    next_date=DateType(),
)


def get_snapshot_dates(df: DataFrame) -> list[date]:
    """Return the distinct snapshot dates of `df` in ascending order."""
    return sorted(row[DAY] for row in df.select(DAY).distinct().collect())


def filter_by_dates(df: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Filter `df` to the given dates with a predicate that is pushed down to the scan."""
    return df.filter(col(DAY).isin(sorted(dates)))


def build_calendar(spark: SparkSession, dates: Sequence[date]) -> DataFrame:
    """Return one row per date with its `day_number`, `previous_date` and `next_date`. `dates` must be ascending."""
    padded = [None, *dates, None]
    return create_local_df(
        spark,
        [(day, i, padded[i], padded[i + 2]) for i, day in enumerate(dates)],
        _CALENDAR_SCHEMA,
    )


def compare_with_previous_day(
    df: DataFrame, columns: Sequence[str], dates: Sequence[date]
) -> DataFrame:
    """Compare each snapshot in `dates`, except the first, with the previous snapshot.

    Returns one row per date and distinct combination of `columns` found in either snapshot, with
    `previous_date` and the flags `is_current` and `is_previous`. Each row is emitted for its own date
    and the next, so one aggregation replaces a self-join and duplicates are merged before the shuffle.
    """
    as_current = struct(col(DAY), col("previous_date"), lit(True).alias("is_current"))
    as_previous = struct(
        col("next_date").alias(DAY),
        col(DAY).alias("previous_date"),
        lit(False).alias("is_current"),
    )
    return (
        df.join(build_calendar(df.sparkSession, dates), DAY)
        .select(*columns, inline(array(as_current, as_previous)))
        .dropna(subset=[DAY, "previous_date"])
        .groupBy(DAY, "previous_date", *columns)
        .agg(
            bool_or("is_current").alias("is_current"),
            bool_or(~col("is_current")).alias("is_previous"),
        )
    )


def fill_missing_days(
    counts_df: DataFrame, keys: Sequence[str], count_col: str, dates: Sequence[date]
) -> DataFrame:
    """Fill gaps in daily counts with 0, so that every key has a row for each of `dates`."""
    missing_dates = array_except(
        lit(list(dates)).cast("array<date>"), col("series")[DAY]
    )
    zeros = transform(
        missing_dates,
        lambda day: struct(day.alias(DAY), lit(0).cast("long").alias(count_col)),
    )
    return (
        counts_df.groupBy(*keys)
        .agg(collect_list(struct(DAY, count_col)).alias("series"))
        .select(*keys, inline(concat("series", zeros)))
        .select(DAY, *keys, count_col)
    )
