"""Change detection between full daily snapshots. Rows with a null key are ignored throughout.

Windows here run over at most one row per day for each key, so hot keys do not skew window partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    get,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from layerlake.functions.rows import row_hash, single_value_or_null
from layerlake.operators.calendar import (
    build_calendar,
    compare_with_previous_day,
    get_snapshot_dates,
)
from layerlake.operators.conform import drop_null_rows
from layerlake.operators.keys import drop_conflicting_keys
from layerlake.schemas import DAY


def build_change_feed(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return, per day, the keys that were `added`, `removed` or `changed` since the previous snapshot.

    Keys are compared by their set of distinct rows over `columns`, so duplicates do not affect the result.
    """
    hashed_df = drop_null_rows(df, key).select(
        DAY, key, row_hash(columns).alias("content")
    )
    change_type = (
        when(~bool_or("is_previous"), "added")
        .when(~bool_or("is_current"), "removed")
        .when(bool_or(col("is_current") != col("is_previous")), "changed")
    )
    return (
        compare_with_previous_day(hashed_df, [key, "content"], get_snapshot_dates(df))
        .groupBy(DAY, key, "previous_date")
        .agg(change_type.alias("change"))
        .filter(col("change").isNotNull())
    )


def count_column_changes(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Count, per day and column, the keys whose value was `filled`, `cleared` or `replaced`.

    Each snapshot is compared with the previous one, using only keys with exactly one distinct row in both.
    """
    calendar_df = build_calendar(df.sparkSession, get_snapshot_dates(df))
    previous_row = lag(struct(DAY, *columns)).over(Window.partitionBy(key).orderBy(DAY))
    pairs_df = (
        drop_conflicting_keys(
            drop_null_rows(df, key).select(key, DAY, *columns), [key, DAY]
        )
        .withColumn("earlier", previous_row)
        .join(calendar_df, DAY)
        .filter(col("earlier")[DAY] == col("previous_date"))
    )

    def count_changes(name: str) -> Column:
        old, new = col("earlier")[name], col(name)
        return struct(
            count("*").alias("compared_ids"),
            count_if(old.isNull() & new.isNotNull()).alias("filled"),
            count_if(old.isNotNull() & new.isNull()).alias("cleared"),
            count_if(old != new).alias("replaced"),
        )

    counts_df = pairs_df.groupBy(DAY).agg(
        array(*map(count_changes, columns)).alias("tallies")
    )
    metrics = get("tallies", "index")
    return (
        calendar_df.filter(col("previous_date").isNotNull())
        .join(counts_df, DAY, "left")
        .select(
            DAY, "tallies", posexplode(lit(list(columns))).alias("index", "column_name")
        )
        .select(
            DAY,
            "column_name",
            *[
                zeroifnull(metrics[name]).alias(name)
                for name in ("compared_ids", "filled", "cleared", "replaced")
            ],
        )
    )


def find_snapshot_gaps(df: DataFrame, key: str) -> DataFrame:
    """Return one row per gap, where a key was missing from one or more snapshots and then reappeared."""
    key_window = Window.partitionBy(key).orderBy(DAY)
    return (
        drop_null_rows(df, key)
        .select(key, DAY)
        .distinct()
        .join(build_calendar(df.sparkSession, get_snapshot_dates(df)), DAY)
        .select(
            key,
            col(DAY).alias("last_seen"),
            lead(DAY).over(key_window).alias("seen_again"),
            (lead("day_number").over(key_window) - col("day_number") - 1).alias(
                "missed_snapshots"
            ),
        )
        .filter(col("missed_snapshots") > 0)
    )


def find_value_transitions(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return one row per change in a key's `column`, with `from_value`, `to_value` and the date observed.

    Null values are ignored, as are days on which a key has conflicting values.
    """
    daily_values_df = (
        drop_null_rows(df, key, column)
        .groupBy(key, DAY)
        .agg(single_value_or_null(column).alias("to_value"))
        .filter(col("to_value").isNotNull())
    )
    previous = lag("to_value").over(Window.partitionBy(key).orderBy(DAY))
    return daily_values_df.select(
        key, DAY, previous.alias("from_value"), "to_value"
    ).filter("from_value != to_value")


def count_membership_changes(
    df: DataFrame, key: str, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Break down the change in each group's key count from `previous_count` to the current `count_col`.

    A key that enters a group is `added` if it was absent from the previous snapshot, otherwise `moved_in`.
    A key that leaves is `removed` if it is absent from the current snapshot, otherwise `moved_out`.
    """
    window = Window.partitionBy(key, DAY)
    memberships_df = compare_with_previous_day(
        drop_null_rows(df, key), [key, *group_cols], get_snapshot_dates(df)
    ).withColumns(
        {
            "was_listed": bool_or("is_previous").over(window),
            "is_listed": bool_or("is_current").over(window),
        }
    )
    entered_group = ~col("is_previous")
    left_group = ~col("is_current")
    return memberships_df.groupBy(DAY, *group_cols).agg(
        count_if("is_previous").alias("previous_count"),
        count_if(entered_group & ~col("was_listed")).alias("added"),
        count_if(entered_group & col("was_listed")).alias("moved_in"),
        count_if(left_group & col("is_listed")).alias("moved_out"),
        count_if(left_group & ~col("is_listed")).alias("removed"),
        count_if("is_current").alias(count_col),
    )
