"""Brewery count reports. Unless stated otherwise, they count distinct ids and do not reject invalid snapshots."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    grouping,
    isnull,
    lag,
    rank,
    sequence,
    when,
)
from pyspark.sql.types import DateType

from layerlake.breweries import drop_null_ids, add_location_columns
from layerlake.functions.text import empty_to_null, website_host
from layerlake.operators.calendar import (
    fill_missing_days,
    filter_by_dates,
    get_snapshot_dates,
)
from layerlake.operators.changes import find_value_transitions
from layerlake.operators.counts import count_distinct_by, top_per_group
from layerlake.operators.keys import check_keys
from layerlake.schemas import DATE_SCHEMA, DAY, GROUP, LOCATION, schema_of
from layerlake.session import create_local_df

COUNT_COLUMN = "brewery_count"


def distinct_counts(df: DataFrame) -> DataFrame:
    """Count distinct ids per day, type and location in bronze or silver rows."""
    return count_distinct_by(
        add_location_columns(drop_null_ids(df)), [DAY, *GROUP], "id", COUNT_COLUMN
    )


def subtotals(df: DataFrame) -> DataFrame:
    """Roll up counts to region, country and global level, both by type and across all types.

    Nearly every id belongs to a single group, so its counts are additive. Only ids that span
    multiple groups are expanded into all six grouping sets for a distinct count.
    """
    location_levels = [LOCATION, LOCATION[:1], ()]
    grouping_sets = [
        [DAY, *type_cols, *location_cols]
        for location_cols in location_levels
        for type_cols in (["brewery_type"], [])
    ]
    level = (
        when(grouping("country") == 1, "world")
        .when(grouping("region") == 1, "country")
        .otherwise("region")
    )
    return (
        add_location_columns(drop_null_ids(df))
        .select("id", DAY, *GROUP)
        .distinct()
        .withColumn(
            "divided_id",
            when(count("*").over(Window.partitionBy("id", DAY)) > 1, col("id")),
        )
        .groupBy(DAY, *GROUP, "divided_id")
        .agg(count_if(isnull("divided_id")).alias("undivided_ids"))
        .groupingSets(grouping_sets, DAY, *GROUP)
        .agg(
            level.alias("level"),
            (grouping("brewery_type") == 1).alias("all_types"),
            (F.sum("undivided_ids") + count_distinct("divided_id")).alias(COUNT_COLUMN),
        )
        .select(DAY, "level", "all_types", *GROUP, COUNT_COLUMN)
    )


def type_shares(df: DataFrame) -> DataFrame:
    """Compute each type's regional share and rank, and its country share. Windows run on pre-aggregated counts."""
    region_window = Window.partitionBy(DAY, *LOCATION)
    country_window = Window.partitionBy(DAY, "country")
    country_type_window = Window.partitionBy(DAY, "country", "brewery_type")
    return (
        distinct_counts(df)
        .withColumn("country_total", F.sum(COUNT_COLUMN).over(country_window))
        .select(
            DAY,
            *GROUP,
            COUNT_COLUMN,
            (col(COUNT_COLUMN) / F.sum(COUNT_COLUMN).over(region_window)).alias(
                "region_share"
            ),
            (
                F.sum(COUNT_COLUMN).over(country_type_window) / col("country_total")
            ).alias("country_share"),
            rank().over(region_window.orderBy(desc(COUNT_COLUMN))).alias("type_rank"),
        )
    )


def leading_cities(df: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` cities by brewery count per region and day, breaking ties by ascending city name."""
    with_city_df = add_location_columns(drop_null_ids(df)).filter(col("city") != "")
    counts = count_distinct_by(
        with_city_df, [DAY, *LOCATION, "city"], "id", COUNT_COLUMN
    )
    ranked_df = top_per_group(
        counts, [DAY, *LOCATION], [desc(COUNT_COLUMN), asc("city")], k, "place"
    )
    return ranked_df.select(DAY, *LOCATION, "place", "city", COUNT_COLUMN)


def shared_hosts(df: DataFrame) -> DataFrame:
    """Find website hosts used by multiple breweries on the same day, such as chains and shared platforms."""
    return (
        drop_null_ids(df)
        .select(
            DAY,
            website_host("website_url").alias("host"),
            "id",
            empty_to_null("country").alias("country"),
        )
        .filter(col("host").contains("."))
        .groupBy(DAY, "host")
        .agg(
            count_distinct("id").alias(COUNT_COLUMN),
            count_distinct("country").alias("country_count"),
        )
        .filter(col(COUNT_COLUMN) > 1)
    )


def count_trend(df: DataFrame) -> DataFrame:
    """Build a gap-filled time series of counts per type and location, with the change since the previous snapshot."""
    series = fill_missing_days(
        distinct_counts(df), GROUP, COUNT_COLUMN, get_snapshot_dates(df)
    )
    return series.withColumn(
        "count_change",
        col(COUNT_COLUMN)
        - lag(COUNT_COLUMN).over(Window.partitionBy(*GROUP).orderBy(DAY)),
    )


def last_good_counts(bronze_df: DataFrame) -> DataFrame:
    """Forward-fill counts for each calendar day from the most recent snapshot that passed id validation."""
    failure_by_date = dict(
        check_keys(bronze_df, ["id"], [DAY], allow_copies=True)
        .select(DAY, "failure")
        .collect()
    )
    dates = sorted(failure_by_date)
    valid_dates = [day for day in dates if failure_by_date[day] is None]
    end_dates = [
        next_date - timedelta(days=1) for next_date in valid_dates[1:]
    ] + dates[-1:]
    periods = create_local_df(
        bronze_df.sparkSession,
        zip(valid_dates, end_dates),
        schema_of(DATE_SCHEMA, served_until=DateType()),
    )
    return (
        distinct_counts(filter_by_dates(bronze_df, valid_dates))
        .join(periods, DAY)
        .withColumn("report_date", explode(sequence(DAY, "served_until")))
        .select(
            "report_date",
            *GROUP,
            DAY,
            datediff("report_date", DAY).alias("age_days"),
            COUNT_COLUMN,
        )
    )


def type_changes(df: DataFrame) -> DataFrame:
    """Count transitions between brewery types, with the first and last date each occurred."""
    return (
        find_value_transitions(df, "id", "brewery_type")
        .groupBy(col("from_value").alias("from_type"), col("to_value").alias("to_type"))
        .agg(
            count("*").alias("transitions"),
            count_distinct("id").alias("breweries"),
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
        )
    )
