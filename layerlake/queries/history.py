"""Queries that track changes to breweries and their counts across snapshots."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from layerlake.breweries import union_missing_raw_days, add_location_columns
from layerlake.operators import changes
from layerlake.operators.calendar import get_snapshot_dates
from layerlake.plans import directory
from layerlake.reports import counts
from layerlake.schemas import GROUP, RAW_FIELDS
from layerlake.sources.layers import Layer
from layerlake.sources.tables import read_table
from layerlake.workspace import work_folder


def snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a change feed of added, removed and changed breweries from full daily snapshots."""
    return changes.build_change_feed(
        read_table(spark, sf_dir, "bronze_breweries"), "id", RAW_FIELDS
    )


def column_change_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the values populated, cleared or updated in each raw column between consecutive snapshots."""
    columns = [name for name in RAW_FIELDS if name != "id"]
    return changes.count_column_changes(
        read_table(spark, sf_dir, "bronze_breweries"), "id", columns
    )


def skipped_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect breweries silently skipped by pagination: ids that disappear and reappear in a later snapshot."""
    return changes.find_snapshot_gaps(
        read_table(spark, sf_dir, "bronze_breweries"), "id"
    )


def current_directory_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the snapshots into a current-state brewery table, flagging breweries that are no longer listed."""
    table = directory.directory_table(spark, work_folder(spark, "directory"))
    return _backfill_and_merge_latest(
        directory.merge_directory, read_table(spark, sf_dir, "bronze_breweries"), table
    )


def brewery_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the snapshots into an SCD Type 2 history of each brewery's name, type and location."""
    table = directory.history_table(spark, work_folder(spark, "history"))
    return _backfill_and_merge_latest(
        directory.merge_history, read_table(spark, sf_dir, "bronze_breweries"), table
    )


def gold_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a time series of counts by type and location from older silver and newer bronze snapshots."""
    cleaned_df = read_table(spark, sf_dir, "silver_breweries")
    raw_df = read_table(spark, sf_dir, "bronze_breweries")
    return counts.count_trend(union_missing_raw_days(cleaned_df, raw_df))


def gold_change_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each day's count changes into new, removed, relocated and reclassified breweries."""
    df = add_location_columns(read_table(spark, sf_dir, "bronze_breweries"))
    return changes.count_membership_changes(df, "id", GROUP, counts.COUNT_COLUMN)


def type_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count transitions between brewery types, such as from planned to open to closed."""
    return counts.type_changes(read_table(spark, sf_dir, "bronze_breweries"))


def _backfill_and_merge_latest(
    merge: Callable[[DataFrame, Layer, Sequence[date]], None],
    raw_df: DataFrame,
    table: Layer,
) -> DataFrame:
    """Backfill earlier days in one merge, then merge the latest day incrementally, as a daily run would."""
    days = get_snapshot_dates(raw_df)
    merge(raw_df, table, days[:-1])
    merge(raw_df, table, days[-1:])
    return directory.read_latest_snapshot(table)
