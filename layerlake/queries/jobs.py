"""Queries that run the extraction, cleaning and aggregation jobs in a new lake and return the stored output."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from layerlake.breweries import conform_schema, add_location_columns
from layerlake.operators.calendar import get_snapshot_dates
from layerlake.plans.backfill import (
    apply_reloads,
    get_counts_with_lineage,
    replace_raw_days,
)
from layerlake.plans.bronze import extract
from layerlake.plans.catalog import layer_inventory, register_layer_temp_views
from layerlake.plans.gold import count
from layerlake.plans.lake import Lake
from layerlake.plans.outcomes import RunLog
from layerlake.plans.reconcile import reconcile
from layerlake.plans.refresh import ResumableRefresh, publish, refresh, run_status
from layerlake.plans.silver import clean, clean_with_quarantine, quarantine_layer
from layerlake.sources.feeds import ResponseLog
from layerlake.sources.journal import Edition
from layerlake.sources.layers import DataFrameDailyTable, Layer
from layerlake.sources.tables import read_table
from layerlake.workspace import work_folder


def bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all pages of each day's feeds, validate every response and write the raw snapshot."""
    responses_df = read_table(spark, sf_dir, "feed_pages")
    lake = _create_empty_lake(spark)
    extract(ResponseLog(responses_df), lake.bronze, get_snapshot_dates(responses_df))
    return lake.bronze.read()


def silver_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate, validate ids, merge redundant columns and write valid days partitioned by country and region."""
    lake = _create_lake_with_bronze(spark, sf_dir)
    clean(lake.bronze, lake.silver, lake.bronze.days())
    return lake.silver.read()


def silver_as_written(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean in legacy mode to match older output: duplicates fail a day and a second address line is required."""
    lake = _create_lake_with_bronze(spark, sf_dir)
    clean(lake.bronze, lake.silver, lake.bronze.days(), legacy=True)
    return lake.silver.read()


def gold_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the ids of each silver day and write brewery counts by type, country and region."""
    lake = _create_empty_lake(spark)
    days = lake.silver.write(
        add_location_columns(read_table(spark, sf_dir, "silver_breweries"))
    )
    count(lake.silver, lake.gold, days)
    return lake.gold.read()


def gold_as_written(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build gold counts from raw snapshots in legacy mode, which omits breweries without a second address line."""
    bronze = DataFrameDailyTable(read_table(spark, sf_dir, "bronze_breweries"))
    lake = _create_empty_lake(spark)
    clean(bronze, lake.silver, bronze.days(), legacy=True)
    count(lake.silver, lake.gold, lake.silver.days())
    return lake.gold.read()


def layered_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full daily pipeline from responses to gold counts, stopping each day at its first failure."""
    responses_df = read_table(spark, sf_dir, "feed_pages")
    lake = _create_empty_lake(spark)
    refresh(ResponseLog(responses_df), lake, get_snapshot_dates(responses_df))
    return lake.gold.read()


def refresh_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the daily run while silver is half-written, let a new run continue it, and report where each day stands."""
    responses_df = read_table(spark, sf_dir, "feed_pages")
    lake = _create_empty_lake(spark)
    log = RunLog(spark, work_folder(spark, "runs"))
    days = get_snapshot_dates(responses_df)
    interrupted_lake = replace(lake, silver=_InterruptedLayer(**vars(lake.silver)))
    with suppress(_SimulatedInterrupt):
        ResumableRefresh(
            ResponseLog(responses_df), interrupted_lake, log, retry_delay=timedelta(0)
        ).start(days)
    ResumableRefresh(
        ResponseLog(responses_df), lake, log, retry_delay=timedelta(0)
    ).resume(days)
    return run_status(lake, log, days)


def reload_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill past days from late-arriving reloads, keeping a day's last valid counts if its reload is invalid."""
    lake = _create_lake_with_bronze(spark, sf_dir)
    log = RunLog(spark, work_folder(spark, "runs"))
    publish(lake, lake.bronze.days())
    apply_reloads(read_table(spark, sf_dir, "bronze_reloads"), lake, log)
    return get_counts_with_lineage(lake, log)


def silver_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each day's valid rows and quarantine rows with invalid ids instead of failing the day."""
    lake = _create_empty_lake(spark)
    quarantine = quarantine_layer(spark, work_folder(spark, "quarantine"))
    bronze = DataFrameDailyTable(read_table(spark, sf_dir, "bronze_breweries"))
    clean_with_quarantine(bronze, lake.silver, quarantine, bronze.days())
    published_df = lake.silver.read().withColumn("disposition", lit("published"))
    return published_df.unionByName(
        conform_schema(quarantine.read()).withColumnRenamed("reason", "disposition")
    )


def layer_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the three layers as temporary views and summarize their contents per day."""
    lake = _create_lake_with_bronze(spark, sf_dir)
    publish(lake, lake.bronze.days())
    return layer_inventory(spark, register_layer_temp_views(lake))


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days that were never published, or whose silver and gold data is stale after a reload."""
    lake = _create_lake_with_bronze(spark, sf_dir)
    publish(lake, lake.bronze.days())
    replace_raw_days(read_table(spark, sf_dir, "bronze_reloads"), lake.bronze)
    return reconcile(lake)


class _SimulatedInterrupt(BaseException):
    """Simulates a termination signal. Extends BaseException to bypass the retry logic."""


class _InterruptedLayer(Layer):
    def publish(self, editions: Sequence[Edition]) -> None:
        raise _SimulatedInterrupt


def _create_empty_lake(spark: SparkSession) -> Lake:
    return Lake.under(spark, work_folder(spark, "lake"))


def _create_lake_with_bronze(spark: SparkSession, sf_dir: str) -> Lake:
    lake = _create_empty_lake(spark)
    lake.bronze.write(read_table(spark, sf_dir, "bronze_breweries"))
    return lake
