"""Queries that run a streaming job over the files of an input table and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from layerlake.plans.lake import bronze_layer, gold_layer, silver_layer
from layerlake.sources.tables import table_glob
from layerlake.streaming import layers, monitors, registers
from layerlake.streaming.arrivals import FileStreamSource
from layerlake.workspace import work_folder


def stream_bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest responses as they are logged and publish a bronze snapshot once all of its feeds are complete."""
    source = _create_stream_source(spark, sf_dir, "feed_pages")
    root = work_folder(spark, "ingest")
    return layers.ingest_responses(
        source, bronze_layer(spark, f"{root}/bronze"), f"{root}/state"
    )


def incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally refresh silver and gold as bronze snapshots arrive, backfilling missed dates."""
    source = _create_stream_source(spark, sf_dir, "bronze_breweries")
    root = work_folder(spark, "refresh")
    silver = silver_layer(spark, f"{root}/silver")
    gold = gold_layer(spark, f"{root}/gold")
    return layers.refresh_arriving_days(source, silver, gold, f"{root}/state")


def stream_silver_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean streaming bronze rows and deduplicate across batches, so readers need not wait for a full snapshot."""
    source = _create_stream_source(spark, sf_dir, "bronze_breweries")
    root = work_folder(spark, "rows")
    return layers.clean_arriving_rows(source, f"{root}/silver", f"{root}/state")


def stream_key_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the ids of re-extracts as they arrive, to detect an invalid load before it overwrites a snapshot."""
    return monitors.check_arriving_loads(
        _create_stream_source(spark, sf_dir, "bronze_reloads"),
        work_folder(spark, "loads"),
    )


def stream_fetch_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor API errors, throttling and latency in ten-minute windows."""
    return monitors.watch_fetch_health(
        _create_stream_source(spark, sf_dir, "feed_pages"), work_folder(spark, "health")
    )


def stream_current_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain live counts by type and location from each brewery's latest record."""
    return registers.track_current_counts(
        _create_stream_source(spark, sf_dir, "bronze_breweries"),
        work_folder(spark, "counts"),
    )


def stream_new_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track when each brewery was first and last seen."""
    return registers.track_listings(
        _create_stream_source(spark, sf_dir, "bronze_breweries"),
        work_folder(spark, "listings"),
    )


def _create_stream_source(
    spark: SparkSession, sf_dir: str, table: str
) -> FileStreamSource:
    return FileStreamSource(spark, table_glob(sf_dir, table))
