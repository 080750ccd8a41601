"""Queries that write and read layers partitioned by date and location."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, pmod, xxhash64, zeroifnull
from pyspark.sql.types import LongType, TimestampNTZType

from layerlake.breweries import brewery_counts, add_location_columns
from layerlake.operators.calendar import get_snapshot_dates
from layerlake.operators.conform import drop_null_rows
from layerlake.operators.joins import null_safe_join
from layerlake.plans.backfill import replace_raw_days
from layerlake.plans.catalog import (
    COUNTS_VIEW,
    create_database,
    create_counts_temp_view,
    register_parquet_view,
    register_silver_with_counts,
)
from layerlake.plans.lake import bronze_layer, gold_layer, silver_layer
from layerlake.plans.maintenance import run_maintenance, find_obsolete_folders
from layerlake.plans.mirror import LocationMirror
from layerlake.plans.versions import publish_loads, version_changes
from layerlake.schemas import DATE_SCHEMA, DAY, LOAD_KEY, LOCATION, schema_of
from layerlake.session import create_local_df
from layerlake.sources.layers import Layer
from layerlake.sources.tables import read_table
from layerlake.workspace import OwnFolder, work_folder


def snapshot_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write bronze snapshots partitioned by date, then overwrite only the re-extracted partitions."""
    bronze = _build_bronze_layer(spark, sf_dir)
    replace_raw_days(read_table(spark, sf_dir, "bronze_reloads"), bronze)
    return bronze.read()


def snapshot_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the latest bronze snapshot without scanning other date partitions."""
    bronze = _build_bronze_layer(spark, sf_dir)
    return bronze.read(bronze.days()[-1:])


def partitioned_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write silver rows partitioned by date, country and region, and return per-partition statistics."""
    return (
        _build_silver_layer(spark, sf_dir)
        .read()
        .groupBy(DAY, *LOCATION, "id")
        .count()
        .groupBy(DAY, *LOCATION)
        .agg(
            F.sum("count").alias("row_count"),
            count("id").alias("distinct_ids"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def partitioned_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read only the largest location's partitions, deriving country and region from the partition paths."""
    silver = _build_silver_layer(spark, sf_dir)
    with_location_df = drop_null_rows(
        add_location_columns(read_table(spark, sf_dir, "silver_breweries")), *LOCATION
    )
    largest_location = (
        with_location_df.groupBy(*LOCATION)
        .count()
        .orderBy(desc("count"), *LOCATION)
        .first()
    )
    if largest_location is None:
        return silver.read([])
    return silver.read_folder(largest_location["country"], largest_location["region"])


def gold_materialize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each silver snapshot's counts to a gold date partition without validation, and read them back."""
    silver_df = read_table(spark, sf_dir, "silver_breweries")
    gold = gold_layer(spark, work_folder(spark, "gold"))
    gold.write(
        brewery_counts(add_location_columns(silver_df)), get_snapshot_dates(silver_df)
    )
    return gold.read()


def gold_sql_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expose counts by type and location as a non-materialized SQL view, so they are always current."""
    register_parquet_view(
        spark, f"{sf_dir}/silver_breweries.parquet", "cleaned_breweries"
    )
    return create_counts_temp_view(spark, "cleaned_breweries", "brewery_counts")


def changed_location_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally refresh a mirror of the silver layer, and list the location partitions rewritten per snapshot."""
    mirror = LocationMirror(spark, work_folder(spark, "mirror"))
    silver_df = read_table(spark, sf_dir, "silver_breweries")
    mirror.apply(silver_df, get_snapshot_dates(silver_df))
    return mirror.ledger.read().drop("checksum", "written_on")


def versioned_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each valid load as a new snapshot version behind a persistent counts view, and audit the changes."""
    root = work_folder(spark, "versions")
    database = f"lake_{uuid.uuid4().hex}"
    create_database(spark, database, f"{root}/catalog")
    silver = register_silver_with_counts(
        silver_layer(spark, f"{root}/silver"), database
    )
    served_totals = []
    initial_loads = read_table(spark, sf_dir, "bronze_breweries")
    reloads = read_table(spark, sf_dir, "bronze_reloads")
    for outcomes in publish_loads(initial_loads, reloads, silver):
        (total,) = (
            spark.table(f"{database}.{COUNTS_VIEW}")
            .agg(zeroifnull(F.sum("brewery_count")))
            .first()
        )
        served_totals += [
            (outcome.day, outcome.loaded_at, total) for outcome in outcomes
        ]
    loads = create_local_df(
        spark,
        served_totals,
        schema_of(DATE_SCHEMA, loaded_at=TimestampNTZType(), served_total=LongType()),
    )
    audit_df = null_safe_join(loads, version_changes(silver), LOAD_KEY, "left")
    return audit_df.select(*audit_df.drop("served_total").columns, "served_total")


def lake_maintenance(spark: SparkSession, sf_dir: str, appends: int = 2) -> DataFrame:
    """Append to a layer in batches, expire old snapshots except the last valid one, and compact the rest."""
    folder = OwnFolder(spark, "silver")
    silver = silver_layer(spark, folder.path)
    silver_df = add_location_columns(read_table(spark, sf_dir, "silver_breweries"))
    for batch_index in range(appends):
        silver.append(silver_df.filter(pmod(xxhash64("id"), appends) == batch_index))
    report = run_maintenance(silver, retention_days=3)
    for obsolete_folder in find_obsolete_folders(silver):
        folder.remove(obsolete_folder)
    return report


def _build_bronze_layer(spark: SparkSession, sf_dir: str) -> Layer:
    bronze = bronze_layer(spark, work_folder(spark, "bronze"))
    bronze.write(read_table(spark, sf_dir, "bronze_breweries"))
    return bronze


def _build_silver_layer(spark: SparkSession, sf_dir: str) -> Layer:
    silver = silver_layer(spark, work_folder(spark, "silver"))
    silver.write(add_location_columns(read_table(spark, sf_dir, "silver_breweries")))
    return silver
