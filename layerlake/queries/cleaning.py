"""Queries that each apply a single cleaning or aggregation step to all raw rows."""

from pyspark.sql import DataFrame, SparkSession

from layerlake.breweries import brewery_counts, conform_schema
from layerlake.operators.conform import (
    count_row_occurrences,
    drop_null_rows,
    coalesce_columns,
    concat_text_columns,
)
from layerlake.schemas import DAY
from layerlake.sources.tables import read_table


def dedup_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop exact duplicates from each raw snapshot and count the occurrences of each row."""
    return count_row_occurrences(read_table(spark, sf_dir, "bronze_breweries"))


def filter_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return raw rows with a non-null `address_2`, the only rows that legacy cleaning keeps."""
    return drop_null_rows(read_table(spark, sf_dir, "bronze_breweries"), "address_2")


def merge_text_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate the two optional address lines of each raw row."""
    raw_df = read_table(spark, sf_dir, "bronze_breweries")
    return concat_text_columns(raw_df, "address_2", ["address_2", "address_3"]).select(
        DAY, "id", "address_2"
    )


def coalesce_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw row's region: `state_province`, falling back to `state` when null."""
    raw_df = read_table(spark, sf_dir, "bronze_breweries")
    return coalesce_columns(raw_df, "region", ["state_province", "state"]).select(
        DAY, "id", "region"
    )


def coalesce_address(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw row's street address: `address_1`, falling back to `street` when null."""
    raw_df = read_table(spark, sf_dir, "bronze_breweries")
    return coalesce_columns(raw_df, "address_1", ["address_1", "street"]).select(
        DAY, "id", "address_1"
    )


def conform_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform all raw rows to the silver schema, without deduplication or id validation."""
    return conform_schema(read_table(spark, sf_dir, "bronze_breweries"))


def count_by_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct raw rows with an id by day, type and location, without validating ids or writing layers."""
    return brewery_counts(
        conform_schema(read_table(spark, sf_dir, "bronze_breweries").distinct())
    )
