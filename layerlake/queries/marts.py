"""Data mart queries that count breweries by type, location and coordinates."""

from pyspark.sql import DataFrame, SparkSession

from layerlake.breweries import add_location_columns
from layerlake.operators.calendar import get_snapshot_dates
from layerlake.operators.counts import heavy_hitters
from layerlake.plans import sketches
from layerlake.reports import counts, geography, quality
from layerlake.schemas import LOCATION
from layerlake.sources.tables import read_table
from layerlake.workspace import work_folder


def last_good_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts for every calendar day, forward-filling missing or failed days from the last valid snapshot."""
    return counts.last_good_counts(read_table(spark, sf_dir, "bronze_breweries"))


def respelled_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct breweries per raw snapshot, type and location after standardizing location spellings."""
    raw_df = read_table(spark, sf_dir, "bronze_breweries")
    return counts.distinct_counts(
        quality.standardize_location_spellings(
            raw_df, quality.find_spelling_variants(raw_df)
        )
    )


def gold_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up counts to region, country and grand totals, by type and across all types."""
    return counts.subtotals(read_table(spark, sf_dir, "silver_breweries"))


def type_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each region's distribution of brewery types with that of its country."""
    return counts.type_shares(read_table(spark, sf_dir, "silver_breweries"))


def top_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three cities by brewery count for each region and day."""
    return counts.leading_cities(read_table(spark, sf_dir, "silver_breweries"))


def website_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find website hosts used by multiple breweries to identify chains and shared platforms."""
    return counts.shared_hosts(read_table(spark, sf_dir, "silver_breweries"))


def grid_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count breweries per quarter-degree grid cell, for a density map that does not depend on place names."""
    return geography.grid_density(read_table(spark, sf_dir, "silver_breweries"))


def nearby_breweries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each brewery with coordinates, find its neighbours within one kilometre and the distance to the nearest."""
    return geography.neighbours(read_table(spark, sf_dir, "silver_breweries"))


def brewery_districts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find districts: clusters of three or more breweries transitively linked by distances of at most 500 metres."""
    return geography.districts(read_table(spark, sf_dir, "silver_breweries"))


def approx_distinct_breweries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each country's cumulative distinct brewery count from stored daily sketches."""
    raw_df = read_table(spark, sf_dir, "bronze_breweries")
    layer = sketches.sketch_layer(spark, work_folder(spark, "sketches"))
    layer.write(sketches.build_daily_sketches(raw_df), get_snapshot_dates(raw_df))
    return sketches.estimate_cumulative_distinct_ids(layer)


def approx_heavy_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find cities with at least 0.5% of the raw rows, to anticipate skew under finer partitioning."""
    df = add_location_columns(read_table(spark, sf_dir, "bronze_breweries"))
    return heavy_hitters(df, [*LOCATION, "city"], one_in=200, name="estimated_rows")
