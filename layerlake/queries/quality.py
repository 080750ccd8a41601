"""Data quality queries for keys, columns and locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from layerlake.operators import profile
from layerlake.operators.keys import explain_conflicts, build_key_report
from layerlake.plans.lake import BRONZE, SILVER
from layerlake.reports import quality
from layerlake.schemas import DAY, RAW_FIELDS
from layerlake.sources.tables import read_table


def key_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the id validation that gates cleaning and aggregation on each bronze and silver snapshot."""
    bronze_df = read_table(spark, sf_dir, "bronze_breweries").select(
        lit(BRONZE).alias("layer"), DAY, "id"
    )
    silver_df = read_table(spark, sf_dir, "silver_breweries").select(
        lit(SILVER).alias("layer"), DAY, "id"
    )
    report = build_key_report(bronze_df.union(silver_df), ["id"], ["layer", DAY]).drop(
        "repeated_keys"
    )
    return report.withColumnsRenamed(
        {"distinct_keys": "distinct_ids", "null_keys": "null_ids"}
    )


def composite_key_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the composite key of the `lineitem` table."""
    return build_key_report(
        read_table(spark, sf_dir, "lineitem"), ["l_orderkey", "l_linenumber"]
    )


def row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per bronze snapshot, including duplicates and null ids."""
    return (
        read_table(spark, sf_dir, "bronze_breweries")
        .groupBy(DAY)
        .agg(count("*").alias("row_count"))
    )


def distinct_key_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact distinct id count per bronze snapshot, counting null as one value."""
    return build_key_report(
        read_table(spark, sf_dir, "bronze_breweries"), ["id"], [DAY]
    ).select(DAY, "distinct_keys")


def null_key_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows with a null id per bronze snapshot."""
    return (
        read_table(spark, sf_dir, "bronze_breweries")
        .groupBy(DAY)
        .agg(count_if(isnull("id")).alias("null_keys"))
    )


def key_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the ids that fail validation and the columns in which their rows conflict."""
    return explain_conflicts(
        read_table(spark, sf_dir, "bronze_breweries"), ["id"], [DAY]
    )


def column_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check, per snapshot, that the column pairs merged during cleaning are redundant."""
    column_pairs = [("state_province", "state"), ("address_1", "street")]
    return profile.profile_column_agreement(
        read_table(spark, sf_dir, "bronze_breweries"), column_pairs, [DAY]
    )


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the completeness of each bronze column per snapshot."""
    return profile.profile_nulls(
        read_table(spark, sf_dir, "bronze_breweries"), RAW_FIELDS, [DAY]
    )


def approx_column_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each bronze column's daily cardinality, to choose keys and partition columns and to detect drift."""
    return profile.profile_cardinality(
        read_table(spark, sf_dir, "bronze_breweries"), RAW_FIELDS, [DAY]
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the silver rows that violate each row-level rule, per snapshot."""
    silver_df = read_table(spark, sf_dir, "silver_breweries")
    known_types = read_table(spark, sf_dir, "known_types")
    return quality.count_rule_violations(silver_df, known_types)


def location_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List silver rows that would be written to the wrong location partition."""
    silver_df = read_table(spark, sf_dir, "silver_breweries")
    known_regions = read_table(spark, sf_dir, "known_regions")
    return quality.find_invalid_locations(silver_df, known_regions)


def swapped_coordinates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find breweries with swapped longitude and latitude, and return the corrected coordinates."""
    silver_df = read_table(spark, sf_dir, "silver_breweries")
    known_regions = read_table(spark, sf_dir, "known_regions")
    return quality.find_swapped_coordinates(silver_df, known_regions)


def location_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find spelling variants that split a location across partitions, and suggest a canonical spelling."""
    return quality.find_spelling_variants(read_table(spark, sf_dir, "bronze_breweries"))


def address_filter_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the undercount caused by the legacy address filter for each type and location."""
    return quality.legacy_filter_loss(read_table(spark, sf_dir, "bronze_breweries"))


def snapshot_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily volumes to detect missing snapshots and truncated extracts."""
    return quality.daily_volumes(read_table(spark, sf_dir, "bronze_breweries"))
