"""Entity resolution queries that identify which ids belong to the same business."""

from pyspark.sql import DataFrame, SparkSession

from layerlake.breweries import conform_schema
from layerlake.learning.matching import score_pairs, save_and_log_match_metrics
from layerlake.reports import businesses, duplicates
from layerlake.sources.tables import read_table


def duplicate_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find likely duplicate id pairs by fuzzy matching names within the same day and postal area."""
    return duplicates.find_similar_listings(
        read_table(spark, sf_dir, "bronze_breweries")
    )


def duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster ids that are transitively linked by shared phone numbers or street addresses."""
    return duplicates.cluster_by_contact(
        conform_schema(read_table(spark, sf_dir, "bronze_breweries"))
    )


def golden_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge listings into one golden record per resolved business."""
    cleaned_df = conform_schema(read_table(spark, sf_dir, "bronze_breweries"))
    return businesses.build_golden_records(businesses.resolve_businesses(cleaned_df))


def business_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count resolved businesses and their listing ids by day, type and location."""
    cleaned_df = conform_schema(read_table(spark, sf_dir, "bronze_breweries"))
    return businesses.count_businesses(
        cleaned_df, businesses.resolve_businesses(cleaned_df)
    )


def match_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a matching model on reviewed listing pairs and score each pair with its own reviews held out."""
    cleaned_df = conform_schema(read_table(spark, sf_dir, "bronze_breweries"))
    return save_and_log_match_metrics(
        score_pairs(cleaned_df, read_table(spark, sf_dir, "listing_reviews"))
    )
