"""Machine learning queries on the brewery directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from layerlake.breweries import union_missing_raw_days
from layerlake.learning.anomalies import score_snapshots
from layerlake.learning.brewery_types import predict_types
from layerlake.learning.evaluation import compute_accuracy, save_and_log_accuracy
from layerlake.learning.regions import predict_regions
from layerlake.learning.territories import cluster_territories
from layerlake.sources.tables import read_table


def territory_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster brewery coordinates into twelve compact territories, as an alternative to region names."""
    return cluster_territories(read_table(spark, sf_dir, "silver_breweries"))


def type_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each brewery's type with its label held out, to impute unknown types and flag likely errors."""
    raw_df = read_table(spark, sf_dir, "bronze_breweries")
    known_types_df = read_table(spark, sf_dir, "known_types")
    return save_and_log_accuracy(
        predict_types(raw_df, known_types_df), "known_type", "predicted_type"
    )


def region_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each brewery's region from its coordinates, to impute missing regions and flag likely errors."""
    predictions_df = predict_regions(read_table(spark, sf_dir, "silver_breweries"))
    return save_and_log_accuracy(predictions_df, "known_region", "predicted_region")


def imputation_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the held-out accuracy of the type and region models per label, to decide which predictions to trust."""
    types_df = type_imputation(spark, sf_dir).select(
        lit("brewery_type"), lit(None), "known_type", "predicted_type"
    )
    regions_df = region_imputation(spark, sf_dir).select(
        lit("region"), "country", "known_region", "predicted_region"
    )
    labelled_df = (
        types_df.union(regions_df)
        .toDF("field", "country", "label", "predicted")
        .filter(isnotnull("label"))
    )
    return compute_accuracy(
        labelled_df, "label", "predicted", by=("field", "country", "label")
    )


def snapshot_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag days on which a location's volume, type distribution or completeness deviates from its history."""
    cleaned_df = read_table(spark, sf_dir, "silver_breweries")
    raw_df = read_table(spark, sf_dir, "bronze_breweries")
    return score_snapshots(union_missing_raw_days(cleaned_df, raw_df))
