"""Approximate distinct brewery counts over any date range, using stored HyperLogLog sketches."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import hll_sketch_estimate, hll_union_agg
from pyspark.sql.types import BinaryType, StringType

from layerlake.breweries import drop_null_ids
from layerlake.functions.rows import hll_sketch
from layerlake.operators.conform import nullify_empty_strings
from layerlake.schemas import DATE_SCHEMA, DAY, schema_of
from layerlake.sources.layers import Layer


def sketch_layer(spark: SparkSession, root: str) -> Layer:
    """Return the layer that stores one HyperLogLog sketch of ids per day and country."""
    return Layer(
        spark, root, schema_of(DATE_SCHEMA, country=StringType(), ids=BinaryType())
    )


def build_daily_sketches(df: DataFrame) -> DataFrame:
    """Aggregate raw or cleaned rows into the sketches stored in `sketch_layer`."""
    df = nullify_empty_strings(drop_null_ids(df), ["country"])
    return df.groupBy(DAY, "country").agg(hll_sketch("id").alias("ids"))


def estimate_cumulative_distinct_ids(sketches: Layer) -> DataFrame:
    """Estimate the daily (`day_ids`) and cumulative (`ids_so_far`) distinct id counts per day and country."""
    cumulative_window = Window.partitionBy("country").orderBy(DAY)
    return sketches.read().select(
        DAY,
        "country",
        hll_sketch_estimate("ids").alias("day_ids"),
        hll_sketch_estimate(hll_union_agg("ids").over(cumulative_window)).alias(
            "ids_so_far"
        ),
    )


def estimate_distinct_ids(sketches: Layer, days: Iterable[date]) -> DataFrame:
    """Estimate the number of distinct ids per country across `days`."""
    return (
        sketches.read(days)
        .groupBy("country")
        .agg(hll_sketch_estimate(hll_union_agg("ids")).alias("ids"))
    )
