"""Reconcile the bronze, silver and gold layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from layerlake.functions.rows import row_hash_128
from layerlake.plans.lake import Lake
from layerlake.schemas import DAY, RAW_FIELDS


def reconcile(lake: Lake) -> DataFrame:
    """Return each layer's daily totals and whether the layers agree.

    A day is `balanced` if its distinct bronze row count, silver row count and gold total are
    equal and silver has exactly the same ids as bronze. Otherwise it was never published, or it
    became stale when its bronze snapshot was replaced.
    """

    def sum_or_zero(column: str) -> Column:
        return coalesce(F.sum(column), lit(0)).alias(column)

    bronze_df = (
        lake.bronze.read()
        .groupBy(DAY, "id", row_hash_128(RAW_FIELDS).alias("content"))
        .agg(count("*").alias("bronze_rows"))
        .select(DAY, "id", "bronze_rows", lit(1).alias("bronze_distinct_rows"))
    )
    silver_df = lake.silver.read().select(DAY, "id", lit(1).alias("silver_rows"))
    gold_df = lake.gold.read().select(DAY, col("brewery_count").alias("gold_total"))
    totals = [
        sum_or_zero(name)
        for name in ("bronze_rows", "bronze_distinct_rows", "silver_rows", "gold_total")
    ]
    totals_by_id = (
        bronze_df.unionByName(silver_df, allowMissingColumns=True)
        .unionByName(gold_df, allowMissingColumns=True)
        .groupBy(DAY, "id")
        .agg(*totals)
    )
    has_id = col("id").isNotNull()
    totals_by_day = totals_by_id.groupBy(DAY).agg(
        *totals,
        count_if(has_id & (col("silver_rows") == 0)).alias("missing_ids"),
        count_if(has_id & (col("bronze_rows") == 0)).alias("extra_ids"),
    )
    counts_match = (col("bronze_distinct_rows") == col("silver_rows")) & (
        col("silver_rows") == col("gold_total")
    )
    return totals_by_day.withColumn(
        "balanced", counts_match & (col("missing_ids") + col("extra_ids") == 0)
    )
