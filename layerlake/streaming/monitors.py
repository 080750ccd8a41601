"""Streaming data quality monitors. Each stores its report table and checkpoint under `root`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, isnull, try_divide
from pyspark.sql.types import IntegerType, LongType, TimestampNTZType

from layerlake import schemas
from layerlake.operators.keys import key_check_status
from layerlake.operators.pages import HTTP_THROTTLED, is_error
from layerlake.schemas import DATE_SCHEMA, LOAD_KEY, REQUEST_KEY, schema_of
from layerlake.sources.upserts import UpsertTable
from layerlake.streaming.arrivals import (
    FileStreamSource,
    is_first_arrival,
    with_batch_time,
)

_LOAD_TOTALS_SCHEMA = schema_of(
    DATE_SCHEMA,
    loaded_at=TimestampNTZType(),
    row_count=LongType(),
    distinct_ids=LongType(),
    null_ids=LongType(),
)

_WINDOW_SUM_COLUMNS = (
    "requests",
    "errors",
    "throttled",
    "timeouts",
    "timed_requests",
    "total_ms",
)
_WINDOW_TOTALS_SCHEMA = schema_of(
    window_start=TimestampNTZType(),
    **dict.fromkeys(_WINDOW_SUM_COLUMNS, LongType()),
    max_ms=IntegerType(),
)


def check_arriving_loads(reloads: FileStreamSource, root: str) -> DataFrame:
    """Check streaming reloads for duplicate and null ids, and return the result for each load.

    A single stateful aggregation tracks the running totals and seen ids of each load, so
    processing time is proportional to the size of the micro-batch.
    """
    report_table = UpsertTable(
        reloads.spark, f"{root}/report", _LOAD_TOTALS_SCHEMA, LOAD_KEY
    )
    updates = (
        with_batch_time(
            reloads.read(schemas.RELOAD_SCHEMA).select(
                *LOAD_KEY, "id", isnull("id").alias("lacks_id")
            )
        )
        .groupingSets([LOAD_KEY, [*LOAD_KEY, "id"]], *LOAD_KEY, "id")
        .agg(
            count("*").alias("row_count"),
            count_if("lacks_id").alias("null_ids"),
            (is_first_arrival() & (grouping("id") == 0)).alias("is_new_id"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_metrics = batch_df.groupBy(*LOAD_KEY).agg(
            F.max("row_count").alias("row_count"),
            count_if("is_new_id").alias("distinct_ids"),
            F.max("null_ids").alias("null_ids"),
        )
        report_table.accumulate(
            load_metrics,
            batch_id,
            {"row_count": F.max, "distinct_ids": F.sum, "null_ids": F.max},
        )

    reloads.process(updates, f"{root}/checkpoint", process_batch)
    status = key_check_status(
        col("row_count") > col("distinct_ids"), col("null_ids") > 0
    )
    return report_table.read().withColumn("verdict", status)


def watch_fetch_health(
    responses: FileStreamSource, root: str, window: str = "10 minutes"
) -> DataFrame:
    """Aggregate error, throttling and latency metrics per event-time window, and return all windows.

    No watermark is used: each request is counted once in its window, even if it is logged late or more than once.
    """
    metrics_table = UpsertTable(
        responses.spark, f"{root}/windows", _WINDOW_TOTALS_SCHEMA, ("window_start",)
    )
    new_requests = (
        with_batch_time(responses.read(schemas.RESPONSE_SCHEMA))
        .groupBy(*REQUEST_KEY, "fetched_at", "elapsed_ms", "status")
        .agg(is_first_arrival().alias("is_new"))
        .filter("is_new")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics = batch_df.groupBy(
            F.window("fetched_at", window)["start"].alias("window_start")
        ).agg(
            count("*").alias("requests"),
            count_if(is_error()).alias("errors"),
            count_if(col("status") == HTTP_THROTTLED).alias("throttled"),
            count_if(isnull("status")).alias("timeouts"),
            count("elapsed_ms").alias("timed_requests"),
            F.sum("elapsed_ms").alias("total_ms"),
            F.max("elapsed_ms").alias("max_ms"),
        )
        metrics_table.accumulate(
            metrics,
            batch_id,
            dict.fromkeys(_WINDOW_SUM_COLUMNS, F.sum) | {"max_ms": F.max},
        )

    responses.process(new_requests, f"{root}/checkpoint", process_batch)
    mean_ms = try_divide("total_ms", "timed_requests").alias("mean_ms")
    return metrics_table.read().select(
        "window_start", "requests", "errors", "throttled", "timeouts", mean_ms, "max_ms"
    )
