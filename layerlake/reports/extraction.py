"""Reports on the directory API's response log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    avg,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    percentile_approx,
    when,
)

from layerlake.functions.json import (
    field_name,
    parse_objects_as_structs,
    objects_as_tagged_maps,
    infer_value_type,
)
from layerlake.operators.joins import null_safe_join
from layerlake.operators.pages import (
    get_successful_pages,
    classify_responses,
    get_latest_attempts,
    is_error,
)
from layerlake.schemas import DAY, FEED_KEY, PAGE_KEY, REQUEST_KEY

_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return one row per request with its `verdict`, `record_count` and whether it is the page's final attempt."""
    classified_df = (
        classify_responses(responses)
        .select(*REQUEST_KEY, "verdict", "record_count")
        .distinct()
    )
    final_attempts = responses.groupBy(*PAGE_KEY).agg(
        F.max("attempt").alias("final_attempt")
    )
    is_final = col("attempt") == col("final_attempt")
    return null_safe_join(classified_df, final_attempts, PAGE_KEY).select(
        *classified_df.columns, is_final.alias("is_final")
    )


def infer_fields(responses: DataFrame, declared_fields: Sequence[str]) -> DataFrame:
    """Infer each day's top-level JSON fields and their common types from all values, without sampling."""
    type_counts = (
        get_successful_pages(responses)
        .select(DAY, explode(objects_as_tagged_maps(col("body"))).alias("record"))
        .select(DAY, explode("record"))
        .groupBy(DAY, "key", infer_value_type(col("value")).alias("kind"))
        .agg(count("value").alias("values"))
    )
    common_type = (
        when(F.min("kind") == F.max("kind"), F.min("kind"))
        .when(bool_and(col("kind").isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return (
        type_counts.groupBy(DAY, field_name(col("key")).alias("field_name"))
        .agg(common_type.alias("inferred_type"), F.sum("values").alias("value_count"))
        .withColumn("is_declared", col("field_name").isin(*declared_fields))
    )


def find_duplicate_deliveries(responses: DataFrame, key: str = "id") -> DataFrame:
    """Find keys that a feed returned more than once before its first empty page, with their page range.

    Unreadable pages are skipped. Response bodies are reduced to their keys before any shuffle.
    """
    keys = when(~is_error(), parse_objects_as_structs(col("body"), [key])[key])
    pages = get_latest_attempts(
        responses.filter(col("page") >= 1).select(*REQUEST_KEY, keys.alias("keys"))
    )
    end_pages = pages.groupBy(*FEED_KEY).agg(
        F.min(when(array_size("keys") == 0, col("page"))).alias("end_page")
    )
    return (
        null_safe_join(pages, end_pages, FEED_KEY)
        .filter(col("end_page").isNull() | (col("page") < col("end_page")))
        .select(*PAGE_KEY, explode(array_compact("keys")).alias(key))
        .groupBy(*FEED_KEY, key)
        .agg(
            count("*").alias("deliveries"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
        .filter(col("deliveries") > 1)
    )


def fetch_times(responses: DataFrame) -> DataFrame:
    """Summarize requests, retries, errors and latency for each daily extract."""
    page_count = count_distinct("feed_id", "page")
    return (
        _get_request_metadata(responses)
        .groupBy(DAY)
        .agg(
            count("*").alias("requests"),
            page_count.alias("pages"),
            (count("*") - page_count).alias("retries"),
            count_if(is_error()).alias("errors"),
            F.sum("elapsed_ms").alias("total_ms"),
            avg("elapsed_ms").alias("mean_ms"),
            F.max("elapsed_ms").alias("max_ms"),
            F.min("fetched_at").alias("first_request"),
            F.max("fetched_at").alias("last_request"),
        )
    )


def fetch_percentiles(responses: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate median and tail latency per day and status, with a relative rank error of at most `1 / accuracy`."""
    percentiles = percentile_approx("elapsed_ms", list(_PERCENTILES.values()), accuracy)
    return (
        _get_request_metadata(responses)
        .filter(col("elapsed_ms").isNotNull())
        .groupBy(DAY, "status")
        .agg(
            count("*").alias("requests"),
            *[percentiles[i].alias(name) for i, name in enumerate(_PERCENTILES)]
        )
    )


def _get_request_metadata(responses: DataFrame) -> DataFrame:
    """Return one row per request, without reading the response body column."""
    return responses.select(
        *REQUEST_KEY, "fetched_at", "elapsed_ms", "status"
    ).distinct()
