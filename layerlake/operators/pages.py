"""Operators for paginated response logs: classify responses, find each feed's stop page and decode records.

Response bodies are large, so they are classified and decoded in the scan stage. Only classification
results, page keys and the bodies of pages that were logged more than once are shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    struct,
    try_add,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from layerlake.functions.json import (
    number_from_text,
    object_count,
    parse_objects_as_structs,
)
from layerlake.operators.joins import null_safe_join, split_by_keys
from layerlake.schemas import FEED_KEY, PAGE_KEY

PAGE_SIZE = 200
HTTP_OK = 200
HTTP_THROTTLED = 429

# Response classifications, stored in the `verdict` column.
OK = "ok"
EMPTY = "empty"
NO_RESPONSE = "no_response"
BAD_STATUS = "bad_status"
BAD_BODY = "bad_body"

# Feed outcomes, in addition to BAD_STATUS and BAD_BODY.
COMPLETE = "complete"
MISSING_PAGE = "missing_page"


def is_error() -> Column:
    """Return a predicate matching requests that timed out or returned a non-200 status."""
    return ~col("status").eqNullSafe(HTTP_OK)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add a `verdict` to each response, and its `record_count` if it is valid (`ok` or `empty`)."""
    counted_df = responses.withColumn(
        "record_count", when(~is_error(), object_count(col("body")))
    )
    return counted_df.withColumn(
        "verdict",
        when(col("status").isNull(), NO_RESPONSE)
        .when(is_error(), BAD_STATUS)
        .when(col("record_count").isNull(), BAD_BODY)
        .when(col("record_count") == 0, EMPTY)
        .otherwise(OK),
    )


def get_latest_attempts(responses: DataFrame) -> DataFrame:
    """Return the latest attempt for each page. Spark drops earlier attempts both before and after the shuffle."""
    page_window = Window.partitionBy(*PAGE_KEY).orderBy(desc("attempt"))
    return (
        responses.withColumn("recency", row_number().over(page_window))
        .filter("recency = 1")
        .drop("recency")
    )


def get_latest_responses(
    responses: DataFrame, flag_pages: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Like `get_latest_attempts`, but avoid shuffling the bodies of pages that were logged only once.

    If given, `flag_pages` must add `is_wanted` to any DataFrame with page keys; only flagged pages are returned.
    """
    flag_pages = flag_pages or (lambda pages: pages.withColumn("is_wanted", lit(True)))
    pages_to_resolve = flag_pages(responses.groupBy(*PAGE_KEY).count()).filter(
        "count > 1 OR is_wanted IS NOT TRUE"
    )
    candidates, passthrough = split_by_keys(
        responses, pages_to_resolve.select(*PAGE_KEY)
    )
    return passthrough.union(
        flag_pages(get_latest_attempts(candidates))
        .filter("is_wanted")
        .select(*passthrough.columns)
    )


def get_successful_pages(responses: DataFrame) -> DataFrame:
    """Return each page's latest attempt if it has status 200. The body may still be malformed."""
    return get_latest_responses(responses).filter(~is_error())


def find_stop_pages(classified_df: DataFrame) -> DataFrame:
    """Find where pagination from page 1 stops in each feed (`stop_page`), and why (`outcome`).

    The stop page is page 1, a logged page or the page after one. Each response emits those three
    candidates, and the lowest candidate without records is the stop page. This takes two aggregations
    and no per-feed sort, so even a very long feed is distributed across the cluster.
    """

    def build_candidate(page: Column, attempt: Column, verdict: Column) -> Column:
        return struct(
            page.alias("page"), attempt.alias("attempt"), verdict.alias("verdict")
        )

    null_value = lit(None)
    candidates = array(
        build_candidate(col("page"), col("attempt"), col("verdict")),
        build_candidate(try_add("page", lit(1)), null_value, null_value),
        build_candidate(lit(1), null_value, null_value),
    )
    stop_verdict = min_by("verdict", "page")
    outcome = (
        when(stop_verdict.isNull(), MISSING_PAGE)
        .when(stop_verdict == EMPTY, COMPLETE)
        .when(stop_verdict == BAD_BODY, BAD_BODY)
        .otherwise(BAD_STATUS)
    )
    return (
        classified_df.select(*FEED_KEY, inline(candidates))
        .filter(col("page") >= 1)
        .groupBy(*PAGE_KEY)
        .agg(max_by("verdict", "attempt").alias("verdict"))
        .filter(~col("verdict").eqNullSafe(OK))
        .groupBy(*FEED_KEY)
        .agg(outcome.alias("outcome"), F.min("page").alias("stop_page"))
    )


def get_pages_until_stop(responses: DataFrame, stop_pages: DataFrame) -> DataFrame:
    """Return the successful pages through each feed's `stop_page`, which itself never has a parseable record."""

    def flag_pages(pages: DataFrame) -> DataFrame:
        joined_df = null_safe_join(
            pages, stop_pages.select(*FEED_KEY, "stop_page"), FEED_KEY, "left"
        )
        return joined_df.withColumn(
            "is_wanted", col("page").between(1, col("stop_page"))
        )

    return get_latest_responses(responses, flag_pages).filter(~is_error())


def summarize_feeds(classified_df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Extend `find_stop_pages` with the `record_count` and number of `short_pages` read before each stop page."""
    pages = get_latest_attempts(
        classified_df.select(*PAGE_KEY, "attempt", "verdict", "record_count")
    )
    was_read = (col("page") >= 1) & (col("page") < col("stop_page"))
    return (
        null_safe_join(pages, find_stop_pages(classified_df), FEED_KEY)
        .groupBy(*FEED_KEY, "outcome", "stop_page")
        .agg(
            F.sum(when(was_read, col("record_count")).otherwise(0)).alias(
                "record_count"
            ),
            count_if(was_read & (col("record_count") < page_size)).alias("short_pages"),
        )
    )


def decode_records(pages: DataFrame, schema: StructType) -> DataFrame:
    """Return one typed row per JSON object in each parseable body, with its page key and 1-based `position`.

    Fields are parsed as strings and cast individually, so a value that fails to cast
    becomes null without affecting the rest of its record.
    """

    def cast_field(field: StructField) -> Column:
        text = col("record")[field.name]
        value = (
            number_from_text(text)
            if field.dataType == DoubleType()
            else text.try_cast(field.dataType)
        )
        return value.alias(field.name)

    records = posexplode(parse_objects_as_structs(col("body"), schema.names)).alias(
        "index", "record"
    )
    return pages.select(*PAGE_KEY, records).select(
        *PAGE_KEY, (col("index") + 1).alias("position"), *map(cast_field, schema.fields)
    )
