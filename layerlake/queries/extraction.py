"""Queries on the response log `feed_pages`."""

from pyspark.sql import DataFrame, SparkSession

from layerlake.operators.calendar import get_snapshot_dates
from layerlake.operators.pages import (
    get_successful_pages,
    decode_records,
    summarize_feeds,
)
from layerlake.plans.open_schema import (
    parse_all_fields,
    explode_new_fields,
    open_schema_layer,
)
from layerlake.reports import extraction
from layerlake.schemas import RAW_FIELDS, RAW_RECORD_SCHEMA
from layerlake.sources.feeds import REPLAYED_PAGES_PER_COMMIT, Crawler, ResponseLog
from layerlake.sources.tables import read_table
from layerlake.workspace import work_folder


def paged_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crawl all feeds in parallel by replaying the response log, and report where and why each stopped."""
    responses_df = read_table(spark, sf_dir, "feed_pages")
    source = ResponseLog(responses_df)
    crawler = Crawler(
        source,
        responses_df,
        work_folder(spark, "responses"),
        pages_per_commit=REPLAYED_PAGES_PER_COMMIT,
    )
    return summarize_feeds(
        crawler.responses(get_snapshot_dates(responses_df)), source.page_size
    )


def page_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the status and body of each logged response to diagnose failed extracts and retries."""
    return extraction.audit_responses(read_table(spark, sf_dir, "feed_pages"))


def json_page_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode every readable page into typed records, including pages from failed extracts."""
    return decode_records(
        get_successful_pages(read_table(spark, sf_dir, "feed_pages")), RAW_RECORD_SCHEMA
    )


def json_infer_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each day's record schema to detect new fields and type drift."""
    return extraction.infer_fields(read_table(spark, sf_dir, "feed_pages"), RAW_FIELDS)


def bronze_new_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write records with any new fields added by the API, and return the values of those fields."""
    responses_df = read_table(spark, sf_dir, "feed_pages")
    layer = open_schema_layer(spark, work_folder(spark, "open-bronze"))
    layer.write(
        parse_all_fields(get_successful_pages(responses_df)),
        get_snapshot_dates(responses_df),
    )
    return explode_new_fields(layer.read())


def page_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace ids duplicated by pagination drift back to their source pages."""
    return extraction.find_duplicate_deliveries(read_table(spark, sf_dir, "feed_pages"))


def fetch_time_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the fetch times, retries and errors of each daily extract."""
    return extraction.fetch_times(read_table(spark, sf_dir, "feed_pages"))


def approx_fetch_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate median and tail latency per day and status, for tuning timeouts and parallelism."""
    return extraction.fetch_percentiles(read_table(spark, sf_dir, "feed_pages"))
