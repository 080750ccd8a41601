"""Bronze job: ingest paginated responses into raw daily snapshots."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, format_string, min_by, when

from layerlake.operators.calendar import filter_by_dates
from layerlake.operators.pages import (
    COMPLETE,
    decode_records,
    find_stop_pages,
    get_pages_until_stop,
)
from layerlake.plans.lake import BRONZE
from layerlake.plans.open_schema import parse_all_fields, with_new_fields
from layerlake.plans.outcomes import Outcome, report_outcomes
from layerlake.schemas import DAY, RAW_RECORD_SCHEMA
from layerlake.session import cached
from layerlake.sources.feeds import Feed
from layerlake.sources.layers import Layer


def extract(
    feed: Feed,
    bronze: Layer,
    days: Sequence[date],
    *,
    resume: bool = False,
    keep_new_fields: bool = False,
) -> list[Outcome]:
    """Ingest the records of each day whose feeds all reach an empty page without errors.

    Every required page is validated before anything is written. A day with a missing or invalid
    page is reported as failed, and its existing bronze data is left unchanged. Responses are
    refetched unless `resume` is set. With `keep_new_fields`, undeclared fields are stored too; read
    them through `with_new_fields`.
    """
    if not resume:
        feed.forget(days)
    responses = feed.responses(days)
    with cached(find_stop_pages(responses)) as stop_pages:
        failures = _get_feed_failures(stop_pages, days)
        write_bronze_snapshots(
            responses,
            stop_pages,
            bronze,
            set(days) - set(failures),
            keep_new_fields=keep_new_fields,
        )
    return report_outcomes(BRONZE, days, failures)


def write_bronze_snapshots(
    responses: DataFrame,
    stop_pages: DataFrame,
    bronze: Layer,
    days: Collection[date],
    *,
    keep_new_fields: bool = False,
) -> None:
    """Write all records before each feed's stop page, including duplicates, as the bronze snapshots for `days`."""
    pages = get_pages_until_stop(filter_by_dates(responses, days), stop_pages)
    if keep_new_fields:
        with_new_fields(bronze).write(parse_all_fields(pages), days)
    else:
        bronze.write(decode_records(pages, RAW_RECORD_SCHEMA), days)


def _get_feed_failures(stop_pages: DataFrame, days: Sequence[date]) -> dict[date, str]:
    is_failed = col("outcome") != COMPLETE
    error_message = format_string(
        "feed %d: %s at page %d", "feed_id", "outcome", "stop_page"
    )
    daily_stats = stop_pages.groupBy(DAY).agg(
        count_if(is_failed).alias("broken"),
        min_by(error_message, when(is_failed, col("feed_id"))).alias("example"),
    )
    stats_by_day = {row[DAY]: row for row in daily_stats.collect()}
    no_response_failures = {
        day: "no feed answered" for day in days if day not in stats_by_day
    }
    return no_response_failures | {
        day: f"{row['broken']} broken feed(s), such as {row['example']}"
        for day, row in stats_by_day.items()
        if row["broken"]
    }
