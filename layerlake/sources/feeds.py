"""Feeds that supply the extract job with the API responses for each snapshot date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from math import ceil
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from layerlake.operators.calendar import filter_by_dates
from layerlake.operators.pages import (
    COMPLETE,
    EMPTY,
    OK,
    PAGE_SIZE,
    classify_responses,
    find_stop_pages,
    get_latest_responses,
)
from layerlake.schemas import VALIDATED_RESPONSE_SCHEMA, FEED_KEY, PAGE_KEY
from layerlake.session import cached
from layerlake.sources.layers import Layer

# Replaying a log costs one scan per batch and almost nothing per page, so use large batches.
REPLAYED_PAGES_PER_COMMIT = 1 << 20


class Feed(Protocol):
    def responses(self, days: Sequence[date]) -> DataFrame:
        """Return the responses for the given dates, with the columns of `schemas.VALIDATED_RESPONSE_SCHEMA`."""

    def forget(self, days: Sequence[date]) -> None:
        """Invalidate anything that previous calls to `responses` stored for these dates."""


class PageSource(Protocol):
    """A paginated service that supports fetching pages in bulk."""

    page_size: int

    def fetch(self, requests_df: DataFrame, pages: range) -> DataFrame:
        """Fetch the requests in `requests_df` (page key and initial `attempt` number), all within `pages`.

        The result has the columns of `schemas.RESPONSE_SCHEMA`. A page with no row is treated as missing.
        """


@dataclass(frozen=True)
class ResponseLog:
    """Previously logged responses, used directly as a `Feed` or replayed as a `PageSource`."""

    log: DataFrame
    page_size: int = PAGE_SIZE

    def responses(self, days: Sequence[date]) -> DataFrame:
        return classify_responses(filter_by_dates(self.log, days))

    def forget(self, days: Sequence[date]) -> None:
        """Do nothing, as a response log keeps no state between calls."""

    def fetch(self, requests_df: DataFrame, pages: range) -> DataFrame:
        in_range_df = self.log.filter(col("page").between(pages[0], pages[-1]))
        requested_df = requests_df.select(*PAGE_KEY, lit(True).alias("is_wanted"))
        return get_latest_responses(
            in_range_df,
            lambda log_df: log_df.join(requested_df, list(PAGE_KEY), "left"),
        )


@dataclass(frozen=True)
class Crawler:
    """A `Feed` that reads paginated feeds of unknown length from a `PageSource`.

    `feeds` lists the `snapshot_date` and `feed_id` of each feed to read. Pages are requested in
    batches, one Spark job each. A feed continues to the next batch only if every page in the current
    one contained records. Batch size grows by a factor of `growth`, up to about `pages_per_commit` requests.

    Each batch is committed under `store_root` before it is read. Until `forget` is called, later crawls
    request only pages with no usable stored response, so a restart repeats at most one batch.
    """

    source: PageSource
    feeds: DataFrame
    store_root: str
    first_wave: int = 8
    growth: int = 16
    pages_per_commit: int = 32

    def responses(self, days: Sequence[date]) -> DataFrame:
        stored_df = self._stored(days)
        feeds_df = filter_by_dates(self.feeds, days).select(*FEED_KEY).distinct()
        complete_df = find_stop_pages(stored_df).filter(col("outcome") == COMPLETE)
        with cached(
            feeds_df.join(complete_df, list(FEED_KEY), "left_anti")
        ) as incomplete_df:
            num_buckets = ceil(
                incomplete_df.count() * min(self.first_wave / self.pages_per_commit, 1)
            )
            for bucket in range(num_buckets):
                self._crawl(
                    incomplete_df.filter(
                        pmod(xxhash64(*FEED_KEY), num_buckets) == bucket
                    ),
                    stored_df,
                )
        return _with_placeholder_responses(self._stored(days), feeds_df)

    def forget(self, days: Sequence[date]) -> None:
        self._store.withdraw(days)

    @property
    def _store(self) -> Layer:
        return Layer(
            self.feeds.sparkSession, self.store_root, VALIDATED_RESPONSE_SCHEMA
        )

    def _stored(self, days: Sequence[date]) -> DataFrame:
        return self._store.read(self._store.days(days))

    def _crawl(self, feeds_df: DataFrame, stored_df: DataFrame) -> None:
        remaining_df = feeds_df
        first_page = 1
        pages_per_feed = self.first_wave
        while True:
            with cached(
                remaining_df.withColumn("first_page", lit(first_page).cast("long"))
            ) as pending_df:
                if not (num_feeds := pending_df.count()):
                    return
                pages = range(
                    first_page,
                    first_page
                    + max(min(pages_per_feed, self.pages_per_commit // num_feeds), 1),
                )
                editions = self._store.append(
                    classify_responses(
                        self.source.fetch(
                            _build_pending_requests(pending_df, pages, stored_df), pages
                        )
                    )
                )
            responses_df = stored_df.union(
                self._store.read_editions(editions).select(*stored_df.columns)
            )
            remaining_df = feeds_df.join(
                _get_unexhausted_feeds(responses_df, pages), list(FEED_KEY), "left_semi"
            )
            first_page = pages.stop
            pages_per_feed = len(pages) * self.growth


def _build_pending_requests(
    feeds_df: DataFrame, pages: range, stored_df: DataFrame
) -> DataFrame:
    """Return each feed's `pages` that have no usable response in `stored_df`, with their next attempt number."""
    candidates_df = feeds_df.withColumn(
        "page", explode(sequence("first_page", lit(pages[-1])))
    )
    attempts_df = (
        stored_df.filter(col("page").between(pages[0], pages[-1]))
        .groupBy(*PAGE_KEY)
        .agg(
            F.max("attempt").alias("attempts"),
            bool_or(col("verdict").isin(OK, EMPTY)).alias("is_answered"),
        )
    )
    return (
        candidates_df.join(attempts_df, list(PAGE_KEY), "left")
        .filter(~col("is_answered").eqNullSafe(True))
        .select(*PAGE_KEY, (coalesce("attempts", lit(0)) + 1).alias("attempt"))
    )


def _get_unexhausted_feeds(responses_df: DataFrame, pages: range) -> DataFrame:
    """Return the feeds that have records on every page in `pages`."""
    return (
        responses_df.filter(
            col("page").between(pages[0], pages[-1]) & (col("verdict") == OK)
        )
        .groupBy(*FEED_KEY)
        .agg(count_distinct("page").alias("filled"))
        .filter(col("filled") == len(pages))
    )


def _with_placeholder_responses(
    responses_df: DataFrame, feeds_df: DataFrame
) -> DataFrame:
    """Add a placeholder for page 1 so every feed appears in the result. Any real attempt takes precedence."""
    return responses_df.unionByName(
        feeds_df.withColumn("page", lit(1)), allowMissingColumns=True
    )
