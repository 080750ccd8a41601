"""A page source that calls a web service from the executors."""

import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import groupby
from operator import itemgetter
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from layerlake import __version__
from layerlake.operators.pages import HTTP_OK, HTTP_THROTTLED, PAGE_SIZE
from layerlake.schemas import FEED_KEY, PAGE_KEY, RESPONSE_SCHEMA

HttpResult = tuple[int | None, str | None]

_HEADERS = {"Accept": "application/json", "User-Agent": f"layerlake/{__version__}"}
_READ_BYTES = 65_536
_EMPTY_ARRAY = re.compile(r"\s*\[\s*\]\s*")


def http_get(url: str, timeout_s: float) -> HttpResult:
    """Send a GET request and return its status and body, or `(None, None)` on a timeout or transport error."""
    deadline = time.monotonic() + timeout_s
    try:
        try:
            response = urlopen(Request(url, headers=_HEADERS), timeout=timeout_s)
        except HTTPError as error:
            response = error
        with response:
            content = bytearray()
            while chunk := response.read1(_READ_BYTES):
                if time.monotonic() > deadline:
                    return None, None
                content += chunk
            return response.status or HTTP_OK, content.decode(
                "utf-8-sig", errors="replace"
            )
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpSource:
    """Fetches pages with at most `max_in_flight` concurrent requests across the cluster.

    `url` is a template with the fields `{page}`, `{page_size}`, `{feed_id}` and `{snapshot_date}`.
    Timeouts, throttling and server errors are retried up to `retries` times, with exponential
    backoff that starts at `backoff_s` and doubles each time. Every attempt produces one output row.

    Each task fetches its pages in order and stops reading a feed at the first empty or failed page,
    so at most `max_in_flight` requests are made past the end of a feed.
    """

    url: str
    page_size: int = PAGE_SIZE
    max_in_flight: int = 8
    timeout_s: float = 30.0
    retries: int = 2
    backoff_s: float = 1.0
    get: Callable[[str, float], HttpResult] = http_get

    def fetch(self, requests_df: DataFrame, pages: range) -> DataFrame:
        partitioned_df = requests_df.repartition(
            self.max_in_flight, *PAGE_KEY
        ).sortWithinPartitions(*PAGE_KEY)
        return partitioned_df.mapInArrow(self._fetch_batches, RESPONSE_SCHEMA)

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(RESPONSE_SCHEMA)
        requests = (request for batch in batches for request in batch.to_pylist())
        for _, feed_requests in groupby(requests, key=itemgetter(*FEED_KEY)):
            for request in feed_requests:
                attempts = list(self._attempts(request))
                yield pa.RecordBatch.from_pylist(attempts, schema)
                if attempts[-1]["status"] != HTTP_OK or _EMPTY_ARRAY.fullmatch(
                    attempts[-1]["body"] or ""
                ):
                    break

    def _attempts(self, request: dict) -> Iterator[dict]:
        url = self.url.format(page_size=self.page_size, **request)
        for retry in range(self.retries + 1):
            if retry:
                time.sleep(self.backoff_s * 2 ** (retry - 1))
            fetched_at = datetime.now(UTC).replace(tzinfo=None)
            start_time = time.monotonic()
            status, body = self.get(url, self.timeout_s)
            yield request | {
                "attempt": request["attempt"] + retry,
                "fetched_at": fetched_at,
                "elapsed_ms": (
                    None
                    if status is None
                    else int(1000 * (time.monotonic() - start_time))
                ),
                "status": status,
                "body": body,
            }
            if status is not None and status != HTTP_THROTTLED and status < 500:
                return
