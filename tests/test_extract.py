import json
from collections import Counter
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError

import pytest

from layerlake.operators.pages import summarize_feeds
from layerlake.plans.bronze import extract
from layerlake.plans.open_schema import with_new_fields
from layerlake.plans.outcomes import DONE, FAILED
from layerlake.plans.refresh import refresh
from layerlake.schemas import BRONZE_SCHEMA, RESPONSE_SCHEMA
from layerlake.sources.feeds import Crawler, ResponseLog
from layerlake.sources.http import HttpSource, http_get
from tests.support import list_parquet_files, day, create_df, make_response, values

CRASH = -1


@dataclass
class FakeService:
    """Fake paginated API that treats each URL as a page number and logs every request to a file."""

    journal: Path
    pages: int
    statuses: dict[int, list[int | None]]

    def __call__(self, url: str, timeout_s: float):
        page = int(url)
        page_statuses = self.statuses.get(int(url), [])
        prior_attempts = self.requests()[page]
        with self.journal.open("a") as log_file:
            log_file.write(f"{page}\n")
        if page_statuses[prior_attempts : prior_attempts + 1] == [CRASH]:
            raise RuntimeError("stopped on purpose")
        if prior_attempts < len(page_statuses):
            return page_statuses[prior_attempts], None
        return 200, json.dumps([{"id": f"p{page}"}] if page <= self.pages else [])

    def requests(self) -> Counter:
        return (
            Counter(map(int, self.journal.read_text().split()))
            if self.journal.exists()
            else Counter()
        )


def make_response_log(spark, *responses: dict) -> ResponseLog:
    return ResponseLog(create_df(spark, responses, RESPONSE_SCHEMA))


def make_crawler(spark, tmp_path, source) -> Crawler:
    feeds_df = create_df(spark, [make_response(1, None)], RESPONSE_SCHEMA)
    return Crawler(source, feeds_df, str(tmp_path / "store"), first_wave=2, growth=2)


def test_pagination_stops_at_first_empty_page(spark, lake):
    source = make_response_log(
        spark,
        *[
            make_response(1, ["a", "b"]),
            make_response(2, ["b"]),
            make_response(2, ["b"]),
            make_response(3, ["c", "d"]),
            make_response(4, []),
        ],
        *[make_response(5, ["late"]), make_response(6, None, status=500)],
        *[
            make_response(1, ["old"], on=2),
            make_response(1, ["new"], on=2, attempt=2),
            make_response(2, [], on=2),
        ],
    )
    assert {
        outcome.state for outcome in extract(source, lake.bronze, [day(1), day(2)])
    } == {DONE}
    assert values(lake.bronze.read([day(1)]), "id") == ["a", "b", "b", "c", "d"]
    assert values(lake.bronze.read([day(2)]), "id") == ["new"]


@pytest.mark.parametrize(
    ("second_page", "reason"),
    [
        (make_response(2, "[]", status=429), "bad_status at page 2"),
        (make_response(2, None, status=None), "bad_status at page 2"),
        (make_response(2, "not JSON"), "bad_body at page 2"),
        (make_response(9, []), "missing_page at page 2"),
    ],
)
def test_feed_error_fails_partition_and_leaves_bronze_unchanged(
    spark, lake, second_page, reason
):
    extract(
        make_response_log(spark, make_response(1, ["kept"]), make_response(2, [])),
        lake.bronze,
        [day(1)],
    )
    files_before = list_parquet_files(lake.bronze.root)
    failing_source = make_response_log(
        spark,
        make_response(1, ["a"]),
        second_page,
        make_response(3, []),
        make_response(1, [], feed=2),
    )
    (outcome,) = extract(failing_source, lake.bronze, [day(1)])
    assert outcome.state == FAILED and reason in outcome.reason
    assert list_parquet_files(lake.bronze.root) == files_before


def test_empty_feed_writes_empty_snapshot_but_missing_feed_fails(spark, lake):
    outcomes = extract(
        make_response_log(spark, make_response(1, [])), lake.bronze, [day(1), day(2)]
    )
    assert [outcome.state for outcome in outcomes] == [DONE, FAILED]
    assert lake.bronze.days() == [day(1)]
    assert lake.bronze.read().schema == BRONZE_SCHEMA
    assert spark.read.parquet(lake.bronze.day_path(day(1))).count() == 0


def test_fields_resolve_by_name_and_invalid_values_become_null(spark, lake):
    records = [
        {"longitude": 1, "id": "a", "postal_code": 7, "unknown": {"id": "x"}},
        {"id": "b", "Longitude": 9, "longitude": "1.5", "postal_code": "007"},
        {"id": "c", "longitude": "n/a", "POSTAL_CODE": "1"},
    ]
    extract(
        make_response_log(spark, make_response(1, records), make_response(2, [])),
        lake.bronze,
        [day(1)],
    )
    actual = values(lake.bronze.read(), "id", "longitude", "postal_code")
    assert actual == [("a", 1.0, "7"), ("b", 1.5, "007"), ("c", None, None)]


def test_crawler_detects_last_page_and_retries_only_transient_errors(
    spark, lake, tmp_path
):
    service = FakeService(
        tmp_path / "journal", pages=7, statuses={2: [None, 429], 9: [404, 404]}
    )
    crawler = make_crawler(
        spark, tmp_path, HttpSource("{page}", max_in_flight=3, backoff_s=0, get=service)
    )
    extract(crawler, lake.bronze, [day(1)])
    assert values(lake.bronze.read(), "id") == [f"p{page}" for page in range(1, 8)]
    min_requests = Counter(dict.fromkeys(range(1, 9), 1) | {2: 3})
    extra_requests = service.requests() - min_requests
    assert (
        service.requests() >= min_requests
        and extra_requests.total() < 3
        and all(page > 8 for page in extra_requests)
    )


def test_resumed_crawl_skips_successful_pages(spark, lake, tmp_path):
    service = FakeService(tmp_path / "journal", pages=3, statuses={2: [503, 503]})
    crawler = make_crawler(
        spark,
        tmp_path,
        HttpSource("{page}", max_in_flight=1, retries=1, backoff_s=0, get=service),
    )
    assert extract(crawler, lake.bronze, [day(1)])[0].state == FAILED
    assert service.requests() == {1: 1, 2: 2}
    assert extract(crawler, lake.bronze, [day(1)], resume=True)[0].state == DONE
    assert service.requests() == {1: 1, 2: 3, 3: 1, 4: 1}
    assert values(lake.bronze.read(), "id") == ["p1", "p2", "p3"]


def test_rerun_with_same_store_refetches_pages(spark, lake, tmp_path):
    for page_count in (3, 1):
        service = FakeService(
            tmp_path / f"journal-{page_count}", page_count, statuses={}
        )
        extract(
            make_crawler(
                spark, tmp_path, HttpSource("{page}", max_in_flight=1, get=service)
            ),
            lake.bronze,
            [day(1)],
        )
        assert service.requests() == dict.fromkeys(range(1, page_count + 2), 1)
    assert values(lake.bronze.read(), "id") == ["p1"]


def test_resume_after_crash_refetches_only_uncommitted_batch(spark, lake, tmp_path):
    service = FakeService(tmp_path / "journal", pages=120, statuses={100: [CRASH]})
    feeds_df = create_df(spark, [make_response(1, None)], RESPONSE_SCHEMA)
    crawler = Crawler(
        HttpSource("{page}", max_in_flight=1, get=service),
        feeds_df,
        f"{tmp_path}/store",
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        extract(crawler, lake.bronze, [day(1)])
    extract(crawler, lake.bronze, [day(1)], resume=True)
    assert lake.bronze.read().count() == 120
    assert (
        sum(attempts - 1 for attempts in service.requests().values())
        <= crawler.pages_per_commit
        == 32
    )


def test_crawls_many_feeds_in_batches(spark, tmp_path):
    source = make_response_log(
        spark,
        *[
            make_response(page, ["a"] * (2 - page), feed=feed)
            for feed in range(9)
            for page in (1, 2)
        ],
    )
    crawler = Crawler(
        source, source.log, str(tmp_path), first_wave=2, pages_per_commit=8
    )
    assert (
        values(summarize_feeds(crawler.responses([day(1)])), "outcome", "record_count")
        == [("complete", 1)] * 9
    )


def test_bronze_keeps_new_fields_when_enabled(spark, lake):
    source = make_response_log(
        spark, make_response(1, [{"id": "a", "taps": 12}]), make_response(2, [])
    )
    refresh(source, lake, [day(1)], keep_new_fields=True)
    assert values(with_new_fields(lake.bronze).read(), "new_fields") == [{"taps": "12"}]
    assert lake.bronze.read().schema == BRONZE_SCHEMA and values(
        lake.gold.read(), "brewery_count"
    ) == [1]


def test_unresponsive_feed_reports_missing_first_page(spark, tmp_path):
    crawler = make_crawler(
        spark, tmp_path, make_response_log(spark, make_response(50, ["a"]))
    )
    assert values(summarize_feeds(crawler.responses([day(1)]))) == [
        (day(1), 1, "missing_page", 1, 0, 0)
    ]


def test_partition_count_limits_concurrent_requests(spark):
    requests_df = create_df(
        spark, [make_response(page, None) for page in range(1, 41)], RESPONSE_SCHEMA
    )
    assert (
        HttpSource("{page}", max_in_flight=3)
        .fetch(requests_df, range(1, 41))
        .rdd.getNumPartitions()
        == 3
    )


def test_http_get_returns_none_on_io_error_or_timeout(tmp_path):
    page_path = tmp_path / "1.json"
    page_path.write_text('[{"id":"é"}]', encoding="utf-8")
    assert http_get(page_path.as_uri(), 5) == (200, '[{"id":"é"}]')
    assert http_get(page_path.as_uri(), 0) == (None, None)
    assert http_get((tmp_path / "2.json").as_uri(), 5) == (None, None)


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_rate_limit_error(request, timeout):
        raise HTTPError(
            request.full_url, 429, "Too Many Requests", {}, BytesIO(b"slow down")
        )

    monkeypatch.setattr("layerlake.sources.http.urlopen", raise_rate_limit_error)
    assert http_get("https://directory.example/1", 5) == (429, "slow down")
