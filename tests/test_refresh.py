from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from layerlake import schemas
from layerlake.plans.backfill import apply_reloads, get_counts_with_lineage
from layerlake.plans.catalog import (
    create_counts_temp_view,
    register_parquet_view,
    register_layer_temp_views,
    sync_catalog,
)
from layerlake.plans.gates import validate_days
from layerlake.plans.lake import BRONZE, SILVER
from layerlake.plans.outcomes import RunLog
from layerlake.plans.refresh import ResumableRefresh, publish, refresh, run_status
from layerlake.plans.screening import publish_with_anomaly_check
from layerlake.plans.silver import clean
from layerlake.schemas import RELOAD_SCHEMA, RESPONSE_SCHEMA
from layerlake.session import settings
from layerlake.sources.feeds import ResponseLog
from layerlake.sources.layers import DataFrameDailyTable
from tests.support import (
    list_parquet_files,
    day,
    create_df,
    listing,
    make_response,
    count_rows_read,
    values,
    write_parquet_file,
)

DAYS = [day(1), day(2), day(3), day(4)]
MIXED_DAYS = [
    *[make_response(1, ["a", "b", "b"]), make_response(2, [])],
    make_response(1, None, on=2, status=500),
    *[
        make_response(1, ["a", {"id": "a", "name": "other"}], on=3),
        make_response(2, [], on=3),
    ],
    make_response(1, [], on=4),
]
END_STATES = {
    day(1): ["done", "done", "done"],
    day(2): ["failed", "skipped", "skipped"],
    day(3): ["done", "failed", "skipped"],
    day(4): ["done", "done", "done"],
}


@dataclass
class SequencedFeed:
    """Stub feed that delegates each call to the next item in `answers`, or raises it if it is an exception."""

    answers: list

    def forget(self, days):
        """Do nothing, as this stub caches no responses."""

    def responses(self, days):
        feed_or_error = self.answers.pop(0)
        if isinstance(feed_or_error, Exception):
            raise feed_or_error
        return feed_or_error.responses(days)


@pytest.fixture
def log(spark, tmp_path):
    return RunLog(spark, str(tmp_path / "runs"))


def make_feed(spark, responses) -> ResponseLog:
    return ResponseLog(create_df(spark, responses, RESPONSE_SCHEMA))


def states_by_day(outcomes) -> dict:
    return {
        snapshot_date: [
            outcome.state for outcome in outcomes if outcome.day == snapshot_date
        ]
        for snapshot_date in {o.day for o in outcomes}
    }


def test_failure_skips_downstream_layers_for_failed_day_only(spark, lake):
    assert (
        states_by_day(refresh(make_feed(spark, MIXED_DAYS), lake, DAYS)) == END_STATES
    )
    assert lake.bronze.days() == [day(1), day(3), day(4)]
    assert lake.silver.days() == lake.gold.days() == [day(1), day(4)]
    assert values(lake.gold.read(), "snapshot_date", "brewery_count") == [(day(1), 2)]


def test_refresh_is_idempotent_and_independent_of_page_size_and_key_order(spark, lake):
    records = [
        {
            "id": str(n),
            "brewery_type": "ab"[n % 2],
            "state": "xyz"[n % 3],
            "country": "Lo",
        }
        for n in range(30)
    ]
    reordered = [dict(reversed(record.items())) for record in records]
    responses = [
        make_response(
            1 + offset // page_size, source[offset : offset + page_size], on=day_num
        )
        for day_num, page_size, source in ((1, 30, records), (2, 7, reordered))
        for offset in range(0, 30 + page_size, page_size)
    ]
    expected = [
        (day(day_num), brewery_type, "Lo", region, 5)
        for day_num in (1, 2)
        for brewery_type in "ab"
        for region in "xyz"
    ]
    for _ in range(2):
        refresh(make_feed(spark, responses), lake, [day(1), day(2)])
        assert values(lake.gold.read()) == expected


def test_resume_skips_completed_layers_and_rebuilds_partial_writes(spark, lake, log):
    def create_run():
        return ResumableRefresh(
            make_feed(spark, MIXED_DAYS), lake, log, retry_delay=timedelta(0)
        )

    create_run().start(DAYS, through=BRONZE)
    bronze_files = list_parquet_files(lake.bronze.root)
    uncommitted_file = Path(
        lake.silver.day_path(day(1)),
        "edition=1",
        "country=Lo",
        "region=A",
        "part-0.parquet",
    )
    write_parquet_file(uncommitted_file, [listing("half-written")])
    assert values(run_status(lake, log, [day(1)]), "layer", "state") == [
        ("bronze", "done"),
        ("gold", "pending"),
        ("silver", "pending"),
    ]

    assert states_by_day(create_run().resume(DAYS)) == END_STATES
    assert list_parquet_files(lake.bronze.root) == bronze_files
    assert values(lake.silver.read(), "id") == ["a", "b"]

    all_files = list_parquet_files(Path(lake.gold.root).parent)
    assert states_by_day(create_run().resume(DAYS)) == END_STATES
    assert list_parquet_files(Path(lake.gold.root).parent) == all_files


def test_new_run_invalidates_downstream_layers(spark, lake, log):
    ResumableRefresh(
        make_feed(spark, [make_response(1, ["a"]), make_response(2, [])]), lake, log
    ).start([day(1)])
    rerun = ResumableRefresh(
        make_feed(spark, [make_response(1, ["a", "b"]), make_response(2, [])]),
        lake,
        log,
    )
    rerun.start([day(1)], through=SILVER)
    rerun.resume([day(1)])
    assert values(lake.gold.read(), "brewery_count") == [2]


@pytest.mark.parametrize("raises", [False, True])
def test_failed_layer_is_retried_once_after_ten_minutes(
    spark, lake, log, monkeypatch, raises
):
    sleep_calls = []
    monkeypatch.setattr("layerlake.plans.refresh.sleep", sleep_calls.append)
    first_attempt = (
        OSError("storage is away")
        if raises
        else make_feed(spark, [make_response(1, None, status=503)])
    )
    feed = SequencedFeed(
        [
            first_attempt,
            make_feed(spark, [make_response(1, ["a"]), make_response(2, [])]),
        ]
    )
    assert states_by_day(ResumableRefresh(feed, lake, log).start([day(1)])) == {
        day(1): ["done"] * 3
    }
    assert sleep_calls == [600]


def test_error_on_final_attempt_aborts_run(lake, log):
    feed = SequencedFeed([OSError("first"), OSError("second")])
    with pytest.raises(OSError, match="second"):
        ResumableRefresh(feed, lake, log, retry_delay=timedelta(0)).start([day(1)])


def test_reloads_repair_and_backfill_days_without_publishing_invalid_loads(
    spark, lake, log
):
    earlier_ts = datetime(2025, 3, 9, 2, 30)
    later_ts = datetime(2025, 3, 10)
    initial_rows = [
        listing("a", 1, state="A"),
        listing("b", 1, state="B"),
        listing(None, 2),
        listing("a", 4),
    ]
    publish(lake, lake.bronze.write(create_df(spark, initial_rows)))
    unaffected_files = {
        file
        for layer in lake.layers.values()
        for file in list_parquet_files(layer.day_path(day(4)))
    }
    reload_rows = [
        listing("a", 1, state="A", loaded_at=earlier_ts),
        listing(None, 1, loaded_at=later_ts),
        listing("c", 2, loaded_at=later_ts),
        listing("d", 3, loaded_at=earlier_ts),
    ]
    outcomes = apply_reloads(create_df(spark, reload_rows, RELOAD_SCHEMA), lake, log)

    assert [(o.day, o.layer, o.loaded_at) for o in outcomes if o.state == "failed"] == [
        (day(1), SILVER, later_ts)
    ]
    assert values(lake.bronze.read([day(1)]), "id") == [None]
    assert values(lake.silver.read([day(1)]), "region") == ["A"]
    lineage = values(get_counts_with_lineage(lake, log), "snapshot_date", "loaded_at")
    assert lineage == [
        (day(1), earlier_ts),
        (day(2), later_ts),
        (day(3), earlier_ts),
        (day(4), None),
    ]
    assert all(file.exists() for file in unaffected_files)
    assert apply_reloads(create_df(spark, reload_rows, RELOAD_SCHEMA), lake, log) == []


def test_reloads_with_empty_null_and_duplicate_ids_are_validated_independently(
    spark, lake, log
):
    ids_by_day = {
        1: ["", "a", "b"],
        2: ["", "", "a", "b"],
        3: ["", "a", None],
        4: [None, None],
        5: ["", "a", "b"],
    }
    reload_rows = [
        listing(brewery_id, day_num)
        for day_num, ids in ids_by_day.items()
        for brewery_id in ids
    ] + [listing("", 5, name="other")]
    reloads_df = create_df(
        spark,
        [row | {"loaded_at": datetime(2025, 3, 9)} for row in reload_rows],
        RELOAD_SCHEMA,
    )
    assert {
        o.day: o.reason
        for o in apply_reloads(reloads_df, lake, log)
        if o.state == "failed"
    } == {
        day(3): "null_key: key (id) has a null value",
        day(4): "null_key: key (id) has a null value",
        day(5): "non_unique: key (id) has 1 repeated value(s)",
    }
    assert values(lake.gold.read(), "snapshot_date", "brewery_count") == [
        (day(1), 3),
        (day(2), 3),
    ]


def test_clean_scans_each_day_twice_and_rescans_only_days_with_duplicates(spark, lake):
    raw_rows = [
        listing(f"brewery {n}", day_num, name=f"Name {n}")
        for day_num in range(1, 9)
        for n in range(200)
    ]
    days = lake.bronze.write(create_df(spark, [*raw_rows, raw_rows[0]]))
    silver = replace(lake.silver, rows_per_file=200)
    rows_read = count_rows_read(spark, lambda: clean(lake.bronze, silver, days))
    assert 2 * len(raw_rows) < rows_read < 2 * len(raw_rows) + 300
    assert silver.read().count() == len(raw_rows)


@pytest.mark.parametrize("day_count", [0, 1, 192, 400])
def test_validation_returns_exact_distinct_id_counts_for_any_number_of_days(
    spark, day_count
):
    expected_counts = {day(1) + timedelta(n): 1 + n % 5 for n in range(day_count)}
    raw_rows = [
        {"snapshot_date": snapshot_date, "id": str(n)}
        for snapshot_date, id_count in expected_counts.items()
        for n in range(id_count)
    ]
    assert (
        validate_days(
            DataFrameDailyTable(create_df(spark, raw_rows * 2)),
            list(expected_counts),
            allow_copies=True,
        ).id_counts
        == expected_counts
    )


def test_publish_reports_outcomes_when_all_days_are_empty_or_missing(spark, lake):
    lake.bronze.write(create_df(spark, []), [day(1)])
    assert states_by_day(publish(lake, [day(1)])) == {day(1): ["done", "done"]}
    assert states_by_day(publish(lake, [day(2)])) == {day(2): ["failed", "skipped"]}


def test_clean_splits_skewed_partition_into_multiple_files(spark, lake):
    raw_rows = [listing(str(n), state="hot" if n > 9 else "small") for n in range(800)]
    days = lake.bronze.write(
        create_df(
            spark, [*raw_rows, *raw_rows[:20], listing("a", 2, state="other day")]
        )
    )
    silver = replace(lake.silver, rows_per_file=100)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        clean(lake.bronze, silver, days)
    skewed_partition, *other_partitions = values(
        silver.inventory(), "region", "rows", "files"
    )
    assert skewed_partition[:2] == ("hot", 790) and skewed_partition[2] > 2
    assert other_partitions == [("other day", 1, 1), ("small", 10, 1)]


def test_anomaly_check_rejects_truncated_snapshot(spark, lake):
    row_counts = {1: 200, 2: 201, 3: 199, 4: 60, 5: 202}
    lake.bronze.write(
        create_df(
            spark,
            [
                listing(str(n), day_num)
                for day_num, row_count in row_counts.items()
                for n in range(row_count)
            ],
        )
    )
    publish(lake, [day(1), day(2), day(3)])
    outcomes = publish_with_anomaly_check(lake, [day(4), day(5), day(6)])
    assert states_by_day(outcomes) == {
        day(4): ["failed", "skipped"],
        day(5): ["done", "done"],
        day(6): ["failed", "skipped"],
    }
    assert "number of breweries is 60" in outcomes[0].reason
    assert lake.gold.days() == [day(1), day(2), day(3), day(5)]


def test_temp_views_include_new_days_after_refresh(spark, lake):
    publish(
        lake,
        lake.bronze.write(
            create_df(spark, [listing("a", 1, country="Lo", state="01")])
        ),
    )
    create_counts_temp_view(
        spark, register_layer_temp_views(lake, "test")[SILVER], "test_counts"
    )
    publish(
        lake,
        lake.bronze.write(create_df(spark, [listing("a", 2, country="Lo", state="1")])),
    )
    register_layer_temp_views(lake, "test")
    assert values(spark.table("test_counts")) == values(spark.table("test_gold"))
    assert values(
        spark.sql("SELECT snapshot_date FROM test_silver WHERE region = '1'")
    ) == [(day(2),)]


def test_sync_catalog_reflects_added_and_removed_partitions(spark, lake):
    sync_catalog(lake, "test_lake")
    publish(
        lake,
        lake.bronze.write(
            create_df(
                spark, [listing("a", 1, state="01"), listing("b", 1, state="x/y")]
            )
        ),
    )
    sync_catalog(lake, "test_lake")
    assert values(spark.table("test_lake.silver"), "country", "region") == [
        (None, "01"),
        (None, "x/y"),
    ]
    publish(
        lake,
        lake.bronze.write(
            create_df(spark, [listing("a", 1, state="01"), listing("a", 2, state="1")])
        ),
    )
    sync_catalog(lake, "test_lake")
    assert values(spark.table("test_lake.silver"), "snapshot_date", "region") == [
        (day(1), "01"),
        (day(2), "1"),
    ]
    assert spark.table("test_lake.gold").count() == 2


def test_persistent_view_exposes_each_publish_to_other_sessions(spark, lake):
    synced_lake = sync_catalog(lake, "served_lake")
    reader_session = spark.newSession()
    regions = ["${x} 'q' \\", "r" * 5000]
    assert reader_session.table("served_lake.brewery_counts").collect() == []
    for day_num, region in ((1, "gone"), (2, regions[1]), (1, regions[0])):
        publish(
            synced_lake,
            synced_lake.bronze.write(
                create_df(spark, [listing("a", day_num, state=region)])
            ),
        )
        assert values(reader_session.table("served_lake.brewery_counts")) == values(
            lake.gold.read()
        )
    (superseded_file,) = Path(lake.silver.root).rglob("region=gone/*.parquet")
    superseded_file.write_text("corrupted on purpose for the test")
    assert values(reader_session.table("served_lake.silver"), "region") == regions


def test_parquet_view_includes_new_files(spark, tmp_path):
    write_parquet_file(
        tmp_path / "[x]" / "1.parquet", [listing("a")], schemas.SILVER_SCHEMA
    )
    register_parquet_view(spark, f"{tmp_path}/[x]", "plain_files")
    assert values(
        create_counts_temp_view(spark, "plain_files", "plain_counts"), "brewery_count"
    ) == [1]
    write_parquet_file(
        tmp_path / "[x]" / "2.parquet", [listing("b")], schemas.SILVER_SCHEMA
    )
    assert values(spark.table("plain_counts"), "brewery_count") == [2]
