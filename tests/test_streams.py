"""Streaming results must match batch results regardless of arrival order, batch boundaries, restarts and replays."""

import os
import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from layerlake.plans.lake import Lake
from layerlake.schemas import RESPONSE_SCHEMA
from layerlake.streaming import layers, monitors, registers
from layerlake.streaming.arrivals import FileStreamSource
from tests.awkward import SCHEMAS, generate_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    list_parquet_files,
    day,
    executed_plans,
    listing,
    make_response,
    count_rows_read,
    values,
    write_parquet_file,
)


def ingest(arrivals: FileStreamSource, root: str):
    return layers.ingest_responses(
        arrivals, Lake.under(arrivals.spark, root).bronze, root
    )


def refresh(arrivals: FileStreamSource, root: str):
    lake = Lake.under(arrivals.spark, root)
    return layers.refresh_arriving_days(arrivals, lake.silver, lake.gold, root)


def clean(arrivals: FileStreamSource, root: str):
    return layers.clean_arriving_rows(arrivals, f"{root}/rows", root)


JOBS = {
    "stream_bronze_ingest": ("feed_pages", ingest),
    "incremental_refresh": ("bronze_breweries", refresh),
    "stream_silver_rows": ("bronze_breweries", clean),
    "stream_key_gate": ("bronze_reloads", monitors.check_arriving_loads),
    "stream_fetch_health": ("feed_pages", monitors.watch_fetch_health),
    "stream_current_counts": ("bronze_breweries", registers.track_current_counts),
    "stream_new_listings": ("bronze_breweries", registers.track_listings),
}


def delete_last_commit(root: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = root / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_after_out_of_order_input_and_crash(spark, tmp_path, name):
    (table_name, job), tables = JOBS[name], generate_edge_case_tables(seed=3)
    rows = random.Random(0).sample(tables[table_name], len(tables[table_name]))
    input_dir = tmp_path / "inbox"
    root = tmp_path / "job"
    source = FileStreamSource(spark, str(input_dir), max_files_per_batch=1)

    for file_index in (0, 1):
        write_parquet_file(
            input_dir / f"{file_index}.parquet",
            rows[file_index::3],
            SCHEMAS[table_name],
        )
    job(source, str(root))
    delete_last_commit(root)
    write_parquet_file(input_dir / "2.parquet", rows[2::3], SCHEMAS[table_name])
    write_parquet_file(input_dir / "empty.parquet", [], SCHEMAS[table_name])
    assert_matches_sql(
        job(source, str(root)), name, write_tables(tmp_path / "tables", tables)
    )


def test_late_conflicting_rows_withdraw_only_affected_day(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    root = str(tmp_path / "job")
    lake = Lake.under(spark, root)
    write_parquet_file(input_dir / "first.parquet", [listing("a", 1), listing("a", 2)])
    assert values(
        refresh(FileStreamSource(spark, str(input_dir)), root), "snapshot_date"
    ) == [day(1), day(2)]
    unaffected_files = list_parquet_files(
        lake.silver.day_path(day(2))
    ) | list_parquet_files(lake.gold.day_path(day(2)))

    write_parquet_file(input_dir / "late.parquet", [listing("a", 1, name="other")])
    old_timestamp = datetime(2001, 1, 1).timestamp()
    os.utime(input_dir / "late.parquet", (old_timestamp, old_timestamp))
    assert values(
        refresh(FileStreamSource(spark, str(input_dir)), root), "snapshot_date"
    ) == [day(2)]
    assert lake.silver.days() == [day(2)]
    assert all(file.exists() for file in unaffected_files)


def test_day_spanning_multiple_batches_is_rebuilt_once_despite_crash(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    root = str(tmp_path / "job")
    for file_index in range(20):
        write_parquet_file(
            input_dir / f"{file_index}.parquet", [listing(str(file_index))]
        )
    source = FileStreamSource(spark, str(input_dir), max_files_per_batch=1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(layers, "clean", lambda *_: 1 / 0)
        refresh(source, root)
    for _ in range(2):
        assert values(refresh(source, root), "brewery_count") == [20]
    assert len(Lake.under(spark, root).silver.journal.editions()[day(1)]) == 1


def test_bronze_day_is_published_replaced_and_withdrawn_as_responses_arrive(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    root = str(tmp_path / "job")
    steps = [
        (make_response(2, []), []),
        (make_response(1, ["a"]), ["a"]),
        (make_response(1, ["b", "b"], attempt=2), ["b", "b"]),
        (make_response(1, ["c"], feed=2), []),
    ]
    for file_index, (response, expected_ids) in enumerate(steps):
        write_parquet_file(
            input_dir / f"{file_index}.parquet", [response], RESPONSE_SCHEMA
        )
        progress_df = ingest(FileStreamSource(spark, str(input_dir)), root)
        assert values(progress_df, "published", "record_count") == [
            (bool(expected_ids), len(expected_ids) or None)
        ]
        assert values(Lake.under(spark, root).bronze.read(), "id") == expected_ids


def test_clean_scans_new_rows_and_affected_partitions_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    root = str(tmp_path / "job")
    source = FileStreamSource(spark, str(input_dir))
    write_parquet_file(
        input_dir / "first.parquet",
        [listing(str(n), day_num) for day_num in (1, 2) for n in range(300)],
    )
    assert 600 <= count_rows_read(spark, lambda: clean(source, root)) < 700
    write_parquet_file(
        input_dir / "late.parquet", [listing(str(n), 2) for n in range(200, 400)]
    )
    assert 500 <= count_rows_read(spark, lambda: clean(source, root)) < 600
    assert clean(source, root).count() == 700


def test_clean_drops_null_ids_and_deduplicates_on_raw_values_across_batches(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    root = str(tmp_path / "job")
    steps = [
        ([listing(None)], []),
        ([listing("a", state="A")] * 2 + [listing("")], [("", None), ("a", "A")]),
        ([], [("", None), ("a", "A")]),
        (
            [listing(""), listing("a", state_province="A")],
            [("", None), ("a", "A"), ("a", "A")],
        ),
    ]
    for file_index, (rows, expected) in enumerate(steps):
        write_parquet_file(input_dir / f"{file_index}.parquet", rows)
        assert (
            values(clean(FileStreamSource(spark, str(input_dir)), root), "id", "region")
            == expected
        )


def test_current_counts_do_not_use_python_workers(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    for day_num in (1, 2):
        write_parquet_file(
            input_dir / f"{day_num}.parquet",
            [listing("a", day_num, state=str(day_num))],
        )
    with executed_plans(spark) as plans:
        counts_df = registers.track_current_counts(
            FileStreamSource(spark, str(input_dir), max_files_per_batch=1),
            f"{tmp_path}/job",
        )
    assert values(counts_df, "region", "brewery_count") == [("2", 1)]
    assert plans and not re.search("EvalPython|InPandas|InArrow", "".join(plans))


def test_current_counts_handle_edge_cases_and_late_rows_across_replays_and_compaction(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    root = tmp_path / "job"
    initial_rows = [
        *[listing("a", 2, state="A")] * 3,
        listing("", 1, state=""),
        listing(None, 9, state="Z"),
    ]
    steps = [
        (initial_rows, {"A": 1, None: 1}),
        ([listing("a", 4, state="A")], {"A": 1, None: 1}),
        (
            [
                listing("a", 3, state="late"),
                listing("a", 4, state="B"),
                listing("a", 4),
            ],
            {"A": 1, "B": 1, None: 2},
        ),
        ([], {"A": 1, "B": 1, None: 2}),
        ([listing("a", 5, state="B"), listing("a", 4, state="A")], {"B": 1, None: 1}),
        ([listing("a", 5, state="A"), listing("", 2, state="B")], {"A": 1, "B": 2}),
    ]
    for file_index, (rows, expected) in enumerate(steps):
        write_parquet_file(input_dir / f"{file_index}.parquet", rows)
        counts_df = registers.track_current_counts(
            FileStreamSource(spark, str(input_dir)), str(root)
        )
        assert dict(values(counts_df, "region", "brewery_count")) == expected
        delete_last_commit(root)


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    write_parquet_file(input_dir / "first.parquet", [listing("a", 2)])
    write_parquet_file(tmp_path / "second.parquet", [listing("a", 1)])
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            registers.track_listings,
            FileStreamSource(spark, str(input_dir), interval="1 second"),
            f"{tmp_path}/job",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "second.parquet").rename(input_dir / "second.parquet")
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "first_seen", "last_seen") == [(day(1), day(2))]
