"""Tests for legacy lake migration, version publishing, snapshot expiration and compaction."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.types import LongType, StringType

from layerlake.plans.backfill import replace_raw_days
from layerlake.plans.catalog import sync_catalog
from layerlake.plans.maintenance import (
    compact,
    expire_snapshots,
    run_maintenance,
    find_obsolete_folders,
)
from layerlake.plans.takeover import import_dated_folders
from layerlake.plans.versions import publish_loads, version_changes
from layerlake.queries import storage
from layerlake.schemas import RELOAD_SCHEMA, SILVER_SCHEMA, schema_of
from layerlake.sources.layers import Layer
from layerlake.workspace import OwnFolder
from tests.support import (
    list_parquet_files,
    day,
    create_df,
    listing,
    values,
    write_parquet_file,
)

LONG_REGION = "r" * 300


def append_listings(layer: Layer, *rows: tuple[str | None, int, str | None]) -> None:
    layer.append(
        create_df(
            layer.spark,
            [listing(key, day_num, region=region) for key, day_num, region in rows],
            SILVER_SCHEMA,
        )
    )


def test_maintenance_expires_old_snapshots_and_compacts_only_fragmented_partitions(
    spark, lake
):
    silver = sync_catalog(lake, "maintained").silver
    append_listings(
        silver,
        ("a", 1, "A"),
        ("a", 2, LONG_REGION),
        ("b", 5, "compact"),
        ("c", 5, None),
    )
    append_listings(silver, ("b", 1, "A"), ("a", 2, LONG_REGION), ("d", 5, None))
    retained_rows = values(silver.read([day(2), day(5)]))
    compact_files = set(Path(silver.root).rglob("*=compact/*.parquet"))
    assert values(run_maintenance(silver, retention_days=3).drop("country")) == [
        (day(1), "A", True, 2, 0, 2, 0),
        (day(2), LONG_REGION, False, 2, 2, 2, 1),
        (day(5), None, False, 2, 2, 2, 1),
        (day(5), "compact", False, 1, 1, 1, 1),
    ]
    assert (
        values(silver.read())
        == values(spark.table("maintained.silver"))
        == retained_rows
    )
    assert set(Path(silver.root).rglob("*=compact/*.parquet")) == compact_files

    files = list_parquet_files(silver.root)
    run_maintenance(silver, retention_days=3)
    assert list_parquet_files(silver.root) == files
    obsolete_files = {
        file
        for folder in find_obsolete_folders(silver)
        for file in list_parquet_files(folder)
    }
    for file in obsolete_files:
        file.write_text("corrupted on purpose for the test")
    assert len(files - obsolete_files) == 3 and values(silver.read()) == retained_rows


def test_maintenance_query_leaves_only_reported_files(spark, data_dir, monkeypatch):
    folder = OwnFolder(spark, "maintained")
    monkeypatch.setattr(storage, "OwnFolder", lambda *_: folder)
    report = storage.lake_maintenance(spark, str(data_dir / "sf0.001")).collect()
    assert all(row["files_after"] == 1 - row["expired"] for row in report)
    assert all(
        row["rows_after"] == (0 if row["expired"] else row["rows_before"])
        for row in report
    )
    assert (
        len(list_parquet_files(folder.path))
        == sum(row["files_after"] for row in report)
        < len(report)
    )


def test_remove_rejects_paths_outside_managed_folder(spark, tmp_path):
    folder = OwnFolder(spark, "guarded")
    for external_path in (
        str(tmp_path),
        f"{folder.path}-other",
        f"{folder.path}/../other",
    ):
        with pytest.raises(ValueError, match="not made"):
            folder.remove(external_path)


def test_latest_valid_snapshot_never_expires(lake):
    append_listings(
        lake.silver,
        ("a", 1, "A"),
        ("a", 2, "A"),
        ("a", 3, "A"),
        ("a", 3, "A"),
        (None, 9, "A"),
    )
    assert expire_snapshots(lake.silver, retention_days=3) == [day(1), day(3)]


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(lake, monkeypatch):
    for key in "ab":
        append_listings(lake.silver, (key, 1, "A"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Layer, "publish", lambda *_: 1 / 0)
        compact(lake.silver)
    assert values(lake.silver.read(), "id") == ["a", "b"]
    compact(lake.silver)
    append_listings(lake.silver, ("c", 1, "A"))
    assert values(lake.silver.inventory(), "rows", "files") == [(3, 2)]


def test_valid_loads_are_published_as_versions_exactly_once(spark, lake):
    load_times = [datetime(2025, 3, 9, hour, 30) for hour in range(3)]
    original_df = create_df(
        spark,
        [listing("kept"), listing("changed"), listing("removed"), listing(None, 2)],
    )
    loads = [
        listing(None, loaded_at=load_times[0]),
        listing("new", 2, loaded_at=load_times[1]),
    ]
    loads += [
        listing(key, name=name, loaded_at=load_times[2])
        for key, name in [("kept", None), ("changed", ""), ("x", "")]
    ]
    for _ in range(2):
        batch_outcomes = publish_loads(
            original_df, create_df(spark, loads, RELOAD_SCHEMA), lake.silver
        )
        states = [[outcome.state for outcome in batch] for batch in batch_outcomes]
        assert states == [["done", "failed"], ["failed"], ["done"], ["done"]]
    assert values(version_changes(lake.silver)) == [
        (day(1), 1, None, 3, 3, 0, 0),
        (day(1), 2, load_times[2], 3, 1, 1, 1),
        (day(2), 1, load_times[1], 1, 1, 0, 0),
    ]


def test_every_load_is_stored_in_order(spark, lake):
    loads = [
        listing(key, loaded_at=datetime(2025, 2, day_num))
        for key, day_num in (("late", 2), ("early", 1))
    ]
    replace_raw_days(create_df(spark, loads, RELOAD_SCHEMA), lake.bronze)
    versions = lake.bronze.journal.editions()[day(1)]
    assert [
        values(lake.bronze.read_editions([version]), "id") for version in versions
    ] == [["early"], ["late"]]


def test_legacy_lake_is_imported_once_and_left_unchanged(lake, tmp_path):
    legacy_root = tmp_path / "old[1]"
    drifted_schema = schema_of(
        latitude=StringType(), postal_code=LongType(), ID=StringType()
    )
    write_parquet_file(
        legacy_root / "2025-01-01" / "part.parquet", [listing("a", 7, latitude=1.5)] * 2
    )
    write_parquet_file(legacy_root / "2025-13-45" / "part.parquet", [listing("no day")])
    assert [
        report.missing for report in import_dated_folders(str(legacy_root), lake.bronze)
    ] == [()]
    write_parquet_file(
        legacy_root / "2025-01-02" / "part.parquet",
        [{"latitude": "-1.0E-4", "postal_code": 7, "ID": "other"}],
        drifted_schema,
    )
    files = list_parquet_files(legacy_root)
    (report,) = import_dated_folders(str(legacy_root), lake.bronze)
    assert "id" in report.missing and report.retyped == {
        "postal_code": "bigint",
        "latitude": "string",
    }
    actual = values(
        lake.bronze.read(), "snapshot_date", "id", "postal_code", "latitude"
    )
    assert actual == [
        (day(1), "a", None, 1.5),
        (day(1), "a", None, 1.5),
        (day(2), None, "7", -0.0001),
    ]
    assert list_parquet_files(legacy_root) == files
