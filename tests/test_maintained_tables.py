"""Check that incrementally updated tables match a full rebuild."""

import pytest

from layerlake.plans import directory
from layerlake.plans.mirror import LocationMirror
from layerlake.plans.open_schema import parse_all_fields, open_schema_layer
from layerlake.schemas import RESPONSE_SCHEMA, SILVER_SCHEMA
from layerlake.sources.journal import REPLACE
from layerlake.sources.tables import read_table
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    list_parquet_files,
    day,
    create_df,
    listing,
    make_response,
    values,
)


@pytest.mark.parametrize(
    ("name", "open_table", "merge"),
    [
        (
            "current_directory_merge",
            directory.directory_table,
            directory.merge_directory,
        ),
        ("brewery_history", directory.history_table, directory.merge_history),
    ],
)
def test_incremental_merge_handles_interruptions_and_reruns(
    spark, tmp_path, name, open_table, merge
):
    folder = write_tables(tmp_path / "tables", generate_edge_case_tables(seed=2))
    bronze_df = read_table(spark, str(folder), "bronze_breweries")
    table = open_table(spark, str(tmp_path / "table"))
    for day_nums in ([6], [7], [7], [8, 11], [6, 12]):
        merge(bronze_df, table, [day(day_num) for day_num in day_nums])
    assert table.days() == [day(11), day(12)]
    table.stage(table.read([day(11)]), [day(13)], REPLACE)
    merge(bronze_df, table, [day(13), day(14)])
    files = list_parquet_files(table.root)
    merge(bronze_df, table, [day(14)])
    assert list_parquet_files(table.root) == files
    assert_matches_sql(directory.read_latest_snapshot(table), name, folder)


def test_mirror_rewrites_only_changed_partitions(spark, tmp_path):
    snapshots = {
        1: [
            ("a", "kept"),
            ("b", "kept"),
            ("c", "x/y=50%"),
            ("d", "copied"),
            ("e", None),
        ],
        2: [
            ("b", "kept"),
            ("a", "kept"),
            ("d", "copied"),
            ("d", "copied"),
            ("f", "new"),
        ],
        4: [("a", "kept"), ("b", "kept"), ("c", "x/y=50%")],
    }
    rows, unchanged_files = [], []
    for day_num, snapshot_rows in snapshots.items():
        rows += [
            listing(key, day_num, country="Lo", region=region)
            for key, region in snapshot_rows
        ]
        mirror = LocationMirror(spark, str(tmp_path))
        mirror.apply(create_df(spark, rows, SILVER_SCHEMA), [day(1), day(day_num)])
        assert values(mirror.read(), "id", "region") == sorted(snapshot_rows)
        unchanged_files.append(set(tmp_path.rglob("region=kept/*.parquet")))
    mirror.apply(create_df(spark, rows, SILVER_SCHEMA), [day(2), day(4)])

    assert unchanged_files[0] == unchanged_files[1] == unchanged_files[2] != set()
    assert values(mirror.ledger.read([day(2)]), "region", "action", "row_count") == [
        (None, "removed", 0),
        ("copied", "rewritten", 2),
        ("kept", "kept", 2),
        ("new", "added", 1),
        ("x/y=50%", "removed", 0),
    ]
    assert values(mirror.ledger.read([day(4)]), "action") == [
        "added",
        "kept",
        "removed",
        "removed",
    ]
    mirror.apply(create_df(spark, rows, SILVER_SCHEMA), [day(5)])
    assert values(mirror.read()) == []


def test_snapshots_with_and_without_new_fields_read_as_one_table(spark, tmp_path):
    pages = [
        make_response(1, [{"id": "a", "postal_code": 7, "longitude": 1.5}]),
        make_response(
            1, [{"id": "a", "longitude": "n/a", "taps": 12, "closed_on": None}], on=2
        ),
    ]
    layer = open_schema_layer(spark, str(tmp_path))
    layer.write(parse_all_fields(create_df(spark, pages, RESPONSE_SCHEMA)))
    assert values(
        layer.read(), "snapshot_date", "postal_code", "longitude", "new_fields"
    ) == [
        (day(1), "7", 1.5, {}),
        (day(2), None, None, {"taps": "12"}),
    ]
