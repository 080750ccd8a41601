from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, uuid, when
from pyspark.sql.types import LongType, StringType

from layerlake.plans.catalog import sync_catalog
from layerlake.plans.lake import silver_layer
from layerlake.plans.outcomes import Outcome, RunLog
from layerlake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA, schema_of
from layerlake.session import create_local_df, settings
from layerlake.sources.journal import REPLACE
from layerlake.sources.layers import MissingDayError
from layerlake.sources.upserts import UpsertTable
from layerlake.workspace import work_folder
from tests.support import (
    list_parquet_files,
    day,
    with_failing_row,
    get_executed_plan,
    create_df,
    listing,
    values,
)

RESERVED_NAMES = ["", "\0", "__HIVE_DEFAULT_PARTITION__", "sha256~", "x._COPYING_"]
UNSAFE_PARTITION_VALUES = sorted(
    [*RESERVED_NAMES, "%" * 80, "%" * 81, "r" * 5000, "霧" * 99]
)


def create_locations_df(spark, *rows: tuple[int, str | None]):
    listings = [
        listing(str(n), day_num, country="Lo", region=region)
        for n, (day_num, region) in enumerate(rows)
    ]
    return create_df(spark, listings, SILVER_SCHEMA)


@pytest.mark.parametrize(
    "regions",
    [
        [None, " A", "50%", "Kärnten", "x/y=z", "霧"],
        ["01", "1"],
        [None],
        UNSAFE_PARTITION_VALUES,
    ],
)
def test_partition_values_round_trip_as_strings(spark, lake, regions):
    lake.silver.write(create_locations_df(spark, *[(1, region) for region in regions]))
    assert lake.silver.read().schema == SILVER_SCHEMA
    assert values(lake.silver.read(), "region") == regions
    assert values(lake.silver.read_folder("Lo", regions[-1]), "region") == regions[-1:]


def test_overwrite_drops_stale_partitions_for_target_days_only(spark, lake):
    lake.silver.write(
        create_locations_df(spark, (1, "A"), (1, "B"), (2, "B"), (3, "B"))
    )
    unaffected_files = list_parquet_files(lake.silver.day_path(day(2)))
    lake.silver.write(
        create_locations_df(spark, (1, "A"), (2, "ignored"), (4, "C")),
        [day(1), day(3), day(4), day(5)],
    )
    assert lake.silver.days() == [day(n) for n in range(1, 6)]
    assert values(lake.silver.read(), "snapshot_date", "region") == [
        (day(1), "A"),
        (day(2), "B"),
        (day(4), "C"),
    ]
    assert list_parquet_files(lake.silver.day_path(day(2))) == unaffected_files
    assert values(lake.silver.read([day(3), day(5)])) == []


def test_single_write_overwrites_truncates_and_repairs_days_without_subpartitions(
    spark, lake
):
    lake.bronze.write(
        create_df(spark, [listing("old", day_num) for day_num in (1, 2, 4)])
    )
    lake.bronze.stage(create_df(spark, [listing("half-written", 3)]), [day(3)], REPLACE)
    lake.bronze.write(
        create_df(spark, [listing("new", 1), listing("new", 5)]),
        [day(n) for n in (1, 2, 3, 5)],
    )
    assert lake.bronze.days() == [day(n) for n in range(1, 6)]
    assert values(lake.bronze.read(), "snapshot_date", "id") == [
        (day(1), "new"),
        (day(4), "old"),
        (day(5), "new"),
    ]


def test_missing_and_uncommitted_days_cannot_be_read(spark, lake):
    lake.bronze.write(create_df(spark, [listing("a", 1)]))
    lake.bronze.stage(
        create_df(spark, [listing("b", 1), listing("b", 2)]), [day(1), day(2)], REPLACE
    )
    assert values(lake.bronze.read(), "id") == ["a"]
    for missing_day in (day(2), day(3)):
        with pytest.raises(MissingDayError, match=str(missing_day)):
            lake.bronze.read([missing_day])


def test_reads_by_day_or_location_prune_partitions(spark, lake):
    lake.silver.write(
        create_locations_df(spark, (1, "01"), (1, "1"), (2, "01"), (2, None))
    )
    (pruned_file,) = Path(lake.silver.day_path(day(1))).glob(
        "*/country=Lo/region=1/*.parquet"
    )
    pruned_file.write_text("corrupted on purpose for the test")
    assert values(lake.silver.read([day(2)]), "id") == ["2", "3"]
    assert values(lake.silver.read_folder("Lo", "01"), "id") == ["0", "2"]
    assert values(lake.silver.read_folder("Lo", None), "id") == ["3"]
    assert values(lake.silver.read().filter("region = '01'"), "id") == ["0", "2"]
    assert "PartitionFilters: [(country" in get_executed_plan(
        lake.silver.read_folder("Lo", "01")
    )


def test_withdraw_hides_day_from_all_readers_without_deleting_files(spark, lake):
    lake.bronze.write(create_df(spark, [listing("a", 1), listing("b", 2)]))
    initial_file_count = len(list_parquet_files(lake.bronze.root))
    sync_catalog(lake, "withdrawals").bronze.withdraw([day(1), day(9)])
    assert (
        values(lake.bronze.read(), "id")
        == values(spark.table("withdrawals.bronze"), "id")
        == ["b"]
    )
    assert len(list_parquet_files(lake.bronze.root)) == initial_file_count


@pytest.mark.parametrize("days", [[1], [1, 2]])
def test_failed_overwrite_preserves_existing_data(spark, lake, days):
    lake.silver.write(create_locations_df(spark, (1, "old"), (2, "old")))
    with pytest.raises(Exception, match="lost on purpose"):
        lake.silver.write(
            with_failing_row(
                create_locations_df(spark, (1, "new"), (1, "new"), (2, "new")), "1"
            ),
            map(day, days),
        )
    assert values(lake.silver.read(), "region") == ["old", "old"]


def test_root_path_supports_literal_glob_characters(spark, tmp_path):
    silver_layer(spark, f"{tmp_path}/lakee").write(
        create_locations_df(spark, (3, "decoy"))
    )
    silver = silver_layer(spark, f"{tmp_path}/lake[eu]{{,x}}*")
    assert (
        silver.write(create_locations_df(spark, (1, "A"), (2, "B")))
        == silver.days()
        == [day(1), day(2)]
    )
    assert values(silver.read(), "region") == ["A", "B"]


@pytest.mark.parametrize(
    "partitions", ["5", "199"], ids=["sharing partitions", "apart"]
)
def test_writes_one_file_per_small_partition_and_splits_skewed_partition(
    spark, lake, partitions
):
    region = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 29).cast("string"))
    skewed_df = spark.range(30_000, numPartitions=8).filter(
        (col("id") % 3 == 0) | (col("id") % 100 == 1)
    )
    skewed_df = skewed_df.select(
        lit(day(1)).alias("snapshot_date"), uuid().alias("id"), region.alias("region")
    )
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    with settings(
        spark, small_partition_conf | {"spark.sql.shuffle.partitions": partitions}
    ):
        silver = replace(lake.silver, rows_per_file=1000)
        silver.write(
            create_df(spark, [], SILVER_SCHEMA).unionByName(
                skewed_df, allowMissingColumns=True
            )
        )
    partition_dirs = [file.parent.name for file in list_parquet_files(lake.silver.root)]
    assert partition_dirs.count("region=hot") > 2
    assert len(partition_dirs) - partition_dirs.count("region=hot") == 29


def test_root_path_supports_non_default_filesystem(spark, tmp_path):
    with settings(spark, {"fs.viewfs.mounttable.lake.link./data": tmp_path.as_uri()}):
        silver = silver_layer(spark, "viewfs://lake/data/silver")
        silver.write(create_locations_df(spark, (1, "A"), (2, "B")))
        silver.write(create_locations_df(spark, (2, "C")))
        assert values(silver.read(), "region") == ["A", "C"]


def test_writes_ignore_session_partition_overwrite_mode(spark, lake):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        lake.silver.write(create_locations_df(spark, (1, "A")))
        lake.silver.write(create_locations_df(spark, (1, "B")))
    assert values(lake.silver.read(), "region") == ["B"]


def test_append_is_idempotent_on_batch_replay(spark, lake):
    first_versions = lake.bronze.append(
        create_df(spark, [listing("a", 1), listing("a", 2)]), "batch 0"
    )
    for _ in range(2):
        second_versions = lake.bronze.append(
            create_df(spark, [listing("b", 2)]), "batch 1"
        )
    assert values(lake.bronze.read([day(2)]), "id") == ["a", "b"]
    assert values(lake.bronze.read_editions(first_versions), "id") == ["a", "a"]
    assert [version.day for version in second_versions] == [day(2)]


def test_tables_do_not_require_hadoop_success_markers(spark, lake, tmp_path):
    upsert_table = UpsertTable(spark, f"{tmp_path}/upserts", BRONZE_SCHEMA, ("id",))
    log = RunLog(spark, f"{tmp_path}/log")
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        lake.bronze.write(create_df(spark, [listing("a")]))
        upsert_table.upsert(lake.bronze.read(), 0)
        log.record([Outcome(day(1), "bronze", "done")])
    assert values(upsert_table.read(), "id") == ["a"] and list(
        log.latest([day(1)])
    ) == [(day(1), "bronze")]


def test_upserts_are_correct_across_replays_and_compaction(spark, tmp_path):
    schema = schema_of(key=StringType(), total=LongType())
    table = UpsertTable(spark, str(tmp_path), schema, ("key",), compact_every=2)
    batches = [
        {"a": 1, None: 2, "c": 1},
        {"a": -1, "b": 5},
        {None: 1, "c": -1},
        {"a": 7},
    ]
    expected_states = [
        {"a": 1, None: 2, "c": 1},
        {None: 2, "b": 5, "c": 1},
        {None: 3, "b": 5},
        {"a": 7, None: 3, "b": 5},
    ]
    for batch_id, (batch, expected) in enumerate(zip(batches, expected_states)):
        for _ in range(2):
            table.accumulate(
                create_local_df(spark, batch.items(), schema),
                batch_id,
                {"total": F.sum},
                col("total") == 0,
            )
        assert dict(table.read().collect()) == expected
    assert {Path(file).parents[1].name for file in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = work_folder(spark, "job")
    second_path = work_folder(spark, "job")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_work_folder_requires_checkpoint_dir_on_cluster(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(stub_session, "job")
