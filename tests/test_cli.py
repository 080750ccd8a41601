import json
from datetime import datetime

import pytest

from layerlake.cli import main
from layerlake.schemas import RELOAD_SCHEMA, RESPONSE_SCHEMA
from tests.support import (
    list_parquet_files,
    day,
    create_df,
    listing,
    make_response,
    values,
    write_parquet_file,
)


@pytest.fixture
def roots(lake) -> dict[str, list[str]]:
    options = {name: [f"--{name}", layer.root] for name, layer in lake.layers.items()}
    return options | {"all": [arg for pair in options.values() for arg in pair]}


def test_daily_refresh_end_to_end(lake, roots, tmp_path, capsys):
    for page, ids in enumerate([["a", "b"], ["c"], []], 1):
        (tmp_path / f"{page}-2.json").write_text(
            json.dumps([{"id": key, "country": "Lo"} for key in ids])
        )
    url = tmp_path.as_uri() + "/{page}-{page_size}.json"
    source_args = ["--url", url, "--page-size", "2", "--store", f"{tmp_path}/store"]
    run_args = [*roots["all"], "--log", f"{tmp_path}/log", "--dates", "2025-01-01"]
    assert main(["refresh", *source_args, *run_args]) == 0
    assert values(lake.gold.read()) == [(day(1), None, "Lo", None, 3)]

    assert main(["status", *run_args]) == 0
    assert capsys.readouterr().out.count("done") == 3
    assert (
        main(
            [
                "sql",
                "SELECT 1000 + sum(brewery_count) FROM brewery_counts",
                *roots["all"],
            ]
        )
        == 0
    )
    assert "1003" in capsys.readouterr().out


def test_jobs_exit_nonzero_on_failed_partitions_and_backfill_repairs_them(
    spark, roots, tmp_path
):
    write_parquet_file(
        tmp_path / "responses.parquet",
        [make_response(1, ["a", {"name": "no id"}]), make_response(2, [])],
        RESPONSE_SCHEMA,
    )
    write_parquet_file(
        tmp_path / "reloads.parquet",
        [listing("a", loaded_at=datetime(2025, 1, 2))],
        RELOAD_SCHEMA,
    )
    date_args = ["--dates", "2025-01-01"]
    assert (
        main(
            [
                "extract",
                "--responses",
                f"{tmp_path}/responses.parquet",
                *roots["bronze"],
                *date_args,
            ]
        )
        == 0
    )
    assert main(["clean", *roots["bronze"], *roots["silver"], *date_args]) == 1
    assert main(["count", *roots["silver"], *roots["gold"], *date_args]) == 1
    assert (
        main(
            [
                "clean",
                *roots["bronze"],
                *roots["silver"],
                *date_args,
                "--quarantine",
                f"{tmp_path}/aside",
            ]
        )
        == 0
    )
    reload_args = [
        "--reloads",
        f"{tmp_path}/reloads.parquet",
        "--log",
        f"{tmp_path}/log",
    ]
    assert main(["backfill", *reload_args, *roots["all"]]) == 0
    assert main(["publish", *roots["all"], *date_args]) == 0
    assert main(["reconcile", *roots["all"], "--output", f"{tmp_path}/report"]) == 0
    assert values(spark.read.parquet(f"{tmp_path}/report"), "balanced") == [True]


def test_rejects_layers_with_same_root(tmp_path):
    with pytest.raises(SystemExit):
        main(["clean", "--bronze", str(tmp_path), "--silver", f"{tmp_path}/"])


def test_streaming_commands_process_new_files(lake, roots, tmp_path):
    write_parquet_file(tmp_path / "inbox" / "first.parquet", [listing("a")])
    write_parquet_file(
        tmp_path / "log" / "first.parquet",
        [make_response(1, [], on=2)],
        RESPONSE_SCHEMA,
    )

    def build_stream_args(input_dir: str, state_dir: str) -> list[str]:
        return [
            "--arrivals",
            f"{tmp_path}/{input_dir}",
            "--state",
            f"{tmp_path}/{state_dir}",
        ]

    assert (
        main(
            [
                "follow-days",
                *build_stream_args("inbox", "a"),
                *roots["silver"],
                *roots["gold"],
            ]
        )
        == 0
    )
    assert (
        main(["follow-responses", *build_stream_args("log", "b"), *roots["bronze"]])
        == 0
    )
    assert (
        main(
            [
                "follow-rows",
                *build_stream_args("inbox", "c"),
                "--into",
                f"{tmp_path}/rows",
            ]
        )
        == 0
    )
    assert main(["watch", "listings", *build_stream_args("inbox", "d")]) == 0
    assert (lake.gold.days(), lake.bronze.days()) == ([day(1)], [day(2)])
    assert list_parquet_files(tmp_path / "rows") and list_parquet_files(
        tmp_path / "d" / "register"
    )


@pytest.mark.parametrize("name", ["directory", "history", "mirror", "sketch"])
def test_derived_table_commands_write_output(spark, lake, roots, tmp_path, name):
    source = lake.silver if name == "mirror" else lake.bronze
    source.write(create_df(spark, [listing("a")], source.schema))
    date_args = ["--dates", "2025-01-01"] if name in ("mirror", "sketch") else []
    assert (
        main(
            [
                name,
                *roots["silver" if name == "mirror" else "bronze"],
                "--into",
                f"{tmp_path}/table",
                *date_args,
            ]
        )
        == 0
    )
    assert list_parquet_files(tmp_path / "table")


def test_import_audit_and_maintenance_commands(spark, lake, roots, tmp_path, capsys):
    for day_number in (1, 9):
        write_parquet_file(
            tmp_path / "old" / str(day(day_number)) / "part.parquet", [listing("a")]
        )
    assert main(["import", "--old", f"{tmp_path}/old", *roots["bronze"]]) == 0
    assert (
        main(
            [
                "publish",
                *roots["all"],
                "--dates",
                "2025-01-09",
                "--database",
                "from_cli",
            ]
        )
        == 0
    )
    assert values(spark.table("from_cli.brewery_counts"), "brewery_count") == [1]
    assert main(["versions", *roots["silver"]]) == 0
    assert (
        main(
            [
                "maintain",
                "bronze",
                "--root",
                lake.bronze.root,
                "--retention",
                "3",
                "--database",
                "from_cli",
            ]
        )
        == 0
    )
    assert values(spark.table("from_cli.bronze"), "snapshot_date") == [day(9)]
    capsys.readouterr()
    assert main(["obsolete", "bronze", "--root", lake.bronze.root]) == 0
    assert capsys.readouterr().out.startswith(
        lake.bronze.day_path(day(1))
    ) and lake.bronze.days() == [day(9)]


def test_check_keys_validates_arbitrary_table(spark, tmp_path, caplog):
    write_parquet_file(tmp_path / "table.parquet", [listing("a", 1), listing("a", 2)])
    assert (
        main(["check-keys", f"{tmp_path}/table.parquet", "--by", "snapshot_date"]) == 0
    )
    assert main(["check-keys", f"{tmp_path}/table.parquet"]) == 1
    assert "non_unique" in caplog.text


def test_lists_and_runs_builtin_queries(spark, data_dir, capsys):
    assert main(["list"]) == 0
    assert "key_gate" in capsys.readouterr().out
    assert main(["query", "key_gate", "--tables", str(data_dir / "sf0.001")]) == 0
    assert "non_unique" in capsys.readouterr().out
