"""Helpers for building test data and comparing query results with reference SQL."""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from layerlake import schemas
from layerlake.queries import expected_sql


def day(number: int) -> date:
    return date(2025, 1, number)


def listing(id: str | None, on: int = 1, **fields) -> dict:
    """Build a raw or cleaned listing row. Omitted fields become null when the row is loaded."""
    return {"snapshot_date": day(on), "id": id, **fields}


def make_response(
    page: int, body: str | list | None, on: int = 1, feed: int = 1, **fields
) -> dict:
    """Build a response log row. If `body` is a list, it may contain records or record IDs."""
    if isinstance(body, list):
        body = json.dumps(
            [item if isinstance(item, dict) else {"id": item} for item in body]
        )
    defaults = {
        "attempt": 1,
        "status": 200,
        "elapsed_ms": 10,
        "fetched_at": datetime(2025, 1, on),
    }
    return (
        {"snapshot_date": day(on), "feed_id": feed, "page": page, "body": body}
        | defaults
        | fields
    )


def create_df(
    spark: SparkSession,
    rows: Iterable[dict],
    schema: StructType = schemas.BRONZE_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_parquet_file(
    path: Path, rows: Iterable[dict], schema: StructType = schemas.BRONZE_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows (nulls first) as tuples, or as scalars if a single column is requested."""
    rows = _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_parquet_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def with_failing_row(df: DataFrame, id: str) -> DataFrame:
    """Replace the `name` column with an expression that raises an error for the row with the given ID."""
    failing_col = when(col("id") == id, raise_error("lost on purpose")).cast("string")
    return df.repartition(2).withColumn("name", failing_col)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of all queries run in the block. The yielded list is populated on exit."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        executions = store.executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    plans = []
    last_execution_id = max(
        (run.executionId() for run in list_executions()), default=-1
    )
    yield plans
    plans += [
        run.physicalPlanDescription()
        for run in list_executions()
        if run.executionId() > last_execution_id
    ]


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the number of input rows read by Spark tasks."""
    sc = spark.sparkContext._jsc.sc()

    def get_input_rows_by_stage() -> dict[int, int]:
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = sc.statusStore().stageList(None, False, False, no_quantiles, None)
        return {
            stage.stageId(): stage.inputRecords()
            for stage in map(stages.apply, range(stages.size()))
        }

    last_stage_id = max(get_input_rows_by_stage(), default=-1)
    job()
    return sum(
        row_count
        for stage_id, row_count in get_input_rows_by_stage().items()
        if stage_id > last_stage_id
    )


def run_sql(sql: str, tables_dir: Path) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in `tables_dir`."""
    with duckdb.connect() as connection:
        for table_path in tables_dir.glob("*.parquet"):
            pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{pattern}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, query_name: str, tables_dir: Path) -> None:
    """Assert that `df` matches the columns, types and rows returned by the reference SQL for `query_name`."""
    assert_same_table(df, run_sql(expected_sql(query_name), tables_dir))


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    actual = df.toArrow()
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    actual_rows, expected_rows = (
        _sort_rows(zip(*[table[column].to_pylist() for column in df.columns]))
        for table in (actual, expected)
    )
    for got, wanted in zip(actual_rows, expected_rows):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value) -> tuple:
        return (0, 0) if value is None else (2, 0) if value != value else (1, value)

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
