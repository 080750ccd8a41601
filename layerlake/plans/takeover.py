"""Migration of a legacy raw lake with one `YYYY-MM-DD` folder per day, each with its own schema."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from layerlake.schemas import DAY, RAW_RECORD_SCHEMA
from layerlake.session import settings
from layerlake.sources import files
from layerlake.sources.layers import Layer

_DAYS_PER_WRITE = 32

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportedDay:
    """Schema drift for an imported day: missing declared columns and the source types of mismatched columns."""

    day: date
    missing: tuple[str, ...]
    retyped: dict[str, str]


def import_dated_folders(source_root: str, bronze: Layer) -> list[ImportedDay]:
    """Copy each dated folder under `source_root` into `bronze` with the declared schema, and report its drift.

    Columns are matched by case-sensitive name. Missing columns and values that cannot be cast
    become null. The source folders are not modified. Days ever written to `bronze` are skipped,
    so an interrupted import is safe to rerun.
    """
    spark, reports = bronze.spark, []
    days = sorted(
        set(list_folder_dates(spark, source_root)) - set(bronze.journal.editions())
    )
    with settings(spark, {"spark.sql.caseSensitive": "true"}):
        for start in range(0, len(days), _DAYS_PER_WRITE):
            batch = days[start : start + _DAYS_PER_WRITE]
            dfs = [
                spark.read.parquet(
                    files.literal(f"{source_root}/{day}"), mergeSchema=True
                )
                for day in batch
            ]
            reports += map(_report_schema_drift, dfs, batch)
            bronze.write(
                reduce(DataFrame.union, map(_cast_to_declared_schema, dfs, batch)),
                batch,
                origin="import",
            )
    return reports


def list_folder_dates(spark: SparkSession, root: str) -> list[date]:
    """Return the dates whose folder under `root` contains Parquet files."""
    days = []
    for name in sorted(
        {folder for folder, _ in files.glob_paths(spark, root, "????-??-??/*.parquet")}
    ):
        try:
            days.append(date.fromisoformat(name))
        except ValueError:
            logger.warning("%s/%s is not named after a day and is left out", root, name)
    return days


def _report_schema_drift(old: DataFrame, day: date) -> ImportedDay:
    actual = dict(old.dtypes)
    declared = {
        field.name: field.dataType.simpleString() for field in RAW_RECORD_SCHEMA
    }
    missing = tuple(name for name in declared if name not in actual)
    retyped = {
        name: actual[name]
        for name, dtype in declared.items()
        if actual.get(name, dtype) != dtype
    }
    logger.info(
        "importing %s: missing columns %s, retyped columns %s",
        day,
        list(missing),
        retyped,
    )
    return ImportedDay(day, missing, retyped)


def _cast_to_declared_schema(old: DataFrame, day: date) -> DataFrame:
    def cast_column(name: str) -> Column:
        dtype = RAW_RECORD_SCHEMA[name].dataType
        if name not in old.columns:
            return lit(None).cast(dtype)
        return (
            old[name]
            if old.schema[name].dataType == dtype
            else old[name].cast("string").try_cast(dtype)
        )

    return old.select(
        lit(day).alias(DAY),
        *[cast_column(name).alias(name) for name in RAW_RECORD_SCHEMA.names],
    )
