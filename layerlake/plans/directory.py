"""Tables built incrementally from daily snapshots: the current brewery directory and its SCD Type 2 history.

Each is stored as a `Layer` whose day is the last snapshot merged into it. A merge reads the
latest committed edition and writes the next one, so an interruption loses no data, and days
that are already merged are skipped. Editions before the last two are withdrawn, which makes their
folders obsolete.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, DateType, IntegerType, StringType

from layerlake.breweries import conform_schema, drop_null_ids, add_location_columns
from layerlake.functions.rows import has_multiple_distinct_rows
from layerlake.operators.calendar import build_calendar, filter_by_dates
from layerlake.operators.joins import null_safe_join
from layerlake.operators.keys import drop_conflicting_keys
from layerlake.schemas import (
    CLEAN_FIELDS,
    CLEAN_RECORD_SCHEMA,
    DATE_SCHEMA,
    DAY,
    RAW_FIELDS,
    schema_of,
)
from layerlake.sources.layers import Layer

TRACKED_FIELDS = ("name", "brewery_type", "country", "region", "city")


def directory_table(spark: SparkSession, root: str) -> Layer:
    schema = schema_of(
        DATE_SCHEMA,
        CLEAN_RECORD_SCHEMA,
        first_seen=DateType(),
        last_seen=DateType(),
        is_listed=BooleanType(),
    )
    return Layer(spark, root, schema)


def history_table(spark: SparkSession, root: str) -> Layer:
    period_schema = schema_of(
        DATE_SCHEMA,
        id=StringType(),
        version=IntegerType(),
        valid_from=DateType(),
        valid_to=DateType(),
    )
    return Layer(
        spark,
        root,
        schema_of(period_schema, **dict.fromkeys(TRACKED_FIELDS, StringType())),
    )


def read_latest_snapshot(table: Layer) -> DataFrame:
    """Read the table as of its last merge. The result is empty before the first merge."""
    return table.read(table.days()[-1:]).drop(DAY)


def merge_directory(raw: DataFrame, directory: Layer, days: Sequence[date]) -> None:
    """Upsert the given days of `raw` into a table with one cleaned row per brewery.

    A row is valid unless a conflicting row has the same id on the same day. The latest valid row
    is kept. An id missing from the last day stays in the table with `is_listed` set to false.
    """
    days = _get_unmerged_days(directory, days)
    if not days:
        return
    source_df = drop_null_ids(filter_by_dates(raw, days))
    valid_day = when(~col("is_disputed"), col(DAY))
    id_summary = (
        source_df.groupBy("id", DAY)
        .agg(has_multiple_distinct_rows(RAW_FIELDS).alias("is_disputed"))
        .groupBy("id")
        .agg(
            F.min(valid_day).alias("first_seen"),
            F.max(valid_day).alias("last_seen"),
            (F.max(DAY) == days[-1]).alias("is_listed"),
        )
        .withColumn(DAY, coalesce("last_seen", lit(days[-1])))
    )
    updates_df = null_safe_join(
        conform_schema(source_df), id_summary, ["id", DAY]
    ).drop(DAY)
    attribute_cols = [name for name in CLEAN_FIELDS if name != "id"]
    merged_df = (
        read_latest_snapshot(directory)
        .withColumn("is_listed", lit(False))
        .unionByName(updates_df)
        .groupBy("id")
        .agg(
            max_by(struct(*attribute_cols), "last_seen").alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            bool_or("is_listed").alias("is_listed"),
        )
        .filter(col("last_seen").isNotNull())
    )
    _write_snapshot(directory, merged_df.select("*", "latest.*"), days[-1])


def merge_history(raw: DataFrame, history: Layer, days: Sequence[date]) -> None:
    """Merge the given days into an SCD Type 2 table with one row per version of each brewery's tracked fields.

    A version closes on the first day the brewery has changed values, conflicting values or no row.
    Existing versions and new days are all treated as validity periods, and adjacent periods with
    equal values are merged. An id has at most one period per day, so window partitions stay small.
    """
    days = _get_unmerged_days(history, days)
    if not days:
        return
    source_df = add_location_columns(drop_null_ids(filter_by_dates(raw, days))).select(
        "id", DAY, *TRACKED_FIELDS
    )
    new_periods = (
        drop_conflicting_keys(source_df, ["id", DAY])
        .join(build_calendar(raw.sparkSession, days), DAY)
        .select(
            "id",
            col(DAY).alias("valid_from"),
            col("next_date").alias("valid_to"),
            *TRACKED_FIELDS
        )
    )
    old_periods = (
        read_latest_snapshot(history)
        .drop("version")
        .withColumn("valid_to", coalesce("valid_to", lit(days[0])))
    )
    window = Window.partitionBy("id").orderBy("valid_from")
    values = struct(*TRACKED_FIELDS)
    is_same_version = (lag("valid_to").over(window) == col("valid_from")) & (
        lag(values).over(window) == values
    )
    versions = (
        old_periods.unionByName(new_periods)
        .withColumn("opens_version", ~is_same_version.eqNullSafe(True))
        .withColumn("version", count_if("opens_version").over(window).cast("int"))
        .groupBy("id", "version", *TRACKED_FIELDS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )
    _write_snapshot(history, versions, days[-1])


def _get_unmerged_days(table: Layer, days: Sequence[date]) -> list[date]:
    merged_days = table.days()
    return sorted({day for day in days if not merged_days or day > merged_days[-1]})


def _write_snapshot(table: Layer, df: DataFrame, day: date) -> None:
    table.write(df.withColumn(DAY, lit(day)), [day])
    table.withdraw(table.days()[:-2])
