"""Publish each valid load as a new version of its silver day, and audit the changes between versions."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import date, datetime
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when
from pyspark.sql.types import IntegerType, LongType, TimestampNTZType

from layerlake.functions.rows import row_hash
from layerlake.operators.calendar import get_snapshot_dates
from layerlake.plans.backfill import list_loads
from layerlake.plans.lake import SILVER
from layerlake.plans.outcomes import Outcome, report_outcomes
from layerlake.plans.silver import clean
from layerlake.schemas import CLEAN_FIELDS, DATE_SCHEMA, DAY, schema_of
from layerlake.session import create_local_df
from layerlake.sources.journal import EDITION, REPLACE
from layerlake.sources.layers import DataFrameDailyTable, Layer

_ORIGINAL = "original"
_VERSION_SCHEMA = schema_of(
    DATE_SCHEMA, edition=LongType(), version=IntegerType(), loaded_at=TimestampNTZType()
)


def publish_loads(
    originals_df: DataFrame, reloads_df: DataFrame, silver: Layer
) -> Iterator[list[Outcome]]:
    """Publish the original days as one batch, then each reload in time order, yielding each load's outcomes."""
    yield publish_load(originals_df, silver, get_snapshot_dates(originals_df))
    for day, loaded_at in sorted(list_loads(reloads_df), key=lambda load: load[::-1]):
        load_df = reloads_df.filter(
            col("loaded_at") == lit(loaded_at.isoformat()).cast(TimestampNTZType())
        )
        yield publish_load(load_df.drop("loaded_at"), silver, [day], loaded_at)


def publish_load(
    raw_df: DataFrame,
    silver: Layer,
    days: Sequence[date],
    loaded_at: datetime | None = None,
) -> list[Outcome]:
    """Validate, clean and write `days` of `raw_df` as new versions, skipping days that already have this load."""
    origin = loaded_at.isoformat() if loaded_at else _ORIGINAL
    editions_by_day = silver.journal.editions(days)
    applied = {
        day
        for day, editions in editions_by_day.items()
        if any(edition.origin == origin for edition in editions)
    }
    pending = [day for day in days if day not in applied]
    outcomes = report_outcomes(SILVER, applied, {}) + (
        clean(DataFrameDailyTable(raw_df), silver, pending, origin=origin)
        if pending
        else []
    )
    return [replace(outcome, loaded_at=loaded_at) for outcome in outcomes]


def version_changes(silver: Layer) -> DataFrame:
    """Return `loaded_at`, the row count and the added, removed and changed id counts per day and `version`.

    Versions are numbered from 1. Each row is exploded into its own version and the next, so
    consecutive versions are compared by aggregating row hashes instead of with a self-join.
    """
    histories = [
        [e for e in editions if e.effect == REPLACE]
        for editions in silver.journal.editions().values()
    ]
    version_rows = [
        (edition.day, edition.number, version, _parse_loaded_at(edition.origin))
        for history in histories
        for version, edition in enumerate(history, 1)
    ]
    versions_df = create_local_df(silver.spark, version_rows, _VERSION_SCHEMA)
    content_hash = row_hash(CLEAN_FIELDS)
    current_hash = col("now")
    previous_hash = col("before")

    def get_hash(versions_ago: int) -> Column:
        return F.max(when(col("later") == versions_ago, col("content")))

    counts_df = (
        silver.read_editions(list(chain.from_iterable(histories)))
        .join(versions_df, [DAY, EDITION])
        .select(
            DAY,
            "version",
            "id",
            content_hash.alias("content"),
            explode(lit([0, 1])).alias("later"),
        )
        .groupBy(DAY, (col("version") + col("later")).alias("version"), "id")
        .agg(get_hash(0).alias("now"), get_hash(1).alias("before"))
        .groupBy(DAY, "version")
        .agg(
            count(current_hash).alias("row_count"),
            count_if(previous_hash.isNull()).alias("added_ids"),
            count_if(current_hash.isNull()).alias("removed_ids"),
            count_if(current_hash != previous_hash).alias("changed_ids"),
        )
    )
    return versions_df.drop(EDITION).join(counts_df, [DAY, "version"], "left").fillna(0)


def _parse_loaded_at(origin: str) -> datetime | None:
    return None if origin in ("", _ORIGINAL) else datetime.fromisoformat(origin)
