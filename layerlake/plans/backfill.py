"""Backfill past days from late-arriving re-extracts."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampNTZType

from layerlake.plans.lake import BRONZE, GOLD, Lake
from layerlake.plans.outcomes import DONE, Outcome, RunLog, report_outcomes
from layerlake.plans.refresh import publish
from layerlake.schemas import DATE_SCHEMA, DAY, LOAD_KEY, schema_of
from layerlake.session import create_local_df
from layerlake.sources.layers import Layer

_LOAD_SCHEMA = schema_of(DATE_SCHEMA, loaded_at=TimestampNTZType())

Load = tuple[date, datetime]


def list_loads(reloads: DataFrame) -> list[Load]:
    """Return the loads sorted by day and time. A load is all rows sharing a `snapshot_date` and `loaded_at`."""
    return sorted(tuple(row) for row in reloads.select(*LOAD_KEY).distinct().collect())


def replace_raw_days(reloads: DataFrame, bronze: Layer) -> list[date]:
    """Overwrite or add each load's bronze snapshot in time order, without validation, and return the days written."""
    return sorted(
        {
            day
            for batch in _iter_load_batches(list_loads(reloads))
            for day in _store_loads(reloads, batch, bronze)
        }
    )


def apply_reloads(reloads: DataFrame, lake: Lake, run_log: RunLog) -> list[Outcome]:
    """Apply each day's loads in time order: overwrite the bronze snapshot, then rebuild silver and gold.

    A load that fails id validation is reported, and its day's silver and gold data stay unchanged.
    Loads for different days are batched together. Loads already in `run_log` are skipped.
    """
    loads = list_loads(reloads)
    latest_outcomes = run_log.latest({day for day, _ in loads})

    def is_new(day: date, loaded_at: datetime) -> bool:
        current = latest_outcomes.get((day, BRONZE))
        return (
            current is None
            or current.loaded_at is None
            or current.loaded_at < loaded_at
        )

    outcomes = []
    for batch in _iter_load_batches([load for load in loads if is_new(*load)]):
        days = _store_loads(reloads, batch, lake.bronze)
        batch_outcomes = report_outcomes(BRONZE, days, {}) + publish(lake, days)
        batch_outcomes = [
            replace(outcome, loaded_at=batch[outcome.day]) for outcome in batch_outcomes
        ]
        run_log.record(batch_outcomes)
        outcomes += batch_outcomes
    return outcomes


def get_counts_with_lineage(lake: Lake, run_log: RunLog) -> DataFrame:
    """Return the gold counts with the `loaded_at` of each day's source load, or null for an original extract."""
    completed = run_log.latest(lake.gold.days(), [DONE])
    lineage = [
        (day, outcome.loaded_at)
        for (day, layer), outcome in completed.items()
        if layer == GOLD
    ]
    return lake.gold.read().join(
        create_local_df(lake.spark, lineage, _LOAD_SCHEMA), DAY, "left"
    )


def _iter_load_batches(loads: Sequence[Load]) -> Iterator[dict[date, datetime]]:
    """Yield batches with at most one load per day, oldest first. `loads` must be sorted."""
    while loads:
        oldest_by_day = dict(reversed(loads))
        yield oldest_by_day
        loads = [load for load in loads if load not in oldest_by_day.items()]


def _store_loads(
    reloads: DataFrame, batch: dict[date, datetime], bronze: Layer
) -> list[date]:
    load_keys_df = create_local_df(reloads.sparkSession, batch.items(), _LOAD_SCHEMA)
    return bronze.write(reloads.join(load_keys_df, list(LOAD_KEY), "left_semi"), batch)
