"""Per-day job outcomes and the run log that persists them across restarts."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import IntegerType, StringType, TimestampNTZType

from layerlake.schemas import DATE_SCHEMA, DAY, schema_of
from layerlake.session import create_local_df
from layerlake.sources.journal import EDITION
from layerlake.sources.layers import Layer

DONE = "done"
FAILED = "failed"
SKIPPED = "skipped"
PENDING = "pending"

OUTCOME_SCHEMA = schema_of(
    DATE_SCHEMA,
    layer=StringType(),
    state=StringType(),
    reason=StringType(),
    attempts=IntegerType(),
    loaded_at=TimestampNTZType(),
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """The state of one day in one layer. `loaded_at` identifies the source re-extract, if any."""

    day: date
    layer: str
    state: str
    reason: str | None = None
    attempts: int = 1
    loaded_at: datetime | None = None


def report_outcomes(
    layer: str, days: Iterable[date], failures: Mapping[date, str]
) -> list[Outcome]:
    """Log and return one outcome per day: failed if the day is in `failures`, otherwise done."""
    outcomes = [
        Outcome(day, layer, FAILED if day in failures else DONE, failures.get(day))
        for day in sorted(days)
    ]
    for outcome in outcomes:
        if outcome.state == FAILED:
            logger.warning("%s %s failed: %s", layer, outcome.day, outcome.reason)
        else:
            logger.info("%s %s done", layer, outcome.day)
    return outcomes


def days_in_state(outcomes: Iterable[Outcome], state: str) -> list[date]:
    return sorted({outcome.day for outcome in outcomes if outcome.state == state})


@dataclass(frozen=True)
class RunLog:
    """An append-only Parquet log of outcomes, partitioned by day."""

    spark: SparkSession
    root: str

    def record(self, outcomes: Iterable[Outcome]) -> None:
        if rows := [astuple(outcome) for outcome in outcomes]:
            self._table.append(
                create_local_df(self.spark, rows, OUTCOME_SCHEMA).coalesce(1)
            )

    def latest(
        self,
        days: Iterable[date],
        states: Iterable[str] = (DONE, FAILED, SKIPPED, PENDING),
    ) -> dict[tuple[date, str], Outcome]:
        """Return the latest outcome with a state in `states` for each of `days` and each layer."""
        latest_df = (
            self._table.read_editions(self._table.editions(days))
            .filter(col("state").isin(*states))
            .groupBy(DAY, "layer")
            .agg(max_by(struct(*OUTCOME_SCHEMA.names), EDITION).alias("outcome"))
        )
        return {
            (row[DAY], row["layer"]): Outcome(*row["outcome"])
            for row in latest_df.collect()
        }

    @property
    def _table(self) -> Layer:
        return Layer(self.spark, self.root, OUTCOME_SCHEMA)
