"""Daily pipeline: extract, clean and aggregate, stopping each day at its first failed step."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial, reduce
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StringType

from layerlake.plans.bronze import extract
from layerlake.plans.gold import count
from layerlake.plans.lake import BRONZE, GOLD, LAYER_NAMES, SILVER, Lake
from layerlake.plans.outcomes import (
    DONE,
    PENDING,
    SKIPPED,
    Outcome,
    RunLog,
    days_in_state,
)
from layerlake.plans.silver import clean
from layerlake.schemas import DATE_SCHEMA, DAY, schema_of
from layerlake.session import create_local_df
from layerlake.sources.feeds import Feed

Step = Callable[[Sequence[date]], list[Outcome]]

logger = logging.getLogger(__name__)


def refresh(
    feed: Feed,
    lake: Lake,
    days: Sequence[date],
    *,
    legacy: bool = False,
    keep_new_fields: bool = False
) -> list[Outcome]:
    """Extract `days` from scratch and build all three layers, each from its persisted upstream layer.

    Each step processes the days as one batch, so the number of Spark jobs does not grow with the
    number of new days. A day that fails a step skips the downstream steps without blocking other days.
    """
    extract_step = partial(extract, feed, lake.bronze, keep_new_fields=keep_new_fields)
    return _run_steps(
        {BRONZE: extract_step, **_build_publish_steps(lake, legacy)}, days
    )


def publish(lake: Lake, days: Sequence[date], *, legacy: bool = False) -> list[Outcome]:
    """Rebuild silver and gold for `days`, including past days, from existing bronze snapshots."""
    return _run_steps(_build_publish_steps(lake, legacy), days)


@dataclass(frozen=True)
class ResumableRefresh:
    """Daily pipeline that records outcomes in `log` so that an interrupted run can be resumed.

    A layer that fails for a day, or whose job raises an exception, is retried up to `retries` times,
    waiting `retry_delay` between attempts.
    """

    feed: Feed
    lake: Lake
    log: RunLog
    retries: int = 1
    retry_delay: timedelta = timedelta(minutes=10)
    legacy: bool = False
    keep_new_fields: bool = False

    def start(self, days: Sequence[date], through: str = GOLD) -> list[Outcome]:
        """Extract `days` from scratch and rebuild them up to and including the layer `through`."""
        self.feed.forget(days)
        self.log.record(
            Outcome(day, name, PENDING, attempts=0)
            for day in days
            for name in LAYER_NAMES
        )
        return self.resume(days, through)

    def resume(self, days: Sequence[date], through: str = GOLD) -> list[Outcome]:
        """Run the remaining steps for `days`, reusing completed layers and fetched pages, and return all outcomes."""
        extract_step = partial(
            extract,
            self.feed,
            self.lake.bronze,
            resume=True,
            keep_new_fields=self.keep_new_fields,
        )
        steps = {BRONZE: extract_step, **_build_publish_steps(self.lake, self.legacy)}
        outcomes = _get_current_outcomes(self.lake, self.log, days)
        ready_days = list(days)
        for name in LAYER_NAMES[: LAYER_NAMES.index(through) + 1]:
            self._finish_layer(name, steps[name], ready_days, outcomes)
            ready_days = [
                day for day in ready_days if outcomes[day, name].state == DONE
            ]
        return list(outcomes.values())

    def _finish_layer(
        self,
        layer_name: str,
        step: Step,
        days: Sequence[date],
        outcomes: dict[tuple[date, str], Outcome],
    ) -> None:
        for retry in range(self.retries + 1):
            pending_days = [
                day for day in days if self._is_due(outcomes[day, layer_name])
            ]
            if not pending_days:
                return
            if retry:
                sleep(self.retry_delay.total_seconds())
            try:
                results = step(pending_days)
            except Exception:
                if retry == self.retries:
                    raise
                logger.exception(
                    "%s raised an error and will be tried again", layer_name
                )
                continue
            updates = [
                replace(result, attempts=outcomes[result.day, layer_name].attempts + 1)
                for result in results
            ]
            updates += [
                downstream
                for result in results
                for downstream in _get_downstream_outcomes(result)
            ]
            self.log.record(updates)
            outcomes.update({(update.day, update.layer): update for update in updates})

    def _is_due(self, outcome: Outcome) -> bool:
        return outcome.state != DONE and outcome.attempts <= self.retries


def run_status(lake: Lake, log: RunLog, days: Sequence[date]) -> DataFrame:
    """Return the `state` of each day and layer, with the stored `row_count` for those that are done."""
    outcomes = _get_current_outcomes(lake, log, days).values()
    states_df = create_local_df(
        lake.spark,
        [(outcome.day, outcome.layer, outcome.state) for outcome in outcomes],
        schema_of(DATE_SCHEMA, layer=StringType(), state=StringType()),
    )
    layer_dfs = []
    for name, layer in lake.layers.items():
        completed_days = [
            outcome.day
            for outcome in outcomes
            if (outcome.layer, outcome.state) == (name, DONE)
        ]
        layer_dfs.append(
            layer.read(completed_days).select(DAY, lit(name).alias("layer"))
        )
    counts_df = reduce(DataFrame.union, layer_dfs).groupBy(DAY, "layer").count()
    row_count = when(col("state") == DONE, coalesce("count", lit(0)))
    return states_df.join(counts_df, [DAY, "layer"], "left").select(
        DAY, "layer", "state", row_count.alias("row_count")
    )


def _build_publish_steps(lake: Lake, legacy: bool) -> dict[str, Step]:
    return {
        SILVER: partial(clean, lake.bronze, lake.silver, legacy=legacy),
        GOLD: partial(count, lake.silver, lake.gold),
    }


def _run_steps(steps: Mapping[str, Step], days: Sequence[date]) -> list[Outcome]:
    outcomes, ready_days = [], list(days)
    for name, step in steps.items():
        results = step(ready_days) if ready_days else []
        outcomes += results + [
            Outcome(day, name, SKIPPED, attempts=0)
            for day in days
            if day not in ready_days
        ]
        ready_days = days_in_state(results, DONE)
    return outcomes


def _get_downstream_outcomes(result: Outcome) -> list[Outcome]:
    """Return outcomes for the day's downstream layers: pending if `result` is done, otherwise skipped."""
    state = PENDING if result.state == DONE else SKIPPED
    return [
        Outcome(result.day, name, state, attempts=0)
        for name in LAYER_NAMES[LAYER_NAMES.index(result.layer) + 1 :]
    ]


def _get_current_outcomes(
    lake: Lake, log: RunLog, days: Sequence[date]
) -> dict[tuple[date, str], Outcome]:
    """Return the latest logged outcome per day and layer. A day is done only if it is also committed in storage."""
    logged_outcomes, outcomes = log.latest(days), {}
    for name, layer in lake.layers.items():
        stored_days = set(layer.days(days))
        for day in days:
            outcome = logged_outcomes.get((day, name))
            if outcome is None or (outcome.state == DONE and day not in stored_days):
                outcome = Outcome(day, name, PENDING, attempts=0)
            outcomes[day, name] = outcome
    return outcomes
