"""Anomaly check that blocks raw snapshots that deviate from previously published days."""

from collections.abc import Sequence
from datetime import date

from layerlake.breweries import conform_schema
from layerlake.learning.anomalies import score_snapshots, get_anomalous_days
from layerlake.plans.lake import GOLD, SILVER, Lake
from layerlake.plans.outcomes import SKIPPED, Outcome, report_outcomes
from layerlake.plans.refresh import publish


def publish_with_anomaly_check(
    lake: Lake, days: Sequence[date], lookback: int = 28
) -> list[Outcome]:
    """Like `publish`, but fail any day with anomalous volume, type distribution or completeness.

    The baseline is the last `lookback` silver days before `days`. After reviewing a blocked day,
    call `publish` to publish it without the check.
    """
    baseline_days = [
        stored_day
        for stored_day in lake.silver.days()
        if all(stored_day < day for day in days)
    ][-lookback:]
    candidates_df = conform_schema(
        lake.bronze.read(set(days).intersection(lake.bronze.days()))
    )
    anomalies = get_anomalous_days(
        score_snapshots(
            lake.silver.read(baseline_days).unionByName(candidates_df), history=lookback
        )
    )
    failures = {day: f"suspect: {anomalies[day]}" for day in days if day in anomalies}
    return [
        *report_outcomes(SILVER, failures, failures),
        *[Outcome(day, GOLD, SKIPPED, attempts=0) for day in failures],
        *publish(lake, [day for day in days if day not in failures]),
    ]
