"""Id validation that each daily snapshot must pass before it is written to the next layer."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr, isnull

from layerlake.operators.calendar import filter_by_dates
from layerlake.operators.keys import (
    drop_duplicate_rows,
    summarize_key_checks,
    flag_duplicate_keys,
)
from layerlake.schemas import DAY
from layerlake.sources.layers import DailyTable
from layerlake.workspace import materialize


@dataclass(frozen=True)
class ValidatedDays:
    """Validation result: the days that `passed`, their `rows` (unique by day and id), and failure reasons.

    When exact duplicates are allowed, `id_counts` holds the distinct id count for each non-empty day.
    """

    passed: set[date]
    rows: DataFrame
    failures: dict[date, str]
    id_counts: dict[date, int]


def validate_days(
    source: DailyTable, days: Sequence[date], *, allow_copies: bool = False
) -> ValidatedDays:
    """Read `days` and validate that each is stored and has no null or duplicate ids.

    All days are validated in one pass. With `allow_copies`, exact duplicates are dropped instead of
    failing their day. Only days with duplicates incur the second scan this requires, and only rows
    with duplicate ids are shuffled.
    """
    stored_days = source.days(days)
    df = source.read(stored_days)
    key_flags = flag_duplicate_keys(df, [DAY, "id"], allow_copies=allow_copies)
    is_duplicate_or_null = col("is_repeated") | isnull("id")
    if allow_copies:
        observation = Observation()
        key_flags = key_flags.observe(
            observation, _rows_per_day(stored_days).alias("ids")
        )
        key_violations = materialize(
            key_flags.filter(is_duplicate_or_null), "repeated-ids"
        )
        id_counts = dict(observation.get["ids"])
    else:
        key_violations = key_flags.filter(is_duplicate_or_null)
        id_counts = {}
    check_results = summarize_key_checks(key_violations, ["id"], [DAY]).collect()
    failures = {
        day: "no finished input snapshot" for day in days if day not in stored_days
    }
    failures |= {
        result[DAY]: result["failure"] for result in check_results if result["failure"]
    }
    valid_days = set(days) - set(failures)
    days_with_duplicates = valid_days.intersection(
        result[DAY] for result in check_results
    )
    valid_df = filter_by_dates(df, valid_days - days_with_duplicates)
    if days_with_duplicates:
        duplicate_keys = filter_by_dates(key_violations, days_with_duplicates).select(
            DAY, "id"
        )
        valid_df = drop_duplicate_rows(
            filter_by_dates(df, days_with_duplicates), duplicate_keys
        ).union(valid_df)
    return ValidatedDays(valid_days, valid_df, failures, id_counts)


def _rows_per_day(days: Sequence[date]) -> Column:
    """Return an aggregate of (day, row count) pairs. The sketch is sized for all `days`, so counts are exact."""
    capacity = max(len(days), 100)
    return expr(f"approx_top_k({DAY}, {capacity}, {capacity})")
