"""Gold job: aggregate cleaned rows into brewery counts by type and location."""

from collections.abc import Sequence
from datetime import date

from layerlake.breweries import brewery_counts
from layerlake.plans.gates import validate_days
from layerlake.plans.lake import GOLD
from layerlake.plans.outcomes import Outcome, report_outcomes
from layerlake.sources.layers import Layer


def count(silver: Layer, gold: Layer, days: Sequence[date]) -> list[Outcome]:
    """Write counts for each silver day whose ids are unique and non-null. Nothing is written for other days."""
    validated = validate_days(silver, days)
    gold.write(brewery_counts(validated.rows), validated.passed)
    return report_outcomes(GOLD, days, validated.failures)
