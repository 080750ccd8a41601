"""Silver job: clean raw snapshots and write them partitioned by location."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.types import StringType

from layerlake import schemas
from layerlake.breweries import conform_schema
from layerlake.operators.joins import null_safe_join, split_by_keys
from layerlake.operators.keys import flag_duplicate_keys
from layerlake.plans.gates import validate_days
from layerlake.plans.lake import SILVER
from layerlake.plans.outcomes import Outcome, report_outcomes
from layerlake.schemas import DAY
from layerlake.sources.layers import DailyTable, Layer
from layerlake.workspace import materialize

NULL_ID = "null_id"
CONFLICTING_ID = "conflicting_id"


def clean(
    bronze: DailyTable,
    silver: Layer,
    days: Sequence[date],
    *,
    legacy: bool = False,
    origin: str = ""
) -> list[Outcome]:
    """Clean and write each bronze day whose ids are unique and non-null after dropping exact duplicates.

    Nothing is written for a day that fails validation. `legacy` reproduces older output: even an
    exact duplicate fails its day, and breweries without a second address line are dropped.
    `origin` is recorded in the journal of `silver`.
    """
    validation = validate_days(bronze, days, allow_copies=not legacy)
    # If a whole day fits in one file, so does each of its location partitions.
    small_days = {
        day
        for day, id_count in validation.id_counts.items()
        if id_count <= silver.rows_per_file
    }
    sizing_df = conform_schema(
        bronze.read(validation.passed - small_days), legacy=legacy
    )
    silver.write(
        conform_schema(validation.rows, legacy=legacy),
        validation.passed,
        origin,
        sized_by=sizing_df,
    )
    return report_outcomes(SILVER, days, validation.failures)


def quarantine_layer(spark: SparkSession, root: str) -> Layer:
    """Return the layer that stores rejected raw rows with their rejection `reason`."""
    return Layer(
        spark,
        root,
        schemas.schema_of(schemas.BRONZE_SCHEMA, reason=StringType()),
        gather=True,
    )


def clean_with_quarantine(
    bronze: DailyTable, silver: Layer, quarantine: Layer, days: Sequence[date]
) -> list[Outcome]:
    """Publish each day's valid rows and quarantine rows with a null or conflicting id.

    No day fails. All conflicting rows for an id are quarantined; none takes precedence.
    """
    raw_df = bronze.read(days)
    flagged_keys_df = flag_duplicate_keys(
        raw_df, [DAY, "id"], allow_copies=True
    ).filter("is_repeated OR id IS NULL")
    reason = when(isnull("id"), NULL_ID).when(col("offends"), CONFLICTING_ID)
    flagged_keys_df = materialize(
        flagged_keys_df.select(DAY, "id", reason.alias("reason")), "repeated-ids"
    )
    flagged_rows_df, valid_df = split_by_keys(raw_df, flagged_keys_df.select(DAY, "id"))
    classified_df = null_safe_join(
        flagged_rows_df.distinct(), flagged_keys_df, [DAY, "id"], "left"
    )
    quarantine.write(classified_df.filter(isnotnull("reason")), days)
    silver.write(
        conform_schema(
            valid_df.union(classified_df.filter(isnull("reason")).drop("reason"))
        ),
        days,
    )
    return report_outcomes(SILVER, days, {})
