"""An incremental mirror of the silver layer that rewrites only changed location partitions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, when, zeroifnull
from pyspark.sql.types import DateType, DecimalType, LongType, StringType

from layerlake.breweries import add_location_columns
from layerlake.functions.rows import row_hash
from layerlake.operators.calendar import (
    compare_with_previous_day,
    filter_by_dates,
    get_snapshot_dates,
)
from layerlake.operators.joins import null_safe_join
from layerlake.plans.lake import silver_layer
from layerlake.schemas import CLEAN_FIELDS, DATE_SCHEMA, DAY, LOCATION, schema_of
from layerlake.session import cached
from layerlake.sources.journal import REPLACE
from layerlake.sources.layers import Layer

ADDED = "added"
KEPT = "kept"
REWRITTEN = "rewritten"
REMOVED = "removed"

_MANIFEST_SCHEMA = schema_of(
    DATE_SCHEMA,
    country=StringType(),
    region=StringType(),
    action=StringType(),
    row_count=LongType(),
    checksum=DecimalType(38, 0),
    written_on=DateType(),
)


@dataclass(frozen=True)
class LocationMirror:
    """A mirror of the last applied day, with each location's files stored under the day it last changed.

    A manifest (`ledger`) records those days and is written last, so an interruption leaves the
    previous version intact. It also stores each location's row count and an order-independent sum
    of its row hashes, so changes are detected without shuffling rows or reading the mirror.
    """

    spark: SparkSession
    root: str

    @property
    def changes(self) -> Layer:
        """The layer holding the rows of locations added or rewritten on each applied day."""
        return silver_layer(self.spark, f"{self.root}/locations")

    @property
    def ledger(self) -> Layer:
        """The manifest of the `action` taken and resulting `row_count` for each applied day and location."""
        return Layer(self.spark, f"{self.root}/ledger", _MANIFEST_SCHEMA)

    def read(self, as_of: date | None = None) -> DataFrame:
        """Read the mirror as of the applied day `as_of`, defaulting to the latest."""
        manifest_df = self.ledger.read(
            [as_of] if as_of else self.ledger.days()[-1:]
        ).filter(col("action") != REMOVED)
        active_partitions = manifest_df.select(col("written_on").alias(DAY), *LOCATION)
        stored_df = self.changes.read(get_snapshot_dates(active_partitions))
        return null_safe_join(
            stored_df, active_partitions, active_partitions.columns, "left_semi"
        ).select(*CLEAN_FIELDS)

    def apply(self, cleaned_df: DataFrame, days: Sequence[date]) -> None:
        """Apply the given days of `cleaned_df` in order, skipping any on or before the last applied day."""
        last_applied = self.ledger.days()[-1:]
        days = sorted(
            {day for day in days if not last_applied or day > last_applied[0]}
        )
        if not days:
            return
        df = add_location_columns(filter_by_dates(cleaned_df, days))
        with cached(self._plan(df, last_applied, days)) as manifest_df:
            changed_partitions = manifest_df.filter(
                col("action").isin(ADDED, REWRITTEN)
            ).select(DAY, *LOCATION)
            self.changes.write(
                null_safe_join(
                    df, changed_partitions, changed_partitions.columns, "left_semi"
                ),
                days,
            )
            for edition in self.ledger.stage(manifest_df, days, REPLACE):
                self.ledger.publish([edition])

    def _plan(
        self, df: DataFrame, last_applied: Sequence[date], days: Sequence[date]
    ) -> DataFrame:
        """Build the manifest rows for `days` from one scan of `df` and the last applied day's manifest."""
        summaries = df.groupBy(DAY, *LOCATION).agg(
            count("*").alias("row_count"),
            F.sum(row_hash(CLEAN_FIELDS).cast("decimal(38, 0)")).alias("checksum"),
        )
        previous_manifest = self.ledger.read(last_applied).filter(
            col("action") != REMOVED
        )
        comparison_days = [*(last_applied or [days[0] - timedelta(days=1)]), *days]
        action = (
            when(~bool_or("is_previous"), ADDED)
            .when(~bool_or("is_current"), REMOVED)
            .when(bool_and(col("is_current") & col("is_previous")), KEPT)
            .otherwise(REWRITTEN)
        )
        row_count, checksum = (
            F.max(when(col("is_current"), col(name)))
            for name in ("row_count", "checksum")
        )
        all_summaries = previous_manifest.select(*summaries.columns).union(summaries)
        new_manifest = (
            compare_with_previous_day(
                all_summaries, [*LOCATION, "row_count", "checksum"], comparison_days
            )
            .groupBy(DAY, *LOCATION)
            .agg(
                action.alias("action"),
                zeroifnull(row_count).alias("row_count"),
                checksum.alias("checksum"),
            )
            .withColumn(
                "written_on", when(col("action").isin(ADDED, REWRITTEN), col(DAY))
            )
        )
        last_written = F.max("written_on").over(
            Window.partitionBy(*LOCATION).orderBy(DAY)
        )
        return filter_by_dates(
            previous_manifest.unionByName(new_manifest).withColumn(
                "written_on", last_written
            ),
            days,
        )
