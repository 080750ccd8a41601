"""Layer storage: Parquet tables partitioned by snapshot date, with atomic commits per date."""

import time
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import chain
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit
from pyspark.sql.types import LongType, StringType, StructType

from layerlake.operators.calendar import filter_by_dates, get_snapshot_dates
from layerlake.schemas import DAY, schema_of
from layerlake.session import cached, estimated_bytes, create_local_df, settings
from layerlake.sources import files
from layerlake.sources.folders import (
    encode_partition_columns,
    encode_partition_value,
    repartition_for_write,
    decode_partition_columns,
    text_column,
)
from layerlake.sources.journal import (
    APPEND,
    EDITION,
    PATCH,
    REPLACE,
    WITHDRAW,
    Edition,
    Journal,
    in_force,
)

# Opening a file has a fixed cost regardless of row count, so even a small write should use all cores.
_SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}

# Skip counting rows per partition when the write would fit in one file even at this minimum row size.
_MIN_BYTES_PER_ROW = 32


class MissingDayError(LookupError):
    """Raised when a requested date has no published snapshot."""


class ConcurrentWriteError(RuntimeError):
    """Raised when a write is not committed because it conflicts with a concurrent write."""


class DailyTable(Protocol):
    """Interface for tables that jobs can read by snapshot date."""

    def days(self, candidate_days: Iterable[date] | None = None) -> list[date]: ...

    def read(self, days: Iterable[date] | None = None) -> DataFrame: ...


@dataclass(frozen=True)
class DataFrameDailyTable:
    """A `DailyTable` backed by any DataFrame with a `snapshot_date` column."""

    rows: DataFrame

    def days(self, candidate_days: Iterable[date] | None = None) -> list[date]:
        return get_snapshot_dates(self.read(candidate_days))

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        return self.rows if days is None else filter_by_dates(self.rows, days)


@dataclass(frozen=True)
class Layer:
    """A table stored in `root/snapshot_date=<day>/edition=<n>/`, optionally subpartitioned by `folder_columns`.

    Each write is staged in new edition directories and then committed to the journal. Readers resolve
    files through the journal, so they never see a partially written date, even if a write fails midway.
    Files are never overwritten, moved or deleted, which suits object stores and keeps
    earlier editions readable.

    Reads always use the declared `schema`, so partition values such as `01` remain strings and empty
    snapshots remain readable. `gather` adds a shuffle to write one file per `rows_per_file` rows in each
    partition. Large writes first count rows per partition. To avoid computing the input twice, pass
    `sized_by`: a cheaper DataFrame to count, with at least as many rows in each partition that needs
    multiple files.
    """

    spark: SparkSession
    root: str
    schema: StructType
    folder_columns: tuple[str, ...] = ()
    gather: bool = False
    rows_per_file: int = 1_000_000

    @property
    def journal(self) -> Journal:
        return Journal(self.spark, f"{self.root}/_journal")

    @property
    def stored_schema(self) -> StructType:
        text_fields = {text_column(name): StringType() for name in self.folder_columns}
        return schema_of(self.schema, **text_fields, **{EDITION: LongType()})

    def day_path(self, day: date) -> str:
        return f"{self.root}/{DAY}={day}"

    def editions(self, days: Iterable[date] | None = None) -> list[Edition]:
        """Return the active editions for the given dates (all dates by default)."""
        return list(
            chain.from_iterable(map(in_force, self.journal.editions(days).values()))
        )

    def days(self, candidate_days: Iterable[date] | None = None) -> list[date]:
        """Return the published dates in ascending order, optionally restricted to `candidate_days`."""
        return sorted({edition.day for edition in self.editions(candidate_days)})

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given dates, or all published dates. Files for other dates are never listed or opened."""
        return self.read_folder(days=days)

    def read_folder(
        self, *partition_values: str | None, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Read the partitions whose leading `folder_columns` match `partition_values`. No other files are opened."""
        requested_days = None if days is None else set(days)
        editions = self.editions(requested_days)
        if missing_days := sorted(
            (requested_days or set()) - {edition.day for edition in editions}
        ):
            raise MissingDayError(
                f"{self.root} has no finished snapshot for {', '.join(map(str, missing_days))}."
            )
        df = self._scan(editions)
        for column, value in zip(
            self.folder_columns[: len(partition_values)], partition_values, strict=True
        ):
            df = df.filter(
                col(column).eqNullSafe(
                    encode_partition_value(lit(value).cast("string"))
                )
            )
        return decode_partition_columns(df, self.folder_columns).select(
            *self.schema.names
        )

    def read_editions(self, editions: Sequence[Edition]) -> DataFrame:
        """Read the given editions, even if superseded, including each row's `edition` number."""
        return decode_partition_columns(
            self._scan(editions), self.folder_columns
        ).select(*self.schema.names, EDITION)

    def inventory(self) -> DataFrame:
        """Return the number of `rows`, data `files` and `bytes` in each partition of every published date."""
        keys = [DAY, *self.folder_columns]
        editions = self.editions()
        metadata = (
            col("_metadata")
            if editions
            else lit(None).cast("struct<file_path: string, file_size: long>")
        )
        by_file = self._scan(editions).groupBy(
            *self._stored(keys),
            metadata["file_path"],
            metadata["file_size"].alias("size"),
        )
        agg_exprs = [
            F.sum("count").alias("rows"),
            count("*").alias("files"),
            F.sum("size").alias("bytes"),
        ]
        return (
            decode_partition_columns(by_file.count(), self.folder_columns)
            .groupBy(*keys)
            .agg(*agg_exprs)
        )

    def folders(
        self, editions: Sequence[Edition]
    ) -> list[tuple[Edition, tuple[str, ...]]]:
        """List the leaf partition directories of `editions`, excluding those superseded by a later patch."""
        pattern = "/".join(f"{name}=*" for name in self.folder_columns)
        active_dirs = []
        patched_dirs = set()
        for edition in sorted(editions, reverse=True):
            leaf_dirs = (
                files.glob_paths(self.spark, f"{self.root}/{edition.folder}", pattern)
                if pattern
                else [()]
            )
            active_dirs += [
                (edition, parts)
                for parts in leaf_dirs
                if (edition.day, parts) not in patched_dirs
            ]
            patched_dirs.update(
                (edition.day, parts) for parts in leaf_dirs if edition.effect == PATCH
            )
        return active_dirs

    def write(
        self,
        df: DataFrame,
        days: Iterable[date] | None = None,
        origin: str = "",
        *,
        sized_by: DataFrame | None = None,
    ) -> list[date]:
        """Overwrite each of `days` with its rows from `df` in a single Spark write, and return those dates.

        `days` defaults to the dates in `df`. Other dates are unaffected, and a date with no rows
        is written as an empty snapshot.
        """
        days = get_snapshot_dates(df) if days is None else sorted(set(days))
        if days:
            self.publish(
                self._stage_gathered(
                    filter_by_dates(df, days), days, REPLACE, origin, sized_by
                )
            )
        return days

    def append(
        self, df: DataFrame, origin: str = "", *, sized_by: DataFrame | None = None
    ) -> list[Edition]:
        """Append the rows of `df` to their date partitions and return the editions that contain them.

        A non-empty `origin` is an idempotency key for each date, so a batch can be replayed after a crash.
        """
        staged = self._stage_gathered(df, None, APPEND, origin, sized_by)
        committed = self.journal.editions(edition.day for edition in staged)
        if any(
            edition.number <= _latest_edition_number(committed) for edition in staged
        ):
            raise ConcurrentWriteError(
                f"{self.root} has an edition that is newer than this append."
            )
        already_applied = {
            prior.day: prior
            for prior in chain.from_iterable(committed.values())
            if origin and prior.origin == origin
        }
        self.publish(
            [edition for edition in staged if edition.day not in already_applied]
        )
        return [already_applied.get(edition.day, edition) for edition in staged]

    def withdraw(self, days: Iterable[date]) -> None:
        """Unpublish the given dates without deleting their data files."""
        history = self.journal.editions(days)
        self.publish(
            [
                Edition(day, _next_edition_number(history), WITHDRAW)
                for day in history
                if in_force(history[day])
            ]
        )

    def stage(
        self, df: DataFrame, days: Sequence[date] | None, effect: str, origin: str = ""
    ) -> list[Edition]:
        """Write `df` to new editions without repartitioning. They are not visible to readers until `publish`.

        One edition is created for each of `days`, which defaults to the dates in `df`.
        """
        edition_number = _next_edition_number(
            self.journal.editions(days) if days else {}
        )
        df = encode_partition_columns(
            df.select(*self.schema.names), self.folder_columns
        )
        if days and len(days) == 1:
            written_days = set()
        else:
            writer = df.withColumn(EDITION, lit(edition_number)).write.partitionBy(
                DAY, EDITION, *self.folder_columns
            )
            writer.mode("append").parquet(self.root)
            written_paths = files.glob_paths(
                self.spark, self.root, f"{DAY}=*/{EDITION}={edition_number}"
            )
            written_days, df = {
                date.fromisoformat(files.parse_partition_value(day))
                for day, _ in written_paths
            }, df.limit(0)
        editions = [
            Edition(day, edition_number, effect, origin)
            for day in sorted(written_days if days is None else days)
        ]
        for edition in editions:
            if edition.day not in written_days:
                df.drop(DAY).write.partitionBy(*self.folder_columns).parquet(
                    f"{self.root}/{edition.folder}"
                )
        return editions

    def publish(self, editions: Sequence[Edition]) -> None:
        self.journal.record(editions)

    def _stage_gathered(
        self,
        df: DataFrame,
        days: Sequence[date] | None,
        effect: str,
        origin: str,
        sized_by: DataFrame | None,
    ) -> list[Edition]:
        if not self.gather:
            return self.stage(df, days, effect, origin)
        if not self.folder_columns:
            return self.stage(df.hint("rebalance", DAY), days, effect, origin)
        df = df.select(*self.schema.names)
        keys = [DAY, *self.folder_columns]
        sizing_df = df if sized_by is None else sized_by
        with settings(df.sparkSession, _SMALL_WRITE_SETTINGS):
            if estimated_bytes(sizing_df) <= self.rows_per_file * _MIN_BYTES_PER_ROW:
                return self.stage(df.repartition(*keys), days, effect, origin)
            file_counts_df = sizing_df.groupBy(*keys).agg(
                ceil(count("*") / self.rows_per_file).alias("files")
            )
            with cached(file_counts_df.filter("files > 1")) as skewed_keys_df:
                return self.stage(
                    repartition_for_write(df, keys, skewed_keys_df),
                    days,
                    effect,
                    origin,
                )

    def _stored(self, keys: Sequence[str]) -> list[str]:
        return [*keys, *map(text_column, self.folder_columns)]

    def _scan(self, editions: Sequence[Edition]) -> DataFrame:
        patched_days = {edition.day for edition in editions if edition.effect == PATCH}
        directories = [
            (edition, ()) for edition in editions if edition.day not in patched_days
        ]
        directories += self.folders(
            [edition for edition in editions if edition.day in patched_days]
        )
        if not directories:
            return create_local_df(self.spark, [], self.stored_schema)
        paths = [
            files.literal("/".join([self.root, edition.folder, *parts]))
            for edition, parts in directories
        ]
        return (
            self.spark.read.schema(self.stored_schema)
            .option("basePath", self.root)
            .parquet(*paths)
        )


def _latest_edition_number(editions_by_day: Mapping[date, Sequence[Edition]]) -> int:
    return max(
        (editions[-1].number for editions in editions_by_day.values()), default=0
    )


def _next_edition_number(editions_by_day: Mapping[date, Sequence[Edition]]) -> int:
    """Return a timestamp-based edition number, to avoid colliding with orphaned files from a failed write."""
    return max(time.time_ns(), _latest_edition_number(editions_by_day) + 1)
