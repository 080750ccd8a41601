"""A keyed Parquet table that supports upserts from streaming micro-batches."""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import BooleanType, LongType, StructType

from layerlake.operators.joins import null_safe_join
from layerlake.schemas import schema_of
from layerlake.session import cached, create_local_df
from layerlake.sources import files


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, stored in `root/batch=<n>/attempt=<time>/` directories.

    A batch normally writes only changed rows, and reads select the latest row per key. Every
    `compact_every` batches, the full table is rewritten, which limits how much a read must merge.
    Replays are safe because a batch depends only on earlier batches and its last completed attempt wins.
    """

    spark: SparkSession
    root: str
    schema: StructType
    keys: tuple[str, ...]
    compact_every: int = 16

    def read(
        self, before_batch: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was before a given batch and filtered to the keys in `matching`."""
        batch_paths = self._live_batches(before_batch)
        if not batch_paths:
            return create_local_df(self.spark, [], self.schema)
        stored_schema = schema_of(
            self.schema, is_removed=BooleanType(), batch=LongType(), attempt=LongType()
        )
        df = (
            self.spark.read.schema(stored_schema)
            .option("basePath", self.root)
            .parquet(*map(files.literal, batch_paths))
        )
        if matching is not None:
            df = null_safe_join(df, matching, matching.columns, "left_semi")
        if len(batch_paths) > 1:
            recency_rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("batch"))
            )
            df = df.withColumn("recency", recency_rank).filter("recency = 1")
        return df.filter(~col("is_removed")).select(*self.schema.names)

    def upsert(
        self, df: DataFrame, batch_id: int, remove: Column | None = None
    ) -> None:
        """Upsert `df`, which must have one row per key. Keys whose row matches `remove` are deleted."""
        changes_df = df.select(
            *self.schema.names,
            (lit(False) if remove is None else remove).alias("is_removed"),
        )
        if self._is_whole(batch_id) and self._live_batches(batch_id):
            with cached(changes_df):
                unchanged_df = null_safe_join(
                    self.read(batch_id),
                    changes_df.select(*self.keys),
                    self.keys,
                    "left_anti",
                )
                compacted_df = changes_df.filter(~col("is_removed")).union(
                    unchanged_df.withColumn("is_removed", lit(False))
                )
                self._write(compacted_df, batch_id)
        else:
            self._write(changes_df, batch_id)

    def accumulate(
        self,
        df: DataFrame,
        batch_id: int,
        aggregations: Mapping[str, Callable[[str], Column]],
        remove: Column | None = None,
    ) -> None:
        """Merge partial aggregates into the stored rows, using one aggregate function per value column."""
        with cached(df):
            merged_df = (
                df.unionByName(self.read(batch_id, matching=df.select(*self.keys)))
                .groupBy(*self.keys)
                .agg(
                    *[
                        agg_func(name).alias(name)
                        for name, agg_func in aggregations.items()
                    ]
                )
            )
            self.upsert(merged_df, batch_id, remove)

    def _write(self, df: DataFrame, batch_id: int) -> None:
        attempt_path = f"{self.root}/batch={batch_id}/attempt={time.time_ns()}"
        df.write.parquet(attempt_path)
        files.write_success_marker(self.spark, attempt_path)

    def _is_whole(self, batch_id: int) -> bool:
        return batch_id % self.compact_every == 0

    def _live_batches(self, before_batch: int | None) -> list[str]:
        """Return the paths of the latest compacted batch and all subsequent batches."""
        success_markers = sorted(
            files.glob_paths(
                self.spark, self.root, f"batch=*/attempt=*/{files.SUCCESS_MARKER}"
            )
        )
        batch_paths = {
            int(files.parse_partition_value(batch)): f"{self.root}/{batch}/{attempt}"
            for batch, attempt, _ in success_markers
        }
        batch_ids = sorted(
            batch_id
            for batch_id in batch_paths
            if before_batch is None or batch_id < before_batch
        )
        last_compacted_id = max(filter(self._is_whole, batch_ids), default=0)
        return [
            batch_paths[batch_id]
            for batch_id in batch_ids
            if batch_id >= last_compacted_id
        ]
