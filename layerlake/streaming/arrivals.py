"""File stream source and helpers for micro-batch processing."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from layerlake.session import settings

# These jobs accept arbitrarily late data, so state is unbounded and must be kept on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Stateful streams disable adaptive query execution (AQE), but the batch handler needs it to split skewed keys.
_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}

# By default, Spark ignores files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source of Parquet files under `path`, which can be a directory or a glob.

    By default, a job processes all available files and then returns. With a trigger `interval`, such
    as `"1 minute"`, it keeps polling for new files. In both modes, it resumes from its checkpoint on restart.
    """

    spark: SparkSession
    path: str
    max_files_per_batch: int | None = None
    interval: str | None = None

    def read(self, schema: StructType) -> DataFrame:
        reader = self.spark.readStream.schema(schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.path)

    def process(
        self,
        stream_df: DataFrame,
        checkpoint_path: str,
        handler: Callable[[DataFrame, int], None],
    ) -> None:
        """Call `handler(batch_df, batch_id)` with the new or updated rows in each micro-batch of `stream_df`.

        The last batch may be replayed after a crash, so `handler` must be idempotent.
        """

        def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
            with settings(batch_df.sparkSession, _AQE_SETTINGS):
                handler(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
        )
        with settings(self.spark, _ROCKSDB_STATE_SETTINGS):
            query = writer.foreachBatch(process_batch_with_aqe).start()
        query.awaitTermination()


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as `batch_time`. Spark checkpoints it, so it is stable across replays."""
    return stream_df.withColumn("batch_time", current_timestamp())


def is_first_arrival() -> Column:
    """Return an aggregate over `with_batch_time` rows that is true if the group first appears in this batch.

    This deduplicates a stream like `dropDuplicates`, but duplicates are combined before the shuffle.
    """
    return F.min("batch_time") == F.max("batch_time")
