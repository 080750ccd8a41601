"""Working directories on storage shared by all executors."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from layerlake.session import settings
from layerlake.sources.files import literal, resolve

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Once a DataFrame is materialized, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def run_folder(spark: SparkSession) -> str:
    """The one folder under `spark.checkpoint.dir` that holds all work folders of this Spark application.

    It can be expired as a whole once the application has ended. Without the setting a local
    session falls back to a temporary folder. A cluster session raises instead, because its
    executors could not see such a folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="layerlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/layerlake-runs/{sc.applicationId}"


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under `run_folder`."""
    return f"{run_folder(spark)}/{label}-{uuid.uuid4().hex}"


class OwnFolder:
    """A new working directory. This run creates all its contents, so it is the only safe place to delete files."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self.path = work_folder(spark, label)

    def remove(self, subfolder: str) -> None:
        if not subfolder.startswith(f"{self.path}/") or ".." in subfolder.removeprefix(
            self.path
        ).split("/"):
            raise ValueError(f"{subfolder} was not made in {self.path}.")
        file_system, path = resolve(self._spark, subfolder)
        file_system.delete(path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back.

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics, so a later join broadcasts the result only if it is small.
    """
    spark = df.sparkSession
    path = work_folder(spark, label)
    with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(literal(path))


def materialize_and_count(
    df: DataFrame, label: str, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `df` and count the rows matching the SQL `condition` in the same write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count_if(expr(condition)).alias("matches")), label
    )
    return materialized_df, observation.get["matches"]
