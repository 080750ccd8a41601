"""File utilities built on the Hadoop FileSystem API, so they support any URI that Spark can write to."""

import re

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def literal(address: str) -> str:
    """Escape glob metacharacters in `address`, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", address)


def glob_paths(spark: SparkSession, root: str, pattern: str) -> list[tuple[str, ...]]:
    """Return the paths matching the glob `pattern`, each as a tuple of segments relative to `root`."""
    file_system, path = resolve(spark, f"{literal(root)}/{pattern}")
    depth = pattern.count("/") + 1
    return [
        tuple(status.getPath().toString().split("/")[-depth:])
        for status in file_system.globStatus(path) or []
    ]


def parse_partition_value(dir_name: str) -> str:
    """Extract the value from a `column=value` partition directory name."""
    return dir_name.partition("=")[2]


def list_completed_partition_values(
    spark: SparkSession, root: str, column: str
) -> set[str]:
    """Return the values of the `column=value` partitions under `root` marked by `write_success_marker`."""
    return {
        parse_partition_value(dir_name)
        for dir_name, _ in glob_paths(spark, root, f"{column}=*/{SUCCESS_MARKER}")
    }


def write_success_marker(spark: SparkSession, directory: str) -> None:
    """Write a `_SUCCESS` marker to `directory`, whether or not Hadoop is configured to write one."""
    write_text(spark, f"{directory}/{SUCCESS_MARKER}", "")


def write_text(spark: SparkSession, address: str, text: str) -> None:
    file_system, path = resolve(spark, address)
    stream = file_system.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def ensure_folder(spark: SparkSession, directory: str) -> str:
    """Create `directory` if it does not exist and return its fully qualified URI."""
    file_system, path = resolve(spark, directory)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def resolve(spark: SparkSession, address: str):
    """Return the Hadoop `FileSystem` and `Path` for `address`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(address)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
