"""Input tables, each stored as a Parquet file or directory named `<table>.parquet` in a shared directory."""

from pyspark.sql import DataFrame, SparkSession

from layerlake import schemas
from layerlake.sources.files import literal

DECLARED_SCHEMAS = {
    "feed_pages": schemas.RESPONSE_SCHEMA,
    "bronze_breweries": schemas.BRONZE_SCHEMA,
    "bronze_reloads": schemas.RELOAD_SCHEMA,
    "silver_breweries": schemas.SILVER_SCHEMA,
    "listing_reviews": schemas.REVIEW_SCHEMA,
}


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read an input table, with its declared schema if it has one."""
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[table_name])
        if table_name in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(literal(f"{input_dir}/{table_name}.parquet"))


def table_glob(input_dir: str, table_name: str) -> str:
    """Return the table path as a glob, so a file stream source accepts either a single file or a directory."""
    return f"{literal(input_dir)}/{{{table_name}.parquet}}"
