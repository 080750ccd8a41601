"""A raw layer that handles schema drift by preserving new source fields without a schema change."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_filter,
    posexplode,
    transform_values,
    try_element_at,
)
from pyspark.sql.types import IntegerType, LongType, MapType, StringType

from layerlake.functions.json import number_from_text, objects_as_maps, source_text
from layerlake.schemas import (
    COORDINATES,
    DATE_SCHEMA,
    PAGE_KEY,
    RAW_FIELDS,
    RAW_RECORD_SCHEMA,
    schema_of,
)
from layerlake.sources.layers import Layer


def with_new_fields(layer: Layer) -> Layer:
    """Return the raw layer with a `new_fields` map of undeclared fields, which is null for days written without it."""
    return replace(
        layer,
        schema=schema_of(layer.schema, new_fields=MapType(StringType(), StringType())),
    )


def open_schema_layer(spark: SparkSession, root: str) -> Layer:
    """Return a layer of raw records with their `new_fields`, source page and position."""
    lineage_schema = schema_of(
        DATE_SCHEMA, feed_id=LongType(), page=LongType(), position=IntegerType()
    )
    return with_new_fields(
        Layer(spark, root, schema_of(lineage_schema, RAW_RECORD_SCHEMA))
    )


def parse_all_fields(pages: DataFrame) -> DataFrame:
    """Parse every readable response body into records with the schema of `open_schema_layer`."""
    record = col("record")

    def parse_declared_field(name: str) -> Column:
        text = source_text(try_element_at(record, lit(name)))
        return (number_from_text(text) if name in COORDINATES else text).alias(name)

    undeclared_fields = map_filter(
        record, lambda name, value: ~name.isin(*RAW_FIELDS) & value.isNotNull()
    )
    return pages.select(
        *PAGE_KEY, posexplode(objects_as_maps(col("body"))).alias("index", "record")
    ).select(
        *PAGE_KEY,
        (col("index") + 1).alias("position"),
        *map(parse_declared_field, RAW_FIELDS),
        transform_values(undeclared_fields, lambda _, value: source_text(value)).alias(
            "new_fields"
        ),
    )


def explode_new_fields(records: DataFrame) -> DataFrame:
    """Return one row per record and non-null undeclared field."""
    exploded_df = records.select(
        *PAGE_KEY,
        "position",
        "id",
        explode("new_fields").alias("field_name", "field_value"),
    )
    return exploded_df.select(*PAGE_KEY, "position", "field_name", "id", "field_value")
