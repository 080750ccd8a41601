"""Explicit schemas for the response log and the bronze, silver and gold layers."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DAY = "snapshot_date"
LOCATION = ("country", "region")
GROUP = ("brewery_type", *LOCATION)
COORDINATES = ("longitude", "latitude")

FEED_KEY = (DAY, "feed_id")
PAGE_KEY = (*FEED_KEY, "page")
REQUEST_KEY = (*PAGE_KEY, "attempt")
LOAD_KEY = (DAY, "loaded_at")

# Fields of a raw brewery record, as returned by the directory API.
RAW_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

# Fields of a cleaned record, in output column order.
CLEAN_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "country",
    "region",
    "city",
    "postal_code",
    "address_1",
    "address_2",
    "longitude",
    "latitude",
    "phone",
    "website_url",
)


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _record(field_names: tuple[str, ...]) -> StructType:
    return schema_of(
        **{
            name: DoubleType() if name in COORDINATES else StringType()
            for name in field_names
        }
    )


DATE_SCHEMA = schema_of(snapshot_date=DateType())
RAW_RECORD_SCHEMA = _record(RAW_FIELDS)
CLEAN_RECORD_SCHEMA = _record(CLEAN_FIELDS)

BRONZE_SCHEMA = schema_of(DATE_SCHEMA, RAW_RECORD_SCHEMA)
SILVER_SCHEMA = schema_of(DATE_SCHEMA, CLEAN_RECORD_SCHEMA)
GOLD_SCHEMA = schema_of(DATE_SCHEMA, _record(GROUP), brewery_count=LongType())
RELOAD_SCHEMA = schema_of(BRONZE_SCHEMA, loaded_at=TimestampNTZType())

RESPONSE_SCHEMA = schema_of(
    DATE_SCHEMA,
    feed_id=LongType(),
    page=LongType(),
    attempt=IntegerType(),
    fetched_at=TimestampNTZType(),
    elapsed_ms=IntegerType(),
    status=IntegerType(),
    body=StringType(),
)
VALIDATED_RESPONSE_SCHEMA = schema_of(
    RESPONSE_SCHEMA, record_count=LongType(), verdict=StringType()
)

REVIEW_SCHEMA = schema_of(
    review_id=LongType(),
    id_a=StringType(),
    id_b=StringType(),
    decision=StringType(),
    reviewed_at=TimestampNTZType(),
)
