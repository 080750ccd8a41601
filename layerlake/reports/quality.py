"""Data quality reports that complement id validation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from layerlake.breweries import drop_null_ids, add_location_columns
from layerlake.functions.geo import coordinates_in_range
from layerlake.functions.rows import any_null, row_hash_128
from layerlake.functions.text import empty_to_null, is_blank, spelling_key
from layerlake.operators.calendar import build_calendar, get_snapshot_dates
from layerlake.operators.conform import drop_null_rows
from layerlake.operators.joins import null_safe_join
from layerlake.operators.profile import check_rules
from layerlake.schemas import COORDINATES, DAY, GROUP, LOCATION, RAW_FIELDS

_BOUNDS = ("min_longitude", "max_longitude", "min_latitude", "max_latitude")


def count_rule_violations(silver_df: DataFrame, known_types: DataFrame) -> DataFrame:
    """Count the silver rows that violate each row-level rule, per snapshot."""
    type_lookup = known_types.select("brewery_type", lit(True).alias("is_known_type"))
    violations = {
        "name_present": is_blank("name"),
        "address_present": is_blank("address_1"),
        "location_present": is_blank("country") | is_blank("region"),
        "type_known": isnull("is_known_type"),
        "coordinates_paired": isnull("longitude") != isnull("latitude"),
        "coordinates_in_range": ~coordinates_in_range(),
        "website_scheme": ~col("website_url").rlike("(?i)^https?://"),
    }
    return check_rules(
        silver_df.join(type_lookup, "brewery_type", "left"), violations, [DAY]
    )


def find_invalid_locations(silver_df: DataFrame, known_regions: DataFrame) -> DataFrame:
    """Find silver rows with a missing or unknown location, or coordinates outside their region's bounding box."""
    region_lookup = known_regions.select(
        *LOCATION, *_BOUNDS, lit(True).alias("is_listed")
    )
    finding = (
        when(
            empty_to_null("country").isNull() | empty_to_null("region").isNull(),
            "no_location",
        )
        .when(isnull("is_listed"), "unknown_location")
        .when(
            ~any_null([*COORDINATES, *_BOUNDS])
            & ~_is_within_bounds("longitude", "latitude"),
            "outside_region",
        )
    )
    return (
        silver_df.join(region_lookup, list(LOCATION), "left")
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
        .groupBy(DAY, "id", *LOCATION, "finding")
        .agg(count("*").alias("row_count"))
    )


def find_swapped_coordinates(
    silver_df: DataFrame, known_regions: DataFrame
) -> DataFrame:
    """Find positions that fall inside their region's bounding box only when longitude and latitude are swapped.

    Return one row per id, location and position, with the corrected coordinates and the affected date range.
    """
    return (
        drop_null_ids(silver_df)
        .join(known_regions, list(LOCATION))
        .filter(
            ~_is_within_bounds("longitude", "latitude")
            & _is_within_bounds("latitude", "longitude")
        )
        .groupBy(
            "id",
            *LOCATION,
            col("latitude").alias("true_longitude"),
            col("longitude").alias("true_latitude"),
        )
        .agg(F.min(DAY).alias("first_date"), F.max(DAY).alias("last_date"))
    )


def find_spelling_variants(df: DataFrame) -> DataFrame:
    """Map location spellings that differ only in case, whitespace or Unicode form to their most frequent variant."""
    location_window = Window.partitionBy("country_key", "region_key")
    frequency_window = location_window.orderBy(desc("row_count"), *LOCATION)
    return (
        drop_null_rows(add_location_columns(df), *LOCATION)
        .groupBy(*LOCATION)
        .agg(count("*").alias("row_count"))
        .withColumns({f"{name}_key": spelling_key(name) for name in LOCATION})
        .withColumns(
            {
                f"preferred_{name}": first(name).over(frequency_window)
                for name in LOCATION
            }
        )
        .withColumn("spellings", count("*").over(location_window))
        .filter(col("spellings") > 1)
        .select(*LOCATION, "row_count", "preferred_country", "preferred_region")
    )


def standardize_location_spellings(df: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace locations in bronze or silver rows with the preferred spelling from `find_spelling_variants`."""
    preferred_cols = {name: f"preferred_{name}" for name in LOCATION}
    return (
        null_safe_join(
            add_location_columns(df),
            variants.select(*LOCATION, *preferred_cols.values()),
            LOCATION,
            "left",
        )
        .withColumns({name: coalesce(preferred_cols[name], name) for name in LOCATION})
        .drop(*preferred_cols.values())
    )


def legacy_filter_loss(bronze_df: DataFrame) -> DataFrame:
    """Count the distinct rows that legacy cleaning drops for a null `address_2`, per day, type and location."""
    is_lost = col("is_lost")
    return (
        add_location_columns(
            drop_null_ids(bronze_df).withColumn("content", row_hash_128(RAW_FIELDS))
        )
        .select(
            DAY,
            *GROUP,
            "content",
            isnull("address_2").alias("is_lost"),
            isnotnull("address_3").alias("has_3"),
        )
        .distinct()
        .groupBy(DAY, *GROUP)
        .agg(
            count_if(~is_lost).alias("kept_rows"),
            count_if(is_lost).alias("lost_rows"),
            count_if(is_lost & col("has_3")).alias("lost_with_address_3"),
            (count_if(is_lost) / count("*")).alias("lost_share"),
        )
    )


def daily_volumes(df: DataFrame) -> DataFrame:
    """Report the volume of each calendar day from the first snapshot to the last, relative to the previous snapshot.

    This reveals missing snapshots and truncated extracts, neither of which fails id validation.
    """
    daily_counts = df.groupBy(DAY).agg(
        count("*").alias("rows"), count_distinct("id").alias("ids")
    )
    date_range = sequence(col(DAY), coalesce("next_date", DAY))
    is_current = col("source_date") == col(DAY)
    id_count = F.max(when(is_current, col("ids")))
    previous_id_count = F.max(when(~is_current, col("ids")))
    return (
        daily_counts.join(build_calendar(df.sparkSession, get_snapshot_dates(df)), DAY)
        .select(
            col(DAY).alias("source_date"), "rows", "ids", explode(date_range).alias(DAY)
        )
        .groupBy(DAY)
        .agg(
            (~bool_or(is_current)).alias("is_missing"),
            zeroifnull(F.max(when(is_current, col("rows")))).alias("row_count"),
            zeroifnull(id_count).alias("distinct_ids"),
            F.max(when(~is_current, col("source_date"))).alias("previous_date"),
            try_divide(id_count, previous_id_count).alias("id_ratio"),
        )
    )


def _is_within_bounds(longitude_col: str, latitude_col: str) -> Column:
    west, east, south, north = map(col, _BOUNDS)
    return col(longitude_col).between(west, east) & col(latitude_col).between(
        south, north
    )
