"""Business rules for cleaning raw brewery records and aggregating brewery counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from layerlake.operators.calendar import get_snapshot_dates
from layerlake.operators.conform import (
    drop_null_rows,
    coalesce_columns,
    concat_text_columns,
    nullify_empty_strings,
)
from layerlake.operators.counts import count_by
from layerlake.schemas import CLEAN_FIELDS, DAY, GROUP, LOCATION


def add_location_columns(df: DataFrame) -> DataFrame:
    """Derive the `country` and `region` columns used to partition and group raw or cleaned rows."""
    if "region" not in df.columns:
        df = coalesce_columns(df, "region", ["state_province", "state"])
    return nullify_empty_strings(df, LOCATION)


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null id. An empty string is a valid id."""
    return drop_null_rows(df, "id")


def conform_schema(raw_df: DataFrame, *, legacy: bool = False) -> DataFrame:
    """Map the 16 raw fields to the 13 cleaned fields. Extra columns are appended unchanged.

    `legacy` reproduces the older output, which drops breweries with a null `address_2` and
    leaves a trailing space when `address_3` is null.
    """
    df = drop_null_rows(raw_df, "address_2") if legacy else raw_df
    df = add_location_columns(df)
    df = coalesce_columns(df, "address_1", ["address_1", "street"])
    df = concat_text_columns(
        df, "address_2", ["address_2", "address_3"], pad_missing=legacy
    )
    output_columns = [DAY, *CLEAN_FIELDS]
    return df.select(
        *output_columns, *[name for name in df.columns if name not in output_columns]
    )


def brewery_counts(cleaned_df: DataFrame) -> DataFrame:
    """Count breweries by day, type and location."""
    return count_by(cleaned_df, [DAY, *GROUP], "id", "brewery_count")


def union_missing_raw_days(cleaned_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Union `cleaned_df` with the raw snapshots it is missing, conformed to the cleaned schema."""
    missing_df = raw_df.filter(~col(DAY).isin(get_snapshot_dates(cleaned_df)))
    return add_location_columns(cleaned_df).unionByName(conform_schema(missing_df))
