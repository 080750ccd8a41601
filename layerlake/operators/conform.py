"""Reusable transformations for cleaning raw data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from layerlake.functions.text import empty_to_null, join_padded, join_present


def count_row_occurrences(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count. Nulls compare as equal."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Empty strings and NaN are not treated as null."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def coalesce_columns(
    df: DataFrame, output_col: str, input_cols: Sequence[str]
) -> DataFrame:
    """Replace `input_cols` with `output_col`, taking the first non-null value even if it is empty."""
    return df.withColumn(output_col, coalesce(*input_cols)).drop(
        *set(input_cols) - {output_col}
    )


def concat_text_columns(
    df: DataFrame,
    output_col: str,
    input_cols: Sequence[str],
    *,
    separator: str = " ",
    pad_missing: bool = False
) -> DataFrame:
    """Replace nullable string columns with their concatenation, which is null only if all inputs are null.

    With `pad_missing`, separators are kept for null inputs.
    """
    concat = join_padded if pad_missing else join_present
    return df.withColumn(output_col, concat(*input_cols, separator=separator)).drop(
        *set(input_cols) - {output_col}
    )


def nullify_empty_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert empty strings to null. Required for partition columns, whose paths cannot distinguish the two."""
    return df.withColumns({name: empty_to_null(name) for name in columns})
