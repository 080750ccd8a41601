"""Key validation: check that a table's key columns are unique and non-null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    first,
    format_string,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from layerlake.functions.rows import any_null, has_multiple_distinct_rows
from layerlake.operators.conform import count_row_occurrences
from layerlake.operators.joins import null_safe_join, split_by_keys
from layerlake.workspace import materialize

PASS = "pass"
NON_UNIQUE = "non_unique"
NULL_KEY = "null_key"


class KeyCheckError(ValueError):
    """Raised when a table has duplicate or null keys."""


def key_check_status(has_duplicates: Column, has_nulls: Column) -> Column:
    """Return the key check status. Duplicates take precedence over nulls, and two null keys count as duplicates."""
    return when(has_duplicates, NON_UNIQUE).when(has_nulls, NULL_KEY).otherwise(PASS)


def build_key_report(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact key statistics and a check status per `by` group, or for the whole table, in one scan.

    Columns: `row_count`, `distinct_keys`, `null_keys` (rows with a null in any key column),
    `repeated_keys` and `verdict`.
    """
    occurrences = col("occurrences")
    return (
        df.groupBy(*by, *keys)
        .agg(count("*").alias("occurrences"))
        .groupBy(*by)
        .agg(
            zeroifnull(F.sum(occurrences)).alias("row_count"),
            count("*").alias("distinct_keys"),
            zeroifnull(F.sum(when(any_null(keys), occurrences))).alias("null_keys"),
            count_if(occurrences > 1).alias("repeated_keys"),
        )
        .withColumn(
            "verdict", key_check_status(col("repeated_keys") > 0, col("null_keys") > 0)
        )
    )


def check_keys(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    *,
    allow_copies: bool = False,
) -> DataFrame:
    """Validate keys per `by` group, returning a `failure` message (null on success) and a `has_repeats` flag.

    With `allow_copies`, exact duplicate rows count once, so a group with duplicate keys can pass.
    """
    return summarize_key_checks(
        flag_duplicate_keys(df, [*by, *keys], allow_copies=allow_copies), keys, by
    )


def flag_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *, allow_copies: bool
) -> DataFrame:
    """Flag duplicate keys (`is_repeated`) and uniqueness violations (`offends`). Shuffles hashes, not full rows."""
    is_duplicate = count("*") > 1
    is_violation = (
        has_multiple_distinct_rows(df.columns) if allow_copies else is_duplicate
    )
    return df.groupBy(*keys).agg(
        is_duplicate.alias("is_repeated"), is_violation.alias("offends")
    )


def summarize_key_checks(
    flags_df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Aggregate the output of `flag_duplicate_keys` into the result of `check_keys`."""
    key_names = lit(", ".join(keys))
    violation_count = count_if("offends")
    duplicate_msg = format_string(
        f"{NON_UNIQUE}: key (%s) has %d repeated value(s)", key_names, violation_count
    )
    null_msg = format_string(f"{NULL_KEY}: key (%s) has a null value", key_names)
    failure = when(violation_count > 0, duplicate_msg).when(
        bool_or(any_null(keys)), null_msg
    )
    return flags_df.groupBy(*by).agg(
        failure.alias("failure"), (count_if("is_repeated") > 0).alias("has_repeats")
    )


def drop_duplicate_rows(df: DataFrame, duplicate_keys_df: DataFrame) -> DataFrame:
    """Deduplicate `df`, given all keys that occur more than once. Only rows that may have those keys are shuffled."""
    candidates_df, unique_df = split_by_keys(df, duplicate_keys_df)
    return unique_df.union(candidates_df.distinct())


def require_valid_keys(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `df` if it passes the key check; otherwise raise `KeyCheckError` naming the failed condition."""
    first_failure = (
        check_keys(df, keys, by)
        .filter(isnotnull("failure"))
        .orderBy(*by, "failure")
        .first()
    )
    if first_failure:
        raise KeyCheckError(
            first_failure["failure"]
            + "".join(f", {name}={first_failure[name]}" for name in by)
        )
    return df


def drop_conflicting_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row for each key whose rows are all identical, dropping keys with conflicting rows."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(
            first(struct(*value_cols)).alias("content"),
            has_multiple_distinct_rows(value_cols).alias("differ"),
        )
        .filter(~col("differ"))
        .select(*keys, "content.*")
    )


def explain_conflicts(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per duplicate or null key, with its `row_count`, distinct `variants` and `differing_columns`.

    The invalid keys are materialized first, so full rows are compared for those keys only.
    """
    group_cols = [*keys, *by]
    invalid_keys_df = (
        df.groupBy(*group_cols).count().filter((col("count") > 1) | any_null(keys))
    )
    variants_df = count_row_occurrences(
        null_safe_join(
            df,
            materialize(invalid_keys_df.drop("count"), "offending-keys"),
            group_cols,
            "left_semi",
        )
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    conflicting_cols = [
        when(has_conflict(name), name)
        for name in sorted(set(df.columns) - set(group_cols))
    ]
    return (
        variants_df.groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("variants"),
            concat_ws(",", *conflicting_cols).alias("differing_columns"),
        )
        .select(*by, *keys, "row_count", "variants", "differing_columns")
    )
