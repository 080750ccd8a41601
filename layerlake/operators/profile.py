"""Column profiling and row-level quality checks. Each takes one scan and shuffles one row per task and group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    isnull,
    least,
    lit,
    struct,
    trim,
    try_divide,
)
from pyspark.sql.types import StringType

from layerlake.functions.rows import hll_sketch


def profile_nulls(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count nulls and blank strings (empty or spaces only) per column."""
    string_cols = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }

    def build_metrics(name: str) -> dict[str, Column]:
        null_count = count_if(isnull(name))
        return {
            "column_name": lit(name),
            "row_count": count("*"),
            "null_count": null_count,
            "null_share": try_divide(null_count, count("*")),
            "blank_count": (
                count_if(trim(name) == "")
                if name in string_cols
                else lit(0).cast("long")
            ),
        }

    return _aggregate_and_unpivot(df, by, [build_metrics(name) for name in columns])


def profile_cardinality(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact non-null count and approximate distinct count per column."""

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "column_name": lit(name),
            "value_count": count(name),
            "distinct_values": least(
                hll_sketch_estimate(hll_sketch(name)), count(name)
            ),
        }

    return _aggregate_and_unpivot(df, by, [build_metrics(name) for name in columns])


def profile_column_agreement(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """For each column pair, count the rows where both are null, only one is null, or the values match or differ."""

    def build_metrics(left_name: str, right_name: str) -> dict[str, Column]:
        left, right = col(left_name), col(right_name)
        return {
            "left_column": lit(left_name),
            "right_column": lit(right_name),
            "both_null": count_if(left.isNull() & right.isNull()),
            "left_only": count_if(left.isNotNull() & right.isNull()),
            "right_only": count_if(left.isNull() & right.isNotNull()),
            "equal_rows": count_if(left == right),
            "different_rows": count_if(left != right),
        }

    return _aggregate_and_unpivot(df, by, [build_metrics(*pair) for pair in pairs])


def check_rules(
    df: DataFrame, violations: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count checked and failed rows per rule. A row fails when the rule's violation condition is true."""
    metric_sets = [
        {
            "rule": lit(rule),
            "checked_rows": count("*"),
            "failed_rows": count_if(violation),
        }
        for rule, violation in violations.items()
    ]
    return _aggregate_and_unpivot(df, by, metric_sets)


def _aggregate_and_unpivot(
    df: DataFrame, by: Sequence[str], metric_sets: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute all `metric_sets` in a single aggregation, then unpivot them into rows."""
    structs = [
        struct(*[expr.alias(name) for name, expr in metrics.items()])
        for metrics in metric_sets
    ]
    return (
        df.groupBy(*by)
        .agg(array(*structs).alias("reports"))
        .select(*by, inline("reports"))
    )
