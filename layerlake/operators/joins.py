"""Joins that handle data skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from layerlake.session import shuffle_partitions


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df` on `keys` with null-safe equality, keeping one copy of the key columns.

    Use this to join rows back to their own aggregate. A plain equality would reuse the
    aggregate's partitioning, a plan in which Spark cannot split a hot key. Null-safe keys force
    a separate shuffle on each side, so adaptive query execution (AQE) broadcasts `lookup_df` if
    it is small at runtime and otherwise splits skewed partitions of `df` across tasks.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, hash_bits: int = 23
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `keys_df` and rows that definitely do not.

    Keys are hashed to `hash_bits` bits, like a Bloom filter with one hash function. The broadcast
    therefore holds at most 2 ** `hash_bits` values, regardless of the size of `keys_df`.
    """
    bucket = shiftrightunsigned(xxhash64(*keys_df.columns), 64 - hash_bits)
    buckets = broadcast(keys_df.select(bucket.alias("_slot")).distinct())
    return df.join(buckets, bucket == col("_slot"), "left_semi"), df.join(
        buckets, bucket == col("_slot"), "left_anti"
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    """Perform a null-safe inner join, salting the `left` rows of each key in `hot_keys_df` into `slices` buckets.

    AQE detects skew from input bytes, so it misses keys that are skewed only in the join output.
    The `right` rows of each hot key are replicated to all of its salt buckets.
    """
    left, right = (
        null_safe_join(df, hot_keys_df.select(*keys, "slices"), keys, "left")
        for df in (left, right)
    )
    num_salts = coalesce("slices", lit(1))
    salted = left.withColumn("slice", pmod(xxhash64(*left.columns), num_salts))
    replicated = right.withColumn("slice", explode(sequence(lit(0), num_salts - 1)))
    # The join key types must match exactly, or Spark would cast the key and reshuffle both sides by input size.
    join_key = struct(*keys, "slice").cast(
        salted.select(*keys, "slice").schema.toNullable()
    )
    salted, replicated = (
        repartition_for_fanout(df.withColumn("_seat", join_key), "_seat")
        for df in (salted, replicated)
    )
    return salted.join(replicated.drop(*keys).hint("merge"), "_seat").drop(
        "_seat", "slice", "slices"
    )


def many_to_many_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], bucket_size: int = 256
) -> DataFrame:
    """Perform an inner join on keys that may be heavily skewed on both sides.

    The `right` rows of a hot key are salted into buckets of about `bucket_size` rows, and its `left`
    rows are replicated to every bucket, so that its output is produced by many tasks.
    """
    salt_counts = (
        right.groupBy(*keys)
        .agg(ceil(count("*") / bucket_size).alias("slices"))
        .filter("slices > 1")
    )
    left, right = (
        null_safe_join(df, salt_counts, keys, "left").fillna({"slices": 1})
        for df in (left, right)
    )
    replicated = left.withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    ).drop("slices")
    salted = right.withColumn("slice", pmod(xxhash64(*right.columns), "slices")).drop(
        "slices"
    )
    return (
        repartition_for_fanout(replicated, *keys, "slice")
        .join(salted, [*keys, "slice"])
        .drop("slice")
    )


def repartition_for_fanout(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition `df` across all shuffle partitions by `columns` (default: all) before a fan-out step.

    AQE sizes tasks by their input, so it would allocate too few to a step that multiplies rows.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *(columns or df.columns))
