"""An exact edit-distance self-join that avoids all-pairs comparison within large blocks.

Texts are assigned to buckets, and only texts that share a bucket are compared. Initial buckets are
based on length. An oversized bucket is split: its texts are divided into chunks, of which two edits
can affect at most two, and each text is rebucketed for every way of excluding two chunks. Texts in
a resulting bucket differ only in the excluded chunks, so if it is still oversized the split is
repeated on those chunks alone. At every step, each matching pair shares at least one bucket.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count_if,
    expr,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    when,
    xxhash64,
)

from layerlake.operators.joins import (
    null_safe_join,
    salted_join,
    repartition_for_fanout,
)
from layerlake.workspace import materialize, materialize_and_count

MAX_EDITS = 2

_NUM_CHUNKS = 5

# Possible shifts of the substring between two edits, keyed by the resulting increase in text length.
_SHIFTS_BY_LENGTH_DIFF = {0: (0, -1, 1), 1: (0, 1), 2: (1,)}


def find_similar_texts(
    df: DataFrame,
    block_keys: Sequence[str],
    column: str,
    max_bucket_size: int = 128,
    slice_pairs: int = 1 << 18,
) -> DataFrame:
    """Return the unique pairs of distinct texts within a block that are at most two edits apart.

    Columns: `block_keys`, `text_a`, `text_b` and `edits`; `text_a` is never the longer text. An edit
    inserts, deletes or replaces one code point. Buckets with more than `max_bucket_size` texts are
    split. Comparisons in other buckets are distributed across tasks in slices of `slice_pairs`.
    """
    bucket_keys = ["signature", *block_keys]
    entries = _bucket_by_length(
        df.select(*block_keys, col(column).alias("text")).distinct()
    )
    match_dfs = []
    is_original = col("is_original")
    is_oversized = (
        count_if(is_original & (length("rest") > MAX_EDITS)) > max_bucket_size
    )
    num_slices = ceil(count_if(is_original) / slice_pairs * count_if(~is_original))
    while True:
        bucket_stats = entries.groupBy(*bucket_keys).agg(
            is_oversized.alias("is_crowded"), num_slices.alias("slices")
        )
        skewed, skewed_count = materialize_and_count(
            bucket_stats.filter("is_crowded OR slices > 1"), "busy-buckets"
        )
        if not skewed_count:
            return reduce(
                DataFrame.union, match_dfs, _match_within_buckets(entries, block_keys)
            ).distinct()
        oversized = skewed.filter("is_crowded")
        match_dfs.append(
            _match_within_buckets(
                null_safe_join(entries, oversized, bucket_keys, "left_anti"),
                block_keys,
                skewed,
            )
        )
        entries = _bucket_by_chunks(
            materialize(
                null_safe_join(entries, oversized, bucket_keys, "left_semi"),
                "crowded-texts",
            )
        )


def _bucket_by_length(texts: DataFrame) -> DataFrame:
    """Bucket each text as an original, and as an edit of an original that is 0, 1 or 2 code points shorter."""
    roles = [
        (True, 0),
        *[(False, length_diff) for length_diff in _SHIFTS_BY_LENGTH_DIFF],
    ]
    return texts.select(
        "*", _explode_options(roles, "is_original", "growth")
    ).withColumns(
        {
            "signature": (length("text") - col("growth")).cast("long"),
            "rest": col("text"),
        }
    )


def _bucket_by_chunks(entries: DataFrame) -> DataFrame:
    """For every pair of chunks in an entry's `rest`, keep that pair and hash the others into `signature`."""
    splits = [
        (length_diff, first, second, shift)
        for length_diff, shifts in _SHIFTS_BY_LENGTH_DIFF.items()
        for first, second in combinations(range(_NUM_CHUNKS), 2)
        for shift in (shifts if second > first + 1 else shifts[:1])
    ]
    length_diff, first, second, shift = map(col, ("growth", "first", "second", "shift"))

    def get_offset(chunk_index: Column) -> Column:
        """Return the start offset of a chunk in the original."""
        return floor(chunk_index * (col("length") - length_diff) / _NUM_CHUNKS).cast(
            "int"
        )

    bounds = [
        get_offset(first),
        get_offset(first + 1) + shift,
        get_offset(second) + shift,
        get_offset(second + 1) + length_diff,
    ]
    prefix, first_excluded, middle, second_excluded, suffix = (
        col("rest").substr(start + 1, end - start)
        for start, end in pairwise([lit(0), *bounds, col("length")])
    )
    return (
        repartition_for_fanout(entries)
        .withColumn("length", length("rest"))
        .select("*", _explode_options(splits, "for_growth", "first", "second", "shift"))
        .filter(col("for_growth") == length_diff)
        .withColumn(
            "signature", xxhash64("signature", first, second, prefix, middle, suffix)
        )
        .withColumn("rest", concat(first_excluded, second_excluded))
        .select(*entries.columns)
    )


def _match_within_buckets(
    entries: DataFrame,
    block_keys: Sequence[str],
    skewed_buckets: DataFrame | None = None,
) -> DataFrame:
    """Return the matches within each bucket, prefiltering on the short substrings where two texts can differ."""

    def select_side(suffix: str, is_original: bool) -> DataFrame:
        aliased_cols = [
            col(column).alias(f"{column}_{suffix}") for column in ("text", "rest")
        ]
        return entries.filter(col("is_original") == is_original).select(
            "signature", *block_keys, *aliased_cols
        )

    is_ordered = (col("text_a") < col("text_b")) | (length("text_a") < length("text_b"))
    passes_prefilter = levenshtein("rest_a", "rest_b", MAX_EDITS) >= 0
    edit_distance = when(
        is_ordered & passes_prefilter, levenshtein("text_a", "text_b", MAX_EDITS)
    )
    edited_df = select_side("b", False)
    original_df = select_side("a", True)
    bucket_keys = ["signature", *block_keys]
    if skewed_buckets is None:
        # Spark's size estimates ignore the fan-out per text, so force a sort-merge join to prevent a broadcast.
        candidates = null_safe_join(edited_df, original_df.hint("merge"), bucket_keys)
    else:
        candidates = salted_join(edited_df, original_df, bucket_keys, skewed_buckets)
    return candidates.select(
        *block_keys, "text_a", "text_b", edit_distance.alias("edits")
    ).filter(col("edits") > 0)


def _explode_options(options: Sequence[tuple], *column_names: str) -> Column:
    return inline(expr(f"array({', '.join(map(str, options))})")).alias(*column_names)
