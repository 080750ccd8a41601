"""Fuzzy line-level deduplication using a deletion-neighbourhood join.

A variant of a line is the result of deleting at most `max_edits` characters. Two lines are within
that edit distance if and only if they share a variant and their deletions fall into at most
`max_edits` common gaps (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007).
The join key therefore combines a variant with its gap positions. All lines with the same key are
near duplicates, so each is compared only with the earliest one, regardless of group size.

Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    first,
    inline,
    left,
    levenshtein,
    lit,
    posexplode,
    regexp_count,
    reverse,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from layerlake.llm.documents import DOC_KEY, select_keyed_texts, join_texts
from layerlake.operators.joins import null_safe_join, repartition_for_fanout
from layerlake.workspace import materialize

_LINE_SEPARATOR = "\n"
_LINE_HASH_COLUMNS = ("high", "low")


def drop_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus.

    Returns each document's `doc_id`, remaining `text`, `n_lines` and `dropped_lines` (zero-based
    line numbers). Other columns are ignored, and empty input returns an empty result.

    A line is dropped if any earlier line, kept or not, is within `max_edits` insertions, deletions
    or substitutions of code points. Lines are ordered by document id (nulls last), then by line
    number. Whitespace-only lines are always kept, and null text stays null with zero lines. Rows
    with the same id and text count as one document; different texts with the same id are separate
    documents in a deterministic order.

    A line of n characters has about n ** `max_edits` variants, so values above 1 are only
    practical for short lines.
    """
    if max_edits < 1:
        raise ValueError("max_edits must be at least 1.")
    texts_df = select_keyed_texts(docs, id_col, text_col)
    occurrences_df = materialize(
        _extract_line_occurrences(texts_df, max_edits), "line-occurrences"
    )
    distinct_lines_df = materialize(
        occurrences_df.groupBy(*_LINE_HASH_COLUMNS).agg(
            F.min("place").alias("place"),
            count("*").alias("times"),
            first("segments").alias("segments"),
        ),
        "distinct-lines",
    )
    first_seen_df = distinct_lines_df.filter("times > 1").select(
        *_LINE_HASH_COLUMNS, col("place").alias("earliest")
    )
    exact_duplicates_df = (
        null_safe_join(
            occurrences_df.drop("segments"), first_seen_df, _LINE_HASH_COLUMNS
        )
        .filter("place != earliest")
        .select("place")
    )
    near_duplicates_df = _find_near_duplicate_lines(
        _lookup_lines(texts_df, _find_candidate_lines(distinct_lines_df)), max_edits
    )
    return _remove_lines(
        texts_df,
        materialize(
            _group_line_numbers_by_document(
                exact_duplicates_df.union(near_duplicates_df)
            ),
            "dropped-lines",
        ),
    )


def _extract_line_occurrences(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the position (`place`), 128-bit hash and segment keys of every non-blank line."""
    lines_df = texts_df.select(
        DOC_KEY, posexplode(split("text", _LINE_SEPARATOR)).alias("number", "line")
    )
    return (
        lines_df.filter(col("line").rlike(r"\S"))
        .withColumn("length", F.length("line"))
        .select(
            struct(DOC_KEY, "number").alias("place"),
            *[xxhash64(lit(name), "line").alias(name) for name in _LINE_HASH_COLUMNS],
            _segment_keys(col("line"), col("length"), max_edits).alias("segments"),
        )
    )


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Build blocking keys such that any two lines within `max_edits` share at least one.

    If the shorter line is split into `max_edits` + 1 segments, at least one is unedited and appears
    at a nearby offset in the longer line (Li et al., "Pass-Join", 2011).
    """
    keys = []
    for length_diff in range(max_edits + 1):
        shorter_length = length - length_diff
        for segment in range(max_edits + 1):
            start, stop = (
                (shorter_length / (max_edits + 1) * boundary + 0.25).cast("int")
                for boundary in (segment, segment + 1)
            )
            segments_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - segments_after),
                min(segment, length_diff + segments_after) + 1,
            ):
                keys.append(
                    xxhash64(
                        shorter_length,
                        lit(segment),
                        substring(line, start + shift + 1, stop - start),
                    )
                )
    return array(*keys)


def _find_candidate_lines(distinct_lines_df: DataFrame) -> DataFrame:
    """Return the positions of lines that share a segment key. Only these can be near duplicates."""
    return _filter_duplicate_keys(
        distinct_lines_df.select("place", explode("segments").alias("segment")),
        "segment",
    ).select("place")


def _filter_duplicate_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return the rows whose `key_col` value occurs more than once."""
    duplicate_keys_df = df.groupBy(key_col).count().filter("count > 1").select(key_col)
    return null_safe_join(df, duplicate_keys_df, [key_col], "left_semi")


def _group_line_numbers_by_document(positions_df: DataFrame) -> DataFrame:
    return (
        positions_df.select("place.*")
        .groupBy(DOC_KEY)
        .agg(sort_array(collect_set("number")).alias("numbers"))
    )


def _lookup_lines(texts_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Look up the `line` text at each position (`place`)."""
    matched_docs_df = join_texts(
        materialize(_group_line_numbers_by_document(positions_df), "suspect-places"),
        texts_df,
    )
    lines_df = matched_docs_df.select(
        DOC_KEY,
        "numbers",
        _select_lines_by_number(split("text", _LINE_SEPARATOR), col("numbers")).alias(
            "lines"
        ),
    )
    exploded_df = lines_df.select(
        DOC_KEY, inline(arrays_zip("numbers", "lines")).alias("number", "line")
    )
    return materialize(
        exploded_df.select(struct(DOC_KEY, "number").alias("place"), "line").distinct(),
        "suspect-lines",
    )


def _select_lines_by_number(lines: Column, line_numbers: Column) -> Column:
    """Select lines by number. Binding `lines` to a lambda variable evaluates it once, not once per number."""
    return transform(
        array(lines),
        lambda bound_lines: transform(line_numbers, lambda number: bound_lines[number]),
    )[0]


def _find_near_duplicate_lines(lines_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of the distinct lines that are within `max_edits` of an earlier line."""
    variants_df = _generate_deletion_variants(lines_df, max_edits)
    earliest_df = variants_df.groupBy("variant").agg(
        F.min("place").alias("earlier"), count("*").alias("times")
    )
    pairs_df = null_safe_join(
        variants_df, earliest_df.filter("times > 1"), ["variant"]
    ).filter("place != earlier")
    pairs_df = pairs_df.select("place", "earlier").distinct().join(lines_df, "place")
    line_pairs_df = null_safe_join(
        pairs_df, lines_df.toDF("earlier", "earlier_line"), ["earlier"]
    )
    return line_pairs_df.filter(
        _is_within_edit_distance(array("line", "earlier_line"), max_edits)
    ).select("place")


def _is_within_edit_distance(pair: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two strings is at most `max_edits`.

    The common prefix and suffix are stripped first, so the quadratic cost applies only to the rest.
    """

    def strip_prefix_and_reverse(texts: Column, _: Column) -> Column:
        def extend_prefix(length: Column, step: Column) -> Column:
            prefixes_match = left(texts[0], length + step) == left(
                texts[1], length + step
            )
            return when(prefixes_match, length + step).otherwise(length)

        prefix_length = aggregate(
            lit([1 << bit for bit in range(29, -1, -1)]), lit(0), extend_prefix
        )
        return transform(texts, lambda text: reverse(substr(text, prefix_length + 1)))

    def compute_distance(texts: Column) -> Column:
        return levenshtein(texts[0], texts[1], max_edits)

    return (
        aggregate(
            lit(["start", "end"]), pair, strip_prefix_and_reverse, compute_distance
        )
        >= 0
    )


def _generate_deletion_variants(lines_df: DataFrame, max_edits: int) -> DataFrame:
    """Generate the hashed `variant` keys for each `place`, pruning only keys that cannot match another line.

    Each gap deletes zero or one character. All gaps but the last are marked with a line break,
    which cannot occur within a line. For the last gap, a variant of length n is split into windows
    of about sqrt(n) characters. The context around a window is hashed once for all gaps in it,
    which limits the cost of long lines. Windows whose context hash is unique are not expanded.
    """
    line, n_deleted, gap, start = map(col, ("line", "deleted", "gap", "start"))
    deletion_counts = explode(array(lit(0), lit(1)))
    variants_df = repartition_for_fanout(lines_df, "place")
    for _ in range(max_edits - 1):
        variants_df = variants_df.withColumn("deleted", deletion_counts).withColumn(
            "gap", _explode_deletion_offsets(line, n_deleted)
        )
        variants_df = variants_df.select(
            "place",
            concat_ws(_LINE_SEPARATOR, *_split_around_span(line, gap, n_deleted)).alias(
                "line"
            ),
        )

    variant_length = F.length(line) - n_deleted
    window_width = ceil(sqrt(variant_length + 1)).cast("int")
    windows_df = (
        variants_df.withColumn("deleted", deletion_counts)
        .withColumn("span", window_width + n_deleted)
        .withColumn("start", explode(sequence(lit(0), variant_length, window_width)))
        .select(
            "place",
            "deleted",
            xxhash64(*_split_around_span(line, start, col("span"))).alias(
                "surroundings"
            ),
            substring(line, start + 1, col("span")).alias("window"),
        )
    )
    shared_windows_df = materialize(
        _filter_duplicate_keys(windows_df, "surroundings"), "shared-windows"
    )
    window = col("window")
    variant_hash = xxhash64("surroundings", *_split_around_span(window, gap, n_deleted))
    return shared_windows_df.withColumn(
        "gap", _explode_deletion_offsets(window, n_deleted)
    ).select("place", variant_hash.alias("variant"))


def _explode_deletion_offsets(text: Column, n_deleted: Column) -> Column:
    return explode(sequence(lit(0), F.length(text) - n_deleted))


def _split_around_span(
    text: Column, start: Column, length: Column
) -> tuple[Column, Column]:
    """Return the text before and after the span of `length` characters at zero-based offset `start`."""
    return substring(text, 1, start), substr(text, start + length + 1)


def _remove_lines(texts_df: DataFrame, dropped_lines_df: DataFrame) -> DataFrame:
    dropped_numbers = coalesce("numbers", array().cast("array<int>"))
    n_lines = coalesce(regexp_count("text", lit(_LINE_SEPARATOR)) + 1, lit(0))
    retained_numbers = array_except(
        sequence(lit(0), col("n_lines") - 1), "dropped_lines"
    )
    deduplicated_text = array_join(
        _select_lines_by_number(split("text", _LINE_SEPARATOR), retained_numbers),
        _LINE_SEPARATOR,
    )
    return (
        texts_df.dropDuplicates([DOC_KEY])
        .join(dropped_lines_df, DOC_KEY, "left")
        .withColumns({"n_lines": n_lines, "dropped_lines": dropped_numbers})
        .select(
            col(DOC_KEY)["id"].alias("doc_id"),
            when(col("numbers").isNull(), col("text"))
            .otherwise(deduplicated_text)
            .alias("text"),
            col("n_lines").cast("long"),
            "dropped_lines",
        )
    )
