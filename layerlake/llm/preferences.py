"""Format chosen/rejected conversation pairs for preference training.

The longest common prefix of turns is rendered once as the prompt. The remaining turns on each side
become a completion, along with the spans that a trainer should compute its loss on.

Uses only built-in Spark functions. The text of a pair that fits in one row is shuffled once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zip_with,
)

from layerlake.llm.documents import null_to_empty
from layerlake.operators.joins import null_safe_join
from layerlake.workspace import materialize, materialize_and_count

SIDES = ("chosen", "rejected")

_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, `separator`, text and `closing`. Defaults to ChatML.

    The loss covers the text and closing of turns whose role is in `trained_roles`.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    unknown_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        return array_join(
            transform(turns, lambda turn: concat(self._header(turn), self._body(turn))),
            "",
        )

    def loss_spans(self, turns: Column) -> Column:
        """Return the loss spans of the rendered turns, as `start` and exclusive `end` offsets in code points."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["end"] + length(self._header(turn))
            end = start + length(self._body(turn))
            extended = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"].isin(*self.trained_roles), extended).otherwise(
                acc["spans"]
            )
            return struct(end.alias("end"), spans.alias("spans"))

        initial = struct(
            lit(0).cast("long").alias("end"), array().cast(_SPANS_TYPE).alias("spans")
        )
        return aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])

    def _header(self, turn: Column) -> Column:
        return concat(
            lit(self.opening),
            coalesce(turn["role"], lit(self.unknown_role)),
            lit(self.separator),
        )

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.closing))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    id_col: str = "conv_id",
    turns_per_row: int = 2048,
) -> DataFrame:
    """Build preference pairs from two tables of `turn`, `role` and `text`, matched by conversation id.

    Returns `conv_id`, `part`, `shared_turns`, `prompt`, `chosen`, `rejected`, the loss spans
    `chosen_mask` and `rejected_mask`, and `is_trainable`, which is true if both sides have a loss
    span. Identical sides therefore produce an untrainable row with empty completions. A missing
    side is treated as empty.

    Turns are deduplicated and ordered by number (nulls last), then by role and text. Null text is
    treated as empty, a null role is rendered as unknown, and a null id is a valid key.
    A row holds at most `turns_per_row` turns across both sides, regardless of turn numbering.
    Longer pairs are split into several rows, to be concatenated in `part` order. Empty inputs
    give an empty result. Texts are never truncated, and other columns are ignored.
    """
    if turns_per_row < len(SIDES):
        raise ValueError("turns_per_row must leave room for one turn of each side.")
    turns = _select_turns(chosen, id_col, "chosen").union(
        _select_turns(rejected, id_col, "rejected")
    )
    turn_counts = turns.groupBy("conv_id").count()
    long_pairs, n_long = materialize_and_count(
        turn_counts.filter(col("count") > turns_per_row), "long-pairs"
    )
    short_pair_turns = null_safe_join(
        turns, long_pairs, ["conv_id"], "left_anti"
    ).withColumn("part", lit(0).cast("long"))
    parts = _collect_turns_by_part(short_pair_turns).withColumn("fork", col("part"))
    if n_long:
        parts = parts.unionByName(
            _split_long_conversations(
                null_safe_join(turns, long_pairs, ["conv_id"], "left_semi"),
                turns_per_row,
            )
        )

    turn_matches = array_append(
        zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    prefix_length = when(col("part") > col("fork"), 0).otherwise(
        array_position(turn_matches, False) - 1
    )
    completions = {
        side: F.slice(side, col("shared_turns") + 1, size(side)) for side in SIDES
    }
    rendered = parts.withColumn("shared_turns", prefix_length.cast("int")).select(
        "conv_id",
        "part",
        "shared_turns",
        template.render(F.slice("chosen", 1, col("shared_turns"))).alias("prompt"),
        *[template.render(completions[side]).alias(side) for side in SIDES],
        *[
            template.loss_spans(completions[side]).alias(f"{side}_mask")
            for side in SIDES
        ],
    )
    return rendered.withColumn(
        "is_trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    )


def _select_turns(df: DataFrame, id_col: str, side: str) -> DataFrame:
    return df.select(
        df[id_col].alias("conv_id"),
        "turn",
        "role",
        null_to_empty("text").alias("text"),
        lit(side).alias("side"),
    )


def _split_long_conversations(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Split long pairs into parts at the same positions on both sides. `fork` is the first part that differs."""
    part = floor(col("position") / (turns_per_row // len(SIDES)))
    parts = materialize(
        _collect_turns_by_part(_add_turn_positions(turns).withColumn("part", part)),
        "long-parts",
    )
    first_mismatches = (
        parts.filter("chosen != rejected")
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork"))
    )
    return null_safe_join(
        parts, materialize(first_mismatches, "forks"), ["conv_id"], "left"
    )


def _add_turn_positions(turns: DataFrame) -> DataFrame:
    """Deduplicate turns and add each turn's zero-based `position` within its side of the pair.

    Turns are numbered within sorted range partitions, then offset by the counts in the preceding
    partitions, so that no single task has to process a whole conversation.
    """
    side_keys = ["conv_id", "side"]
    sort_keys = [*side_keys, asc_nulls_last("turn"), "role", "text"]
    sorted_turns = (
        turns.distinct().repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )
    index_cols = {
        "range": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    sorted_turns = materialize(sorted_turns.withColumns(index_cols), "turn-ranges")
    range_stats = sorted_turns.groupBy(*side_keys, "range").agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    running_count = F.sum("size").over(Window.partitionBy(*side_keys).orderBy("range"))
    offsets = materialize(
        range_stats.select(
            *side_keys, "range", (running_count - 1 - col("last")).alias("shift")
        ),
        "range-shifts",
    )
    return null_safe_join(sorted_turns, offsets, [*side_keys, "range"]).withColumn(
        "position", col("serial") + col("shift")
    )


def _collect_turns_by_part(turns: DataFrame) -> DataFrame:
    """Collect both sides of each `part` of a pair into ordered arrays of role and text."""

    def select_side(side: str) -> Column:
        side_turns = F.filter("turns", lambda turn: turn["side"] == side)
        return transform(side_turns, lambda turn: turn["said"]).alias(side)

    turn_struct = struct(
        isnull("turn").alias("is_last"),
        "turn",
        struct("role", "text").alias("said"),
        "side",
    )
    grouped = turns.groupBy("conv_id", "part").agg(
        sort_array(collect_set(turn_struct)).alias("turns")
    )
    return grouped.select("conv_id", "part", *map(select_side, SIDES))
