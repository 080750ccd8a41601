"""Pack documents into variable-length training sequences using best-fit decreasing bin packing.

A document is split only if it exceeds the maximum capacity, into full sequences and a remainder.
The remainders and all other documents are hash-partitioned into shards of bounded size. Within a
shard they are assigned, longest first, to the sequence with the tightest fit. If none has room, a
new sequence is opened with the lowest cost per usable token. Finally, each sequence is downsized
to the cheapest capacity that holds its contents. Planning shuffles only lengths, never text.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType

from layerlake.llm.documents import DOC_KEY, select_keyed_texts
from layerlake.llm.fanout import replicate_rows
from layerlake.llm.tokenizer import Tokenizer
from layerlake.operators.joins import null_safe_join, repartition_for_fanout
from layerlake.schemas import schema_of
from layerlake.workspace import materialize

_PIECE_KEYS = (DOC_KEY, "copy", "start")

# Low bits of a sequence id that hold its index within the shard. The high bits hold the shard id.
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class SequenceLengths:
    """Allowed sequence `capacities` and their training cost model, measured in tokens.

    The fixed `overhead` favors long sequences. Attention favors short ones: its cost is quadratic
    in the length, and equals the linear token cost at a length of `attention_parity`.
    """

    capacities: tuple[int, ...] = (512, 1024, 2048, 4096, 8192)
    overhead: float = 128.0
    attention_parity: float = 49_152.0

    def __post_init__(self):
        if not self.capacities or min(self.capacities) < 1:
            raise ValueError(
                "At least one capacity is needed, and all must be positive."
            )

    def cost(self, capacity: int) -> float:
        return self.overhead + capacity + capacity**2 / self.attention_parity

    def cheapest(self, min_capacity: int, usable_tokens: int) -> int:
        """Return the capacity >= `min_capacity` with the lowest cost per token, counting at most `usable_tokens`."""
        candidates = (
            capacity for capacity in self.capacities if capacity >= min_capacity
        )
        return min(
            candidates,
            key=lambda capacity: (
                self.cost(capacity) / min(capacity, usable_tokens),
                capacity,
            ),
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    lengths: SequenceLengths = SequenceLengths(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_pieces: int = 4096,
) -> DataFrame:
    """Return a packing plan with one row per document piece.

    Each row places `length` tokens from `start` of document `doc_id` (`n_tokens` long) at `offset`
    in sequence `sequence_id` of the given `capacity`. Every token is placed exactly once.
    Duplicate rows are packed separately and numbered by `copy`; null ids are treated like any other.
    Null and empty texts have no tokens and produce no rows, and empty input gives an empty result.
    Pieces of equal length are placed in a deterministic pseudo-random order, independent of the
    input partitioning. Other columns are ignored.
    """
    token_counts = select_keyed_texts(docs, id_col, text_col).select(
        DOC_KEY, tokenizer.count(col("text")).alias("n_tokens")
    )
    doc_sizes = materialize(
        token_counts.groupBy(DOC_KEY, "n_tokens").agg(count("*").alias("copies")),
        "token-counts",
    )
    doc_sizes = doc_sizes.filter("n_tokens > 0")
    max_capacity = max(lengths.capacities)
    n_pieces = (
        doc_sizes.agg(
            F.sum(col("copies") * F.ceil(col("n_tokens") / max_capacity))
        ).first()[0]
        or 1
    )
    pieces = _pieces(doc_sizes, max_capacity).withColumn("lot", xxhash64(*_PIECE_KEYS))
    pieces = pieces.withColumn("shard", pmod("lot", lit(ceil(n_pieces / shard_pieces))))
    schema = schema_of(
        pieces.schema.toNullable(),
        sequence_id=LongType(),
        offset=LongType(),
        capacity=LongType(),
    )
    packed = (
        repartition_for_fanout(pieces, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _pack_shard(shard, lengths), schema)
    )
    doc_id = col(DOC_KEY)["id"].alias("doc_id")
    return packed.select(
        doc_id,
        "copy",
        "n_tokens",
        "start",
        "length",
        "sequence_id",
        "offset",
        "capacity",
        DOC_KEY,
    )


def assemble_sequences(
    docs: DataFrame,
    placements: DataFrame,
    tokenizer: Tokenizer,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build training sequences from the `placements` returned by `pack_documents`.

    Each `sequence_id` gets its `input_ids`, padded to capacity with the end-of-text token, and the
    ordered `doc_ids` and `lengths` of its pieces, from which an attention mask can be derived.
    """
    texts = select_keyed_texts(docs, id_col, text_col).dropDuplicates([DOC_KEY])
    tokens = texts.select(DOC_KEY, tokenizer.ids(col("text")).alias("ids"))
    piece_tokens = F.slice(
        "ids", col("start").cast("int") + 1, col("length").cast("int")
    ).alias("ids")
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", piece_tokens))
    )
    sequences = (
        null_safe_join(placements, tokens, [DOC_KEY])
        .groupBy("sequence_id", "capacity")
        .agg(pieces.alias("pieces"))
    )
    unpadded_ids = flatten("pieces.ids")
    padding = array_repeat(
        lit(tokenizer.end_of_text), (col("capacity") - size(unpadded_ids)).cast("int")
    )
    return sequences.select(
        "sequence_id",
        concat(unpadded_ids, padding).alias("input_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def pack_best_fit(
    piece_lengths: Sequence[int], lengths: SequenceLengths
) -> list[tuple[int, int, int]]:
    """Pack pieces by best fit in input order, returning (sequence index, offset, final capacity) for each."""
    remaining_tokens = sum(piece_lengths)
    used_tokens = []
    placements = []
    by_free_space: list[tuple[int, int]] = []
    for piece_length in piece_lengths:
        best_fit = bisect_left(by_free_space, (piece_length, 0))
        if best_fit < len(by_free_space):
            free_space, sequence = by_free_space.pop(best_fit)
        else:
            free_space, sequence = lengths.cheapest(
                piece_length, remaining_tokens
            ), len(used_tokens)
            used_tokens.append(0)
        placements.append((sequence, used_tokens[sequence]))
        used_tokens[sequence] += piece_length
        remaining_tokens -= piece_length
        if free_space > piece_length:
            insort(by_free_space, (free_space - piece_length, sequence))
    capacities = [lengths.cheapest(n_tokens, n_tokens) for n_tokens in used_tokens]
    return [(sequence, offset, capacities[sequence]) for sequence, offset in placements]


def _pieces(doc_sizes: DataFrame, max_capacity: int) -> DataFrame:
    """Number the copies of each document and split each into pieces of at most `max_capacity` tokens."""
    return (
        replicate_rows(doc_sizes, col("copies"), "copy")
        .withColumn(
            "start", explode(F.sequence(lit(0), col("n_tokens") - 1, lit(max_capacity)))
        )
        .select(
            *_PIECE_KEYS,
            "n_tokens",
            least(col("n_tokens") - col("start"), lit(max_capacity)).alias("length"),
        )
    )


def _pack_shard(pieces: pa.Table, lengths: SequenceLengths) -> pa.Table:
    pieces = pieces.sort_by([("length", "descending"), ("lot", "ascending")])
    indices, offsets, capacities = zip(
        *pack_best_fit(pieces["length"].to_pylist(), lengths)
    )
    base_id = pieces["shard"][0].as_py() << _SEQUENCE_BITS
    new_columns = {
        "sequence_id": [base_id + index for index in indices],
        "offset": offsets,
        "capacity": capacities,
    }
    for name, column in new_columns.items():
        pieces = pieces.append_column(name, pa.array(column, pa.int64()))
    return pieces
