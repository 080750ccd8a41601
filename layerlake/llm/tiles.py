"""Exact text comparison within candidate groups, in tasks of bounded size.

A candidate group (`team`) lists `node`s with the `label` of their known connected component. Every
member flagged by `probes` is compared with all members. Probes and members are split into blocks
based on text size, and each pair of blocks forms a tile that emits only spanning edges.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    least,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from layerlake.llm.fanout import replicate_rows
from layerlake.llm.shingles import find_spanning_edges
from layerlake.operators.joins import null_safe_join, repartition_for_fanout
from layerlake.workspace import materialize

_TILE_KEYS = ("team", "row", "column")

# Bytes added to each document's text size when sizing blocks. This bounds the documents per block.
_ROW_OVERHEAD_BYTES = 4096


def estimate_row_bytes(text: Column) -> Column:
    return octet_length(text) + _ROW_OVERHEAD_BYTES


def add_block_counts(
    groups: DataFrame, texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Add each group's number of probe blocks (`rows`) and member blocks (`columns`)."""

    def count_blocks(row_bytes: Column) -> Column:
        return least(ceil(F.sum(row_bytes) / block_bytes), count(row_bytes))

    members = materialize(
        null_safe_join(groups, texts.select("node", "weight"), ["node"]), "teams"
    )
    n_probe_blocks = count_blocks(when(col("probes"), col("weight")))
    n_member_blocks = count_blocks(col("weight"))
    block_counts = members.groupBy("team").agg(
        n_probe_blocks.alias("rows"), n_member_blocks.alias("columns")
    )
    return null_safe_join(members.drop("weight"), block_counts, ["team"])


def verified_links(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return edges (`node`, `other`) between the labels of similar texts, given `members` from `add_block_counts`."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        probes = np.flatnonzero(tile["probes"].to_numpy())
        labels = tile["label"].to_numpy()
        edges = find_spanning_edges(
            tile["text"].combine_chunks(), labels, probes, shingle_words, threshold
        )
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["node", "other"]
        )

    probe_block, member_block = (
        pmod(xxhash64("node"), count_col) for count_col in ("rows", "columns")
    )
    member_replicas = replicate_rows(members, col("rows"), "row").withColumn(
        "column", member_block
    )
    probe_replicas = replicate_rows(
        members.filter("probes"), col("columns"), "column"
    ).withColumn("row", probe_block)
    replicas = member_replicas.unionByName(
        probe_replicas.filter(col("column") != member_block)
    )
    replicas = replicas.select(
        *_TILE_KEYS,
        "node",
        "label",
        (col("probes") & (col("row") == probe_block)).alias("probes")
    )
    # Spark's size estimates ignore the replication factor, so force a sort-merge join to avoid broadcasting the replicas.
    tile_texts = null_safe_join(
        replicas.hint("merge"), texts.select("node", "text"), ["node"]
    )
    return (
        repartition_for_fanout(tile_texts, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(compare_tile, "node long, other long")
    )
