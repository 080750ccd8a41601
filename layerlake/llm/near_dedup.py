"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets collapse to one node, and nodes whose sketches match in a band
share a bucket. Every similar pair in a bucket is connected without enumerating all of its pairs:

1. Each node is compared with the first node (the pivot) of each of its buckets. This connects a
   cluster of near duplicates of any size in linear time.
2. If a bucket still spans several connected components, the nodes outside the largest one are
   compared with all the others.
3. If there are thousands of such nodes, as when many texts share a long passage, they are first
   regrouped by prefix filtering: two similar texts must share one of their rarest shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    least,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from layerlake.llm import tiles
from layerlake.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    select_kept_documents,
    join_texts,
)
from layerlake.llm.shingles import band_keys, fast_sketch, hashed_shingles
from layerlake.operators.components import connected_components
from layerlake.operators.joins import null_safe_join, repartition_for_fanout
from layerlake.workspace import materialize

_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "buckets": pa.list_(pa.int64())}
)

# Unresolved buckets of at least this size pool their members by component, so that the many
# overlapping buckets of one large cluster do not repeat the same comparisons.
_MIN_POOLED_SIZE = 8

# A comparison group's texts are shuffled once per block of probe nodes. Regrouping shuffles every
# shingle three times, which costs about as much as shuffling each text this many times.
_REGROUPING_COST = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `threshold`.

    A pair of similarity s shares no bucket with probability (1 - s ** `band_rows`) ** `bands`:
    by default 8 in a million at 0.8, and one in a billion at 0.85. A task compares two blocks of
    texts of about `block_bytes` each.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 64
    band_rows: int = 8
    block_bytes: int = 2 << 20

    def __post_init__(self):
        if not (
            self.shingle_words >= 1
            and 0 < self.threshold <= 1
            and 0 < self.bands * self.band_rows <= 1 << 14
        ):
            raise ValueError(
                "Expected shingle_words >= 1, 0 < threshold <= 1 and a sketch of 1 to 16,384 bins."
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents and mark the one to keep in each cluster.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id`, `kept` and `doc_key`.
    `component_id` is the smallest id in the connected component (nulls last), and only that
    document is kept.

    Text that is null or has no words never matches. Rows with the same id and text count as one
    document; different texts with the same id are separate documents. Texts are never truncated,
    and empty input returns an empty result.
    """
    texts_df = select_keyed_texts(docs, id_col, text_col)
    sketches_df = materialize(_compute_sketches(texts_df, config), "sketches")
    doc_nodes_df = materialize(_assign_node_ids(sketches_df), "nodes")
    nodes_df = sketches_df.join(
        doc_nodes_df.where("serial != node").select("serial"), "serial", "left_anti"
    )
    members_df = materialize(
        _find_shared_buckets(nodes_df.select(col("serial").alias("node"), "buckets")),
        "buckets",
    )
    candidate_keys_df = (
        doc_nodes_df.where("serial = node")
        .join(members_df.select("node").distinct(), "node")
        .select(DOC_KEY, "node")
    )
    candidates_df = _candidate_texts(
        texts_df, materialize(candidate_keys_df, "candidates")
    )

    def find_components(groups_df: DataFrame) -> DataFrame:
        edges_df = tiles.verified_links(
            groups_df, candidates_df, config.shingle_words, config.exact_threshold
        )
        return connected_components(edges_df)

    pivot_components_df = find_components(
        tiles.add_block_counts(
            _build_pivot_groups(members_df), candidates_df, config.block_bytes
        )
    )
    non_pivots_df = _relabel_by_component(
        members_df.where("size > 2 AND node != pivot").select("bucket", "node"),
        "node",
        pivot_components_df,
    )
    merged_components_df = find_components(
        _build_remaining_groups(non_pivots_df, candidates_df, config)
    )
    labelled_df = _relabel_by_component(
        _relabel_by_component(doc_nodes_df, "node", pivot_components_df),
        "label",
        merged_components_df,
    )
    return _build_dedup_results(
        materialize(
            labelled_df.select(DOC_KEY, "n_shingles", "label").distinct(), "components"
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, once each and with all their columns."""
    return select_kept_documents(
        docs,
        find_near_duplicates(docs, config, id_col=id_col, text_col=text_col),
        id_col,
        text_col,
    )


def _compute_sketches(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the size, 128-bit digest and LSH buckets of each row's shingle set.

    Each row also gets a `serial` id, which is stable only once the result is materialized. An empty
    set has no buckets, and its digest comes from the document key so that it matches no other document.
    """

    def build_sketch(shingles: np.ndarray) -> dict:
        if not len(shingles):
            return {"n_shingles": 0}
        buckets = band_keys(
            fast_sketch(shingles, config.bands * config.band_rows), config.bands
        )
        return {
            "n_shingles": len(shingles),
            "digest": xxh3_128_digest(shingles),
            "buckets": buckets,
        }

    @arrow_udf(from_arrow_type(_SKETCH_TYPE))
    def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                list(map(build_sketch, hashed_shingles(batch, config.shingle_words))),
                _SKETCH_TYPE,
            )

    sketches_df = texts_df.select(DOC_KEY, sketch_texts("text").alias("set")).select(
        DOC_KEY, "set.*"
    )
    digest = coalesce("digest", unhex(md5(to_json(DOC_KEY))))
    return sketches_df.withColumns(
        {"digest": digest, "serial": monotonically_increasing_id()}
    )


def _assign_node_ids(sketches_df: DataFrame) -> DataFrame:
    """Assign each row a `node` id: the minimum `serial` among the rows with the same shingle set."""
    digests_df = sketches_df.groupBy("digest").agg(
        F.min("serial").alias("node"), count("*").alias("times")
    )
    joined_df = null_safe_join(
        sketches_df.drop("buckets"), digests_df.where("times > 1"), ["digest"], "left"
    )
    return joined_df.select(
        DOC_KEY, "n_shingles", "serial", coalesce("node", "serial").alias("node")
    )


def _find_shared_buckets(nodes_df: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's `size` and `pivot` (its minimum node id)."""
    members_df = nodes_df.select("node", explode("buckets").alias("bucket"))
    buckets_df = members_df.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    return null_safe_join(members_df, buckets_df.where("size > 1"), ["bucket"])


def _candidate_texts(texts_df: DataFrame, candidate_keys_df: DataFrame) -> DataFrame:
    candidates_df = join_texts(candidate_keys_df, texts_df).dropDuplicates([DOC_KEY])
    return materialize(
        candidates_df.select(
            "node", "text", tiles.estimate_row_bytes(col("text")).alias("weight")
        ),
        "texts",
    )


def _build_pivot_groups(members_df: DataFrame) -> DataFrame:
    """Build one comparison group (`team`) per pivot, in which the pivot probes the other members of its buckets."""
    pairs_df = members_df.select(col("pivot").alias("team"), "node").distinct()
    return pairs_df.selectExpr("team", "node", "node AS label", "node = team AS probes")


def _build_remaining_groups(
    non_pivots_df: DataFrame, candidates_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build comparison groups, with block counts, for the buckets left unresolved by the pivot pass.

    Oversized groups are regrouped by their rarest shingles if that lowers the estimated shuffle cost.
    """
    groups_df = _build_unresolved_groups(
        non_pivots_df.withColumn("may_lead", lit(True))
    )
    groups_df = materialize(
        tiles.add_block_counts(groups_df, candidates_df, config.block_bytes),
        "unsettled-teams",
    )
    oversized_df = groups_df.where("rows > 1")
    n_shuffled_texts, n_nodes = oversized_df.agg(
        zeroifnull(F.sum("rows")), count_distinct("node")
    ).first()
    if n_shuffled_texts <= _REGROUPING_COST * n_nodes:
        return groups_df
    nodes_to_regroup_df = (
        oversized_df.select("node", "label").distinct().join(candidates_df, "node")
    )
    regrouped_df = _build_unresolved_groups(
        _index_by_rare_shingles(nodes_to_regroup_df, config)
    )
    return groups_df.where("rows = 1").unionByName(
        tiles.add_block_counts(regrouped_df, candidates_df, config.block_bytes)
    )


def _build_unresolved_groups(members_df: DataFrame) -> DataFrame:
    """Build comparison groups for the buckets that span multiple components.

    Every missing edge has an endpoint outside the bucket's largest component and an endpoint with
    `may_lead` set, so the smaller of these two node sets is used as the probe side. Small buckets
    with the same members are merged into one group, as are large ones with the same largest component.
    """
    members_df = materialize(members_df, "bucket-members")
    component_stats_df = members_df.groupBy("bucket", "label").agg(
        count("*").alias("size"),
        count_if("may_lead").alias("leaders"),
        bit_xor(xxhash64("node")).alias("nodes"),
    )
    n_outside_largest = F.sum("size") - F.max("size")
    n_may_lead = F.sum("leaders")
    buckets_df = component_stats_df.groupBy("bucket").agg(
        (least(n_outside_largest, n_may_lead) > 0).alias("is_unsettled"),
        (n_may_lead < n_outside_largest).alias("leaders_probe"),
        max_by("label", struct("size", "label")).alias("largest"),
        when(F.sum("size") < _MIN_POOLED_SIZE, bit_xor("nodes")).alias("roster"),
    )
    group_id = xxhash64("largest", "leaders_probe", "roster")
    is_probe = when(col("leaders_probe"), col("may_lead")).otherwise(
        col("label") != col("largest")
    )
    unresolved_df = null_safe_join(
        members_df, buckets_df.where("is_unsettled"), ["bucket"]
    )
    return unresolved_df.groupBy(group_id.alias("team"), "node", "label").agg(
        bool_or(is_probe).alias("probes")
    )


def _index_by_rare_shingles(nodes_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Index nodes by their rarest shingles for prefix filtering (Xiao et al., "Efficient Similarity Joins", 2008).

    With shingles sorted rarest first and threshold t, the suffix starting at the first shingle that
    two similar sets share covers at least a fraction t of each set, and at least 2t / (1 + t) of
    the smaller set. `may_lead` flags the entries that meet this stricter bound.
    """

    @arrow_udf("array<long>")
    def shingle_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            shingle_sets = hashed_shingles(batch, config.shingle_words)
            yield pa.array(
                [shingles.view(np.int64) for shingles in shingle_sets],
                pa.list_(pa.int64()),
            )

    def is_in_prefix(min_suffix_fraction: Fraction) -> Column:
        return (
            col("left") * min_suffix_fraction.denominator
            >= col("size") * min_suffix_fraction.numerator
        )

    shingle_sets_df = materialize(
        repartition_for_fanout(nodes_df, "node").select(
            "node", "label", shingle_texts("text").alias("set")
        ),
        "crowd-shingles",
    )
    shingles_df = shingle_sets_df.select(
        "node", "label", explode("set").alias("bucket")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = null_safe_join(
        shingles_df, shingles_df.groupBy("bucket").count(), ["bucket"]
    ).withColumns(
        {
            "left": row_number().over(frequency_window).cast("long"),
            "size": count("*").over(unbounded_window),
        }
    )
    threshold = config.exact_threshold
    is_in_short_prefix = is_in_prefix(2 * threshold / (1 + threshold)).alias("may_lead")
    return ranked_df.where(is_in_prefix(threshold) & (col("count") > 1)).select(
        "bucket", "node", "label", is_in_short_prefix
    )


def _relabel_by_component(
    df: DataFrame, node_col: str, components_df: DataFrame
) -> DataFrame:
    """Set `label` to the component of the node in `node_col`, falling back to the node id."""
    joined_df = null_safe_join(
        df, components_df.toDF(node_col, "component"), [node_col], "left"
    )
    return joined_df.withColumn("label", coalesce("component", node_col)).drop(
        "component"
    )


def _build_dedup_results(labelled_df: DataFrame) -> DataFrame:
    doc_key = col(DOC_KEY)
    components_df = labelled_df.groupBy("label").agg(
        F.min(doc_key).alias("keeper"), count("*").alias("size")
    )
    canonical_key = coalesce("keeper", doc_key)
    return null_safe_join(
        labelled_df, components_df.where("size > 1"), ["label"], "left"
    ).select(
        doc_key["id"].alias("doc_id"),
        "n_shingles",
        canonical_key["id"].alias("component_id"),
        (canonical_key == doc_key).alias("kept"),
        doc_key,
    )
