"""Weighted source mixing that fills each source's budget by solving a subset-sum problem.

Each source is repeated for as many full epochs as fit in its target. To fill the remainder, its
documents are counted by exact length, a bounded knapsack decides how many of each length to sample,
and a seeded ordering selects them. The knapsack input has one row per length, not per document, and
texts are not shuffled until the mix is applied.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    floor,
    least,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from layerlake.llm.documents import DOC_KEY, document_key, select_documents, word_count
from layerlake.llm.knapsack import fit_budget
from layerlake.operators.joins import null_safe_join
from layerlake.workspace import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating a budget of `budget_share` times the corpus size across sources by weight.

    Each target is capped at `max_repeats` times its source's size, and the excess is redistributed
    among the other sources. `size` measures a text and defaults to its word count.
    """

    weighting: Weighting
    budget_share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    size: Callable[[Column], Column] = word_count


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up weights by source name. A None key matches the null source."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight_exprs = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn(
            "weight", coalesce(*weight_exprs, lit(float(default)))
        )

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `cycle` round-robin to the sources in code point order, nulls last.

    Sources are ranked within range partitions, so this scales to any number of sources.
    """

    def add_weights(sources_df: DataFrame) -> DataFrame:
        sort_order = asc_nulls_last("source")
        partitioned_df = materialize(
            sources_df.repartitionByRange(sort_order).withColumn(
                "range", spark_partition_id()
            ),
            "sources",
        )
        partition_sizes = dict(partitioned_df.groupBy("range").count().collect())
        partition_offsets = list(
            accumulate(
                (
                    partition_sizes.get(index, 0)
                    for index in range(max(partition_sizes, default=0))
                ),
                initial=0,
            )
        )
        offset = lit([count % len(cycle) for count in partition_offsets])[col("range")]
        rank = (
            offset
            + row_number().over(Window.partitionBy("range").orderBy(sort_order))
            - 1
        )
        return partitioned_df.withColumn(
            "weight", lit(list(map(float, cycle)))[rank % len(cycle)]
        ).drop("range")

    return add_weights


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source"
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken`, `copies`, `source` and `doc_key` for
    each row, where `taken` is `copies` times `size`. Other columns are ignored, and empty input
    returns an empty result.

    Null is treated as a separate source. Rows of size 0, such as null text, are never sampled.
    Duplicate rows are counted separately, and texts are never truncated. Sampling within a source
    and length is determined by the seed and the id, so results are reproducible.
    """
    sizes_df = docs.select(
        document_key(docs, id_col, text_col, source_col),
        docs[source_col],
        config.size(docs[text_col]),
    )
    doc_sizes_df = materialize(sizes_df.toDF(DOC_KEY, "source", "size"), "sizes")
    histogram_df = materialize(
        doc_sizes_df.groupBy("source", "size").agg(F.count("*").alias("documents")),
        "size-histogram",
    )
    targets_df = _compute_source_targets(histogram_df, config)
    quotas_df = materialize(
        _compute_sampling_quotas(
            null_safe_join(histogram_df, targets_df, ["source"]), config.seed
        ),
        "quotas",
    )
    copies = when(
        col("size") > 0, col("epochs") + col("is_drawn").cast("long")
    ).otherwise(0)
    return _mark_sampled_rows(doc_sizes_df, quotas_df, config.seed).select(
        col(DOC_KEY)["id"].alias("doc_id"),
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        DOC_KEY,
    )


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source"
) -> DataFrame:
    """Return the rows of `docs` with all their columns, each repeated as often as `plan_mix` specifies."""
    plan_df = plan_mix(
        docs, config, id_col=id_col, text_col=text_col, source_col=source_col
    )
    copy_counts_df = plan_df.groupBy(DOC_KEY).agg(F.sum("copies").alias("copies"))
    return select_documents(
        docs, document_key(docs, id_col, text_col, source_col), copy_counts_df
    )


def _compute_source_targets(histogram_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `source_size`, its `target` and the number of full `epochs` in that target.

    Uses water-filling: the allocation per unit of weight is raised until no further source reaches its cap.
    """
    source_sizes_df = histogram_df.groupBy("source").agg(
        F.sum(col("size") * col("documents")).alias("source_size")
    )
    sources_df = materialize(config.weighting(source_sizes_df), "weights")
    size = col("source_size")
    weight = col("weight")
    cap = size * config.max_repeats
    size_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = weight * size_per_weight >= cap
        sum_exprs = [
            F.sum(size),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ]
        n_capped, total_size, capped_size, uncapped_weight = sources_df.agg(
            count_if(is_capped), *map(zeroifnull, sum_exprs)
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        size_per_weight = (
            config.budget_share * total_size - capped_size
        ) / uncapped_weight
        prev_n_capped = n_capped
    target = least(weight * size_per_weight, cap.cast("double"))
    epochs = coalesce(floor(try_divide(target, size)), lit(0))
    return sources_df.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _compute_sampling_quotas(histogram_df: DataFrame, seed: int) -> DataFrame:
    """Add a `quota` per source and length: the number of documents to sample beyond the full epochs."""

    def fit_source_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by([("lot", "ascending"), ("size", "ascending")])
        source_stats = histogram.slice(0, 1).to_pylist()[0]
        budget = max(
            round(source_stats["target"])
            - source_stats["epochs"] * source_stats["source_size"],
            0,
        )
        quotas = fit_budget(
            histogram["size"].to_numpy(), histogram["documents"].to_numpy(), budget
        )
        return histogram.drop_columns("lot").append_column("quota", pa.array(quotas))

    zero_size_df = histogram_df.filter("size = 0").withColumn(
        "quota", lit(0).cast("long")
    )
    positive_size_df = histogram_df.filter("size > 0").withColumn(
        "lot", xxhash64(lit(seed), "source", "size")
    )
    return (
        positive_size_df.groupBy("source")
        .applyInArrow(fit_source_quotas, zero_size_df.schema.toNullable())
        .union(zero_size_df)
    )


def _mark_sampled_rows(
    doc_sizes_df: DataFrame, quotas_df: DataFrame, seed: int
) -> DataFrame:
    """Mark `quota` rows of each source and length as sampled (`is_drawn`).

    A group of n rows is salted into on the order of sqrt(n) slices, which fill the quota in order.
    This limits skew: neither the rows of a slice nor the slices of a group overload a task.
    """
    sampling_hash = xxhash64(lit(seed), DOC_KEY)
    n_slices = floor(sqrt(col("documents") / 16)) + 1
    salted_df = null_safe_join(doc_sizes_df, quotas_df, ["source", "size"]).withColumn(
        "slice", pmod(sampling_hash, n_slices)
    )
    salted_df = materialize(salted_df, "length-slices")
    slice_keys = ["source", "size", "slice"]
    running_count = F.sum("count").over(
        Window.partitionBy("source", "size").orderBy("slice")
    )
    offsets_df = (
        salted_df.groupBy(*slice_keys)
        .count()
        .select(*slice_keys, (running_count - col("count")).alias("before"))
    )
    ranked_df = salted_df.withColumn(
        "nth",
        row_number().over(
            Window.partitionBy(*slice_keys).orderBy(sampling_hash, DOC_KEY)
        ),
    )
    with_offsets_df = null_safe_join(
        ranked_df, offsets_df.filter("before > 0"), slice_keys, "left"
    )
    return with_offsets_df.withColumn(
        "is_drawn", zeroifnull("before") + col("nth") <= col("quota")
    )
