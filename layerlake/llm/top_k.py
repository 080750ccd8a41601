"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

See Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004).
A score is the sum of `lists` partial scores, one per slice of the dimensions.

1. Each candidate block selects the local top k of each partial score list. The k-th best total
   among the selected candidates is a safe cutoff: k candidates are known to reach it.
2. The cutoff is sent to all blocks. A candidate can reach it only with a partial score of at
   least cutoff / lists, so candidates below that uniform threshold in every list are pruned.
3. All partial scores of the remaining candidates are summed, and the exact totals are ranked.

Query blocks are paired with candidate blocks in tasks of bounded size; nothing is collected to the driver.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from layerlake.session import shuffle_partitions
from layerlake.workspace import materialize, materialize_and_count

_INT64_INFO = np.iinfo(np.int64)
_MAX_SCORES_PER_BATCH = 1 << 21
_MIN_BLOCK_ROWS = 1024
_TILE_KEYS = ("query_block", "candidate_block")

# Maps a query's partial scores (lists x candidates) and its row to the indices of the candidates to score in full.
CandidateSelector = Callable[[np.ndarray, dict], np.ndarray]


def quantize_vector(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    skip_own_id: bool = False,
    lists: int = 2,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return the top `k` candidates for each query as `query_id`, `rank`, `vec_id` and `score`.

    Ids and vector components are integers; see `quantize_vector`. Ties go to the smaller id, and a
    query with fewer than `k` candidates gets them all. Rows with a null id, vector or component
    are dropped. Rows are deduplicated by id, keeping the greatest vector. Short vectors are
    zero-padded, and scores that overflow a long are clamped to its range.
    The result is empty if either input is empty. Other columns are ignored.
    """
    if min(k, lists, block_rows) < 1:
        raise ValueError("k, lists and block_rows must be at least 1.")
    queries, n_queries = _materialize_vectors(queries, id_col, vector_col)
    candidates, n_candidates = _materialize_vectors(candidates, id_col, vector_col)
    n_partitions = shuffle_partitions(queries.sparkSession)
    n_query_blocks = max(ceil(n_queries / block_rows), 1)
    n_candidate_blocks = max(
        ceil(n_candidates / block_rows),
        min(n_partitions, n_candidates // _MIN_BLOCK_ROWS),
        1,
    )

    def search(query_df: DataFrame, selector: CandidateSelector) -> DataFrame:
        left = _replicate_across_blocks(
            query_df,
            "query_block",
            n_query_blocks,
            "candidate_block",
            n_candidate_blocks,
        )
        right = _replicate_across_blocks(
            candidates,
            "candidate_block",
            n_candidate_blocks,
            "query_block",
            n_query_blocks,
        )
        left, right = (
            side.repartition(n_partitions, *_TILE_KEYS).groupBy(*_TILE_KEYS)
            for side in (left, right)
        )
        scored = left.cogroup(right).applyInArrow(
            lambda query_block, candidate_block: _search_tile(
                query_block, candidate_block, selector, k, lists, skip_own_id
            ),
            "query_id long, vec_id long, score long",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )

    def select_local_top_k(partial_scores: np.ndarray, query: dict) -> np.ndarray:
        local_k = min(k + skip_own_id, partial_scores.shape[1])
        return np.unique(
            np.argpartition(partial_scores, -local_k, axis=1)[:, -local_k:]
        )

    def select_above_threshold(partial_scores: np.ndarray, query: dict) -> np.ndarray:
        if query["cutoff"] in (None, _INT64_INFO.min):
            return np.arange(partial_scores.shape[1])
        return np.flatnonzero(
            (partial_scores >= -(-query["cutoff"] // lists)).any(axis=0)
        )

    kth_candidates = search(queries, select_local_top_k).filter(col("rank") == k)
    cutoffs = kth_candidates.selectExpr(
        "query_id AS id", "score AS cutoff", "vec_id AS cutoff_id"
    )
    return search(
        materialize(queries.join(cutoffs, "id", "left"), "cutoffs"),
        select_above_threshold,
    )


def _materialize_vectors(
    df: DataFrame, id_col: str, vector_col: str
) -> tuple[DataFrame, int]:
    vectors = df.select(
        df[id_col].cast("long").alias("id"),
        df[vector_col].cast("array<long>").alias("vector"),
    )
    valid_vectors = vectors.filter(col("id").isNotNull() & forall("vector", isnotnull))
    return materialize_and_count(
        valid_vectors.groupBy("id").agg(F.max("vector").alias("vector")), "vectors"
    )


def _replicate_across_blocks(
    df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other_blocks: int
) -> DataFrame:
    """Hash each row to one block on its own side and replicate it to every block on the other side."""
    other_block = explode(sequence(lit(0), lit(n_other_blocks - 1)))
    return df.select(
        "*",
        pmod(xxhash64("id"), lit(n_blocks)).cast("int").alias(block_col),
        other_block.alias(other_col),
    )


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    selector: CandidateSelector,
    k: int,
    lists: int,
    skip_own_id: bool,
) -> pa.Table:
    """Compute exact scores for each query's selected candidates and return the top `k` that pass its cutoff."""
    ids = candidates["id"].to_numpy()
    results = [np.empty((3, 0), np.int64)]
    for query, partial_scores in zip(
        queries.drop_columns("vector").to_pylist(),
        _partial_scores(queries, candidates, lists),
    ):
        selected = selector(partial_scores, query)
        if skip_own_id:
            selected = selected[ids[selected] != query["id"]]
        vec_ids = ids[selected]
        scores = (
            partial_scores[:, selected]
            .sum(axis=0)
            .clip(_INT64_INFO.min, _INT64_INFO.max)
            .astype(np.int64)
        )
        if query.get("cutoff") is not None:
            meets_cutoff = (scores > query["cutoff"]) | (
                (scores == query["cutoff"]) & (vec_ids <= query["cutoff_id"])
            )
            vec_ids = vec_ids[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort((vec_ids, ~scores))[:k]
        results.append(
            np.stack(
                [
                    np.full(len(top_k), query["id"], np.int64),
                    vec_ids[top_k],
                    scores[top_k],
                ]
            )
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _partial_scores(
    queries: pa.Table, candidates: pa.Table, lists: int
) -> Iterator[np.ndarray]:
    """Yield each query's exact partial scores, with one row per dimension slice and one column per candidate."""
    if not len(queries) or not len(candidates):
        return
    left, right = _to_padded_matrix(queries["vector"]), _to_padded_matrix(
        candidates["vector"]
    )
    n_dims = min(left.shape[1], right.shape[1])
    score_bound = n_dims * np.prod(
        [np.abs(side.astype(float)).max(initial=0) for side in (left, right)]
    )
    exact_dtype = float if score_bound < 2**52 else object
    left, right = (
        np.array_split(side[:, :n_dims].astype(exact_dtype), lists, axis=1)
        for side in (left, right)
    )
    batch_size = max(_MAX_SCORES_PER_BATCH // (lists * len(candidates)), 1)
    for start in range(0, len(queries), batch_size):
        yield from np.stack(
            [a[start : start + batch_size] @ b.T for a, b in zip(left, right)], axis=1
        )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
