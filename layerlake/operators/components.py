"""Connected components of a graph given as a table of edges."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    least,
    when,
)

from layerlake.operators.joins import null_safe_join
from layerlake.workspace import materialize, materialize_and_count


def connected_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Map each `node` of the undirected edges (`node`, `other`) to `component`, its component's minimum node.

    The minimum nodes themselves are omitted. Each `by` group is treated as a separate graph.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), until no edge changes. The number of edges never grows and long
    chains shrink geometrically. Each step is an aggregation and a join, so the edges of a high-degree
    node are never collected in one task. Each iteration is materialized in the shared workspace, and
    converged components are excluded from later iterations.
    """
    oriented_edges = edges.filter(col("node") != col("other")).select(
        *by,
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    )
    active_edges = materialize(oriented_edges.distinct(), "edges")
    converged = []
    while True:
        edges, changed_count = materialize_and_count(
            _small_star(_large_star(active_edges, by), by), "edges", "moved"
        )
        if not changed_count:
            return reduce(DataFrame.union, converged, edges).select(
                *by, "node", col("other").alias("component")
            )
        # A star has converged once its centre is not an endpoint of any changed edge.
        endpoints = edges.filter("moved").select(
            *by, explode(array("node", "other")).alias("other")
        )
        active_nodes = materialize(endpoints.distinct(), "disturbed-nodes")
        converged.append(
            null_safe_join(edges, active_nodes, ["other", *by], "left_anti")
        )
        active_edges = null_safe_join(edges, active_nodes, ["other", *by], "left_semi")


def star_edges(df: DataFrame, keys: Sequence[str], node_col: str) -> DataFrame:
    """Connect nodes that share `keys` by linking each to the group's minimum node, avoiding all-pairs edges."""
    multi_node_groups = (
        df.groupBy(*keys)
        .agg(F.min(node_col).alias("other"), F.max(node_col).alias("greatest"))
        .filter(col("other") != col("greatest"))
    )
    return null_safe_join(df, multi_node_groups, keys).select(
        *keys, col(node_col).alias("node"), "other"
    )


def label_components(
    df: DataFrame, node_col: str, edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the `component` of each row's `node_col`. An isolated node is its own component."""
    labels = connected_components(edges, by).withColumnRenamed("node", node_col)
    return null_safe_join(df, labels, [*by, node_col], "left").withColumn(
        "component", coalesce("component", node_col)
    )


def _min_neighbours(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    return edges.groupBy("node", *by).agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    min_neighbours = _min_neighbours(edges, by).withColumnRenamed("node", "other")
    return null_safe_join(edges, min_neighbours, ["other", *by], "left").select(
        *by,
        "node",
        coalesce("least", "other").alias("other"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and relink its other smaller neighbours to that minimum."""
    is_min_edge = col("other") == col("least")
    return (
        null_safe_join(edges, _min_neighbours(edges, by), ["node", *by])
        .select(
            *by,
            when(is_min_edge, col("node")).otherwise(col("other")).alias("node"),
            col("least").alias("other"),
            (col("moved") | ~is_min_edge).alias("moved"),
        )
        .groupBy(*by, "node", "other")
        .agg(bool_or("moved").alias("moved"))
    )
