"""Exact distance joins.

Points have the columns `x`, `y`, `z` and `owner`; points with the same non-null owner never match.
They are bucketed into cubic grid cells, and each probe is compared with the targets in the few cells
within its range. Cells with too many targets are handled by the `crowds` module, which keeps the
number of comparisons made here per probe bounded.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count_if, isnotnull, lit, struct

from layerlake.functions import cells
from layerlake.functions.cells import AXES, encode_cell_id, grid_cell
from layerlake.operators.crowds import (
    TARGET_COLUMN_ALIASES,
    WHOLE,
    DenseRegions,
    cell_size,
    owners_differ,
)
from layerlake.operators.joins import null_safe_join, salted_join
from layerlake.workspace import materialize, materialize_and_count


@dataclass(frozen=True)
class RadiusSearch:
    """Finds points in the same `by` group within a Euclidean distance of `radius` metres.

    A cell with more than `crowd` targets is dense. A cell pair in a dense region is compared point
    by point if that takes at most `small_pair` comparisons. Other cells are salted into buckets of
    about `slice_pairs` comparisons. These three settings affect performance only, not the result.
    """

    by: Sequence[str]
    radius: float
    crowd: int = 1024
    small_pair: int = 8192
    slice_pairs: int = 1 << 20

    def __post_init__(self) -> None:
        if cell_size(self.radius, level=1) <= cells.MIN_ENCODABLE_CELL_SIZE:
            raise ValueError(
                f"A radius of {self.radius} m is too small to number the cells of the globe."
            )

    def block(self) -> Column:
        """Return a point's block ID. A block is a cell small enough that all its points are in range of each other."""
        return encode_cell_id(grid_cell(cell_size(self.radius, level=1)))

    def targets_in_range(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Return each probe's columns with the `label`, `weight` and `distance` of the targets in range.

        `probes` are the distinct positions of `targets`. Targets have a `weight` and a `label`,
        and an owner with several positions needs its own unique label. Every target in range is
        covered exactly once, but targets with the same label may be aggregated into one row with
        their total weight and a null distance. A probe's nearest target always has its own row.
        """
        candidates, dense_regions = self._set_crowds_apart(
            probes, targets.select(*self.by, *TARGET_COLUMN_ALIASES, "label", "weight")
        )
        matches = self._matches(candidates, probes.columns)
        if dense_regions is None:
            return matches
        cannot_contain_nearest = col("gap") > col("reach")
        pairs = dense_regions.pair_cells(take_whole=cannot_contain_nearest)
        matches = matches.union(
            self._matches(dense_regions.point_pairs(pairs), probes.columns)
        )
        return matches.unionByName(
            dense_regions.weights_taken_whole(pairs), allowMissingColumns=True
        )

    def linked_owners(self, points: DataFrame) -> DataFrame:
        """Return edges (`node`, `other`) between owners of points in range of each other. May contain duplicates."""
        edge_cols = [*self.by, "probe_owner", "target_owner"]

        def build_edges(candidates: DataFrame) -> DataFrame:
            return self._matches(candidates, points.columns).select(
                *self.by, "owner", "target_owner"
            )

        def prune_linked_pairs(pairs: DataFrame) -> DataFrame:
            linked = pairs.filter(col("verdict") == WHOLE)
            return linked.unionByName(
                pairs.join(linked.select(*edge_cols).distinct(), edge_cols, "left_anti")
            )

        targets = points.withColumns({"label": lit(0), "weight": lit(1)})
        candidates, dense_regions = self._set_crowds_apart(points, targets)
        edges = build_edges(candidates)
        if dense_regions is not None:
            both_single_owner = isnotnull("probe_owner") & isnotnull("target_owner")
            pairs = dense_regions.pair_cells(
                take_whole=both_single_owner, prune=prune_linked_pairs
            )
            edges = edges.union(build_edges(dense_regions.point_pairs(pairs))).union(
                pairs.with_verdict(WHOLE).select(*edge_cols)
            )
        return edges.toDF(*self.by, "node", "other")

    def _set_crowds_apart(
        self, probes: DataFrame, targets: DataFrame
    ) -> tuple[DataFrame, DenseRegions | None]:
        """Return candidate probe-target pairs from non-dense cells in range, and the dense regions if any."""
        size = 4 * self.radius
        keys = ["cell", *self.by]
        point = struct(*AXES)
        target_cells = targets.withColumn("cell", encode_cell_id(grid_cell(size)))
        probe_cells = cells.explode_cells_in_range(
            probes, point, point, self.radius, size
        )
        probe_cells = probe_cells.withColumn("cell", encode_cell_id(col("cell")))
        sides = [
            df.select(*keys, lit(df is target_cells).alias("is_target"))
            for df in (target_cells, probe_cells)
        ]
        num_targets = count_if("is_target")
        num_probes = count_if(~col("is_target"))
        is_dense = num_targets > self.crowd
        num_salts = ceil(num_targets / self.slice_pairs * num_probes)
        cell_stats = (
            DataFrame.union(*sides)
            .groupBy(*keys)
            .agg(is_dense.alias("is_crowded"), num_salts.alias("slices"))
        )
        hot_cells, num_hot_cells = materialize_and_count(
            cell_stats.filter("is_crowded OR slices > 1"), "busy-cells"
        )
        if not num_hot_cells:
            return (
                probe_cells.join(
                    target_cells.withColumnsRenamed(TARGET_COLUMN_ALIASES), keys
                ),
                None,
            )
        dense_cells = hot_cells.filter("is_crowded")
        dense_regions = None
        if not dense_cells.isEmpty():
            dense_probes = materialize(
                null_safe_join(probe_cells, dense_cells, keys, "left_semi")
                .drop("cell")
                .distinct(),
                "crowd-probes",
            )
            dense_targets = materialize(
                null_safe_join(target_cells, dense_cells, keys, "left_semi").drop(
                    "cell"
                ),
                "crowd-targets",
            )
            dense_regions = DenseRegions(
                dense_probes, dense_targets, self.by, self.radius, self.small_pair
            )
            probe_cells, target_cells = (
                null_safe_join(df, dense_cells, keys, "left_anti")
                for df in (probe_cells, target_cells)
            )
        return (
            salted_join(
                probe_cells,
                target_cells.withColumnsRenamed(TARGET_COLUMN_ALIASES),
                keys,
                hot_cells,
            ),
            dense_regions,
        )

    def _matches(self, candidates: DataFrame, probe_cols: Sequence[str]) -> DataFrame:
        distance = cells.vector_length(
            [col(axis) - col(TARGET_COLUMN_ALIASES[axis]) for axis in AXES]
        )
        return candidates.filter(
            (distance <= self.radius) & owners_differ("owner", "target_owner")
        ).select(
            *probe_cols, "label", "weight", "target_owner", distance.alias("distance")
        )
