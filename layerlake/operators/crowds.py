"""Dense-region handling for distance joins; see `proximity` for the full join.

Dense regions are searched by cell pairs instead of point pairs. A cell pair is pruned if it is out
of range, may be accepted in bulk if it is entirely in range, and is compared point by point if it
is small. Any other pair is subdivided into pairs of smaller cells. A dense region is therefore never
collected in one task, and most of its point pairs are never enumerated.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from layerlake.functions.cells import (
    AXES,
    grid_cell,
    vector_length,
    explode_cells_in_range,
)
from layerlake.functions.rows import single_value_or_null
from layerlake.operators.joins import null_safe_join, repartition_for_fanout
from layerlake.workspace import materialize

WHOLE = "whole"
COMPARE = "compare"
SPLIT = "split"

TARGET_COLUMN_ALIASES = {name: f"target_{name}" for name in (*AXES, "owner")}

# Subdivisions per axis at each level, and the maximum depth. Cells at the deepest level are far
# smaller than the precision of any coordinate.
_WAYS = 4
_MAX_LEVEL = 17


def cell_size(radius: float, level: int) -> float:
    """Return the cell edge length at `level`. At level 1, the cell diagonal is just under `radius`."""
    return 0.999 * radius / math.sqrt(len(AXES)) * _WAYS ** (1 - level)


def owners_differ(left_col: str, right_col: str) -> Column:
    return coalesce(col(left_col) != col(right_col), lit(True))


@dataclass(frozen=True)
class CellPairs:
    """Cell pairs across `levels` grid levels, each with a `verdict`. Unsplit pairs cover every match once."""

    rows: DataFrame
    levels: int

    def with_verdict(self, verdict: str) -> DataFrame:
        return self.rows.filter(col("verdict") == verdict)


@dataclass(frozen=True)
class DenseRegions:
    """The targets in dense cells and the probes near them. Both are scanned once per level."""

    probes: DataFrame
    targets: DataFrame
    by: Sequence[str]
    radius: float
    small_pair: int

    def pair_cells(
        self, take_whole: Column, prune: Callable[[DataFrame], DataFrame] | None = None
    ) -> CellPairs:
        """Subdivide cell pairs until none needs splitting. `prune` may drop redundant pairs at each level.

        `take_whole` selects which fully in-range pairs to accept without point comparisons. It may use
        `probe_owner` and `target_owner` (null unless the cell has a single owner), `gap` (a lower bound
        on the probe-to-target distance) and `reach` (an upper bound on the distance from each probe to
        the nearest probe of another owner; null if unknown).
        """
        pairs_by_level, parents = [], None
        while parents is None or not parents.isEmpty():
            level = len(pairs_by_level)
            pairs = materialize(
                self._decide(self._candidates(level, parents), level, take_whole),
                "cell-pairs",
            )
            pairs_by_level.append(prune(pairs) if prune else pairs)
            parents = pairs_by_level[-1].filter(col("verdict") == SPLIT)
        return CellPairs(
            reduce(DataFrame.unionByName, pairs_by_level), len(pairs_by_level)
        )

    def point_pairs(self, pairs: CellPairs) -> DataFrame:
        """Expand the cell pairs marked `COMPARE` into candidate probe-target pairs."""
        target_keys = ["target_cell", "level", *self.by, "label"]
        targets = self._on_levels(
            self.targets, pairs.levels, "target_cell"
        ).withColumnsRenamed(TARGET_COLUMN_ALIASES)
        return (
            repartition_for_fanout(
                pairs.with_verdict(COMPARE).select("probe_cell", *target_keys)
            )
            .join(targets, target_keys)
            .join(
                self._on_levels(self.probes, pairs.levels, "probe_cell"),
                ["probe_cell", "level", *self.by],
            )
        )

    def weights_taken_whole(self, pairs: CellPairs) -> DataFrame:
        """Join each probe to the `label`, total `weight` and `target_owner` of its cell pairs marked `WHOLE`."""
        cell_keys = ["probe_cell", "level", *self.by]
        totals = (
            pairs.with_verdict(WHOLE)
            .groupBy(*cell_keys, "label")
            .agg(
                F.sum("weight").alias("weight"),
                single_value_or_null("target_owner").alias("target_owner"),
            )
        )
        return (
            null_safe_join(
                self._on_levels(self.probes, pairs.levels, "probe_cell"),
                totals,
                cell_keys,
            )
            .filter(owners_differ("owner", "target_owner"))
            .drop("probe_cell", "level")
        )

    def _cell(self, level: int) -> Column:
        return grid_cell(cell_size(self.radius, level))

    def _on_levels(
        self, points: DataFrame, num_levels: int, cell_col: str
    ) -> DataFrame:
        return points.select(
            "*",
            posexplode(array(*map(self._cell, range(num_levels)))).alias(
                "level", cell_col
            ),
        )

    def _summarize(
        self,
        points: DataFrame,
        level: int,
        side: str,
        keys: Sequence[str],
        *aggs: Column,
    ) -> DataFrame:
        """Return one row per occupied cell, with its parent cell, point count, sole owner and bounding box."""
        cell = self._cell(level).alias(f"{side}_cell")
        parent = self._cell(level - 1).alias(f"{side}_parent")
        return points.groupBy(cell, parent, *self.by, *keys).agg(
            count("*").alias(f"{side}_points"),
            single_value_or_null("owner").alias(f"{side}_owner"),
            struct(*[F.min(axis).alias(axis) for axis in AXES]).alias(f"{side}_low"),
            struct(*[F.max(axis).alias(axis) for axis in AXES]).alias(f"{side}_high"),
            *aggs,
        )

    def _candidates(self, level: int, parents: DataFrame | None) -> DataFrame:
        """Pair each top-level cell with the cells in its range, or pair the child cells of `parents` if given."""
        probe_cells = self._summarize(self.probes, level, "probe", [])
        target_cells = self._summarize(
            self.targets, level, "target", ["label"], F.sum("weight").alias("weight")
        )
        if parents is None:
            size = cell_size(self.radius, level)
            return (
                explode_cells_in_range(
                    probe_cells, col("probe_low"), col("probe_high"), self.radius, size
                )
                .withColumns(
                    {"target_cell": col("cell"), "reach": lit(None).cast("double")}
                )
                .join(target_cells, ["target_cell", *self.by])
            )
        probe_children = (
            parents.select(*self.by, "label", "reach", "probe_cell", "target_cell")
            .withColumnsRenamed(
                {"probe_cell": "probe_parent", "target_cell": "target_parent"}
            )
            .join(probe_cells, ["probe_parent", *self.by])
        )
        return repartition_for_fanout(probe_children).join(
            target_cells, ["target_parent", *self.by, "label"]
        )

    def _decide(self, pairs: DataFrame, level: int, take_whole: Column) -> DataFrame:
        """Drop cell pairs that cannot match and assign a `verdict` to the rest."""
        low, high, target_low, target_high = map(
            col, ("probe_low", "probe_high", "target_low", "target_high")
        )
        min_dist = vector_length(
            [
                greatest(target_low[a] - high[a], low[a] - target_high[a], lit(0.0))
                for a in AXES
            ]
        )
        max_dist = vector_length(
            [greatest(target_high[a] - low[a], high[a] - target_low[a]) for a in AXES]
        )
        diagonal = vector_length([high[a] - low[a] for a in AXES])
        is_small = (
            col("probe_points").cast("double") * col("target_points") <= self.small_pair
        )
        verdict = (
            when((max_dist <= self.radius) & take_whole, WHOLE)
            .when(is_small | lit(level == _MAX_LEVEL), COMPARE)
            .otherwise(SPLIT)
        )
        output_cols = [
            "probe_cell",
            "target_cell",
            "probe_owner",
            "target_owner",
            "label",
            "weight",
            "reach",
        ]
        return (
            pairs.withColumns(
                {
                    "gap": min_dist,
                    "reach": least("reach", when(isnull("probe_owner"), diagonal)),
                }
            )
            .filter(
                (col("gap") <= self.radius)
                & owners_differ("probe_owner", "target_owner")
            )
            .select(
                *self.by,
                *output_cols,
                lit(level).alias("level"),
                verdict.alias("verdict"),
            )
        )
