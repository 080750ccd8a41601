"""Cubic grid indexing for points with `x`, `y` and `z` columns, in metres from the Earth's centre."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, sequence, sqrt, struct

from layerlake.functions.geo import EARTH_RADIUS_M

AXES = ("x", "y", "z")

_CELLS_PER_AXIS = 2**21
MIN_ENCODABLE_CELL_SIZE = 2 * EARTH_RADIUS_M / _CELLS_PER_AXIS


def grid_cell(size: float) -> Column:
    """Return the cell of edge length `size` that contains a point, as a struct of three indexes."""
    return struct(*[floor(col(axis) / size).alias(axis) for axis in AXES])


def encode_cell_id(cell: Column) -> Column:
    """Encode a cell as a single long. Ids are unique for cell sizes above `MIN_ENCODABLE_CELL_SIZE`."""
    return (cell["x"] * _CELLS_PER_AXIS + cell["y"]) * _CELLS_PER_AXIS + cell["z"]


def explode_cells_in_range(
    df: DataFrame, lower: Column, upper: Column, radius: float, size: float
) -> DataFrame:
    """Explode to one row per `cell` that may contain a point within `radius` of the bounding box [`lower`, `upper`]."""
    index_columns = {axis: f"cell_{axis}" for axis in AXES}
    for axis, name in index_columns.items():
        index_range = sequence(
            floor((lower[axis] - radius) / size), floor((upper[axis] + radius) / size)
        )
        df = df.withColumn(name, explode(index_range))
    cell = struct(*[col(name).alias(axis) for axis, name in index_columns.items()])
    return df.withColumn("cell", cell).drop(*index_columns.values())


def vector_length(components: Sequence[Column]) -> Column:
    return sqrt(sum(component * component for component in components))
