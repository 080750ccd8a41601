"""Geospatial expressions using a spherical Earth model."""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    concat_ws,
    cos,
    floor,
    lit,
    radians,
    sin,
    when,
)

EARTH_RADIUS_M = 6_371_000.0


def coordinates_in_range(
    longitude: str = "longitude", latitude: str = "latitude"
) -> Column:
    """Check that both coordinates are in range. NaN fails; a null yields null unless the other coordinate fails."""
    return col(longitude).between(-180, 180) & col(latitude).between(-90, 90)


def has_valid_coordinates(
    longitude: str = "longitude", latitude: str = "latitude"
) -> Column:
    """Check that the coordinates are in range and not (0, 0), which indicates failed geocoding."""
    return coordinates_in_range(longitude, latitude) & (
        (col(longitude) != 0) | (col(latitude) != 0)
    )


def spatial_blocking_keys(degrees: float = 0.001) -> list[Column]:
    """Return four blocking keys. Points within `degrees` (about 100 m by default) on both axes share at least one."""

    def build_key(shifts: tuple[int, int]) -> Column:
        cell = [
            floor((col(axis) / degrees + shift) / 2)
            for axis, shift in zip(("longitude", "latitude"), shifts)
        ]
        return when(
            has_valid_coordinates(), concat_ws(" ", lit(f"spot{shifts}"), *cell)
        )

    return list(map(build_key, product((0, 1), repeat=2)))


def to_cartesian(
    longitude: str = "longitude", latitude: str = "latitude"
) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y` and `z` in metres, avoiding discontinuities at the poles and antimeridian."""
    lon_rad = radians(longitude)
    lat_rad = radians(latitude)
    return {
        "x": EARTH_RADIUS_M * cos(lat_rad) * cos(lon_rad),
        "y": EARTH_RADIUS_M * cos(lat_rad) * sin(lon_rad),
        "z": EARTH_RADIUS_M * sin(lat_rad),
    }


def chord_length(arc_m: float) -> float:
    """Convert a great-circle distance to a straight-line distance, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def arc_length(chord_m: Column) -> Column:
    """Convert a straight-line distance to a great-circle distance, in metres."""
    return 2 * EARTH_RADIUS_M * asin(chord_m / (2 * EARTH_RADIUS_M))
