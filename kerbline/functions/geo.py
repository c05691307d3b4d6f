"""Geospatial expressions: coordinates, distances and a global spatial grid index."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
# Strict upper bound on the great-circle distance between any two points.
ANY_DISTANCE_M = math.ceil(math.pi * EARTH_RADIUS_M) + 1
# Tolerance well above the rounding error of any coordinate or distance computed here.
ROUNDING_MARGIN_M = 0.001

# A cube's three indices are packed into one BIGINT, so the minimum side length is about 7 m.
_CUBES_PER_AXIS = 2**21


class Position(NamedTuple):
    """A pair of latitude and longitude columns, in degrees."""

    lat: str
    lon: str


VEHICLE = Position("latitude", "longitude")
STOP = Position("stop_lat", "stop_lon")


def is_valid(position: Position) -> Column:
    """Check that coordinates are in range and not (0, 0), which means no GPS fix. Never null."""
    lat, lon = position
    return expr(
        f"{lat} IS NOT NULL AND {lon} IS NOT NULL AND ({lat} <> 0 OR {lon} <> 0)"
        f" AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180"
    )


def distance_m(a: Position, b: Position) -> Column:
    """Return the haversine distance in metres between two valid positions."""
    lat_term = f"pow(sin(radians({b.lat} - {a.lat}) / 2), 2)"
    lon_term = f"pow(sin(radians({b.lon} - {a.lon}) / 2), 2)"
    haversine = (
        f"{lat_term} + cos(radians({a.lat})) * cos(radians({b.lat})) * {lon_term}"
    )
    # For antipodal points, rounding error can push the haversine just above 1.
    return expr(f"{2 * EARTH_RADIUS_M} * nanvl(asin(sqrt({haversine})), pi() / 2)")


def map_cell(position: Position, cells_per_degree: int) -> dict[str, Column]:
    """Return the grid cell indices ``cell_lat`` and ``cell_lon`` for a valid position."""
    return {
        "cell_lat": expr(f"int(floor({position.lat} * {cells_per_degree}))"),
        "cell_lon": expr(f"int(floor({position.lon} * {cells_per_degree}))"),
    }


def cartesian(position: Position) -> tuple[str, str, str]:
    """Build SQL for the position's Earth-centred x, y and z coordinates in metres."""
    lat = f"radians({position.lat})"
    lon = f"radians({position.lon})"
    return (
        f"{EARTH_RADIUS_M} * cos({lat}) * cos({lon})",
        f"{EARTH_RADIUS_M} * cos({lat}) * sin({lon})",
        f"{EARTH_RADIUS_M} * sin({lat})",
    )


def cube_id(position: Position, side_m: float) -> Column:
    """Return the id of the cube containing a valid position in a uniform 3D grid.

    Unlike latitude/longitude cells, cubes need no special handling at the poles or the
    antimeridian.
    """
    indices = (f"floor({coord} / {side_m}D)" for coord in cartesian(position))
    # A non-nullable join key avoids an inferred null check that would evaluate it twice.
    return expr(f"coalesce({_cube_id_sql(*indices)}, 0)")


def neighbour_cube_ids(position: Position, radius_m: float, side_m: float) -> Column:
    """Return the ids of all cubes that may contain a point within ``radius_m`` of the position.

    The difference along any axis is at most the great-circle distance, so no cube is missed.
    """
    search_radius_m = radius_m + ROUNDING_MARGIN_M
    xs, ys, zs = (
        f"sequence(floor(({coord} - {search_radius_m}D) / {side_m}D), floor(({coord} + {search_radius_m}D) / {side_m}D))"
        for coord in cartesian(position)
    )
    ids_along_z = f"transform({zs}, k -> {_cube_id_sql('i', 'j', 'k')})"
    return expr(
        f"flatten(transform({xs}, i -> flatten(transform({ys}, j -> {ids_along_z}))))"
    )


def _cube_id_sql(x: str, y: str, z: str) -> str:
    return f"({x} * {_CUBES_PER_AXIS} + {y}) * {_CUBES_PER_AXIS} + {z}"


def segment_fraction(point: Position, start: Position, end: Position) -> Column:
    """Project the point onto a line segment and return the fraction along it, from 0 to 1."""
    return expr(_flat_projection(point, start, end)[0])


def segment_offset_m(point: Position, start: Position, end: Position) -> Column:
    """Return the shortest distance in metres from the point to a line segment."""
    return expr(_flat_projection(point, start, end)[1])


def _flat_projection(
    point: Position, start: Position, end: Position
) -> tuple[str, str]:
    """Build fraction and offset SQL using an equirectangular projection centred on the point."""
    lon_scale = f"cos(radians({point.lat}))"
    x = f"(({start.lon} - {point.lon}) * {lon_scale})"
    y = f"({start.lat} - {point.lat})"
    dx = f"(({end.lon} - {start.lon}) * {lon_scale})"
    dy = f"({end.lat} - {start.lat})"
    # A zero-length segment yields null, which greatest() ignores.
    raw_fraction = f"try_divide(-({x} * {dx} + {y} * {dy}), {dx} * {dx} + {dy} * {dy})"
    fraction = f"least(greatest({raw_fraction}, 0D), 1D)"
    squared_offset = (
        f"pow({x} + {fraction} * {dx}, 2) + pow({y} + {fraction} * {dy}, 2)"
    )
    return fraction, f"{METRES_PER_DEGREE}D * sqrt({squared_offset})"
