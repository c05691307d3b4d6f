"""Spatial distance joins, implemented as equi-joins on a grid.

Points must have a valid ``latitude`` and ``longitude``, and stops a valid ``stop_lat`` and
``stop_lon``. Each stop is indexed under the few cubes its radius overlaps, and each point joins on
its own cube, so points are never replicated and are only compared with nearby stops.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    struct,
    when,
)

from kerbline.functions import geo
from kerbline.functions.columns import exprs
from kerbline.operators.joins import broadcast_if_small
from kerbline.operators.sequences import first_per_key
from kerbline.sources.scratch import materialize

# Smaller cubes would replicate each stop more often without saving many comparisons.
_MIN_CUBE_SIDE_M = 150
# A cube is wider than the search diameter, so a search overlaps at most two cubes per axis.
_MAX_CUBES_PER_STOP = 8
_MEMBER = geo.Position("member.stop_lat", "member.stop_lon")


def join_within(
    points: DataFrame,
    stops: DataFrame,
    radius_m: float,
    on: Sequence[str] = (),
    how: str = "inner",
    should_search: Column | None = None,
) -> DataFrame:
    """Join points to the stops strictly within ``radius_m`` that match on the ``on`` columns.

    If ``should_search`` is given, points for which it is false are left unmatched.
    """
    side_m = max(2 * radius_m + 1, _MIN_CUBE_SIDE_M)
    stop_keys = {name: f"stop_{name}" for name in ("cube", *on)}
    indexed_stops = stops.withColumn(
        "cube", explode(geo.neighbour_cube_ids(geo.STOP, radius_m, side_m))
    ).withColumnsRenamed(stop_keys)

    cube = geo.cube_id(geo.VEHICLE, side_m)
    keys_match = expr(
        " AND ".join(f"{name} = {alias}" for name, alias in stop_keys.items())
    )
    join_condition = keys_match & (geo.distance_m(geo.VEHICLE, geo.STOP) < radius_m)
    return (
        points.withColumn(
            "cube", cube if should_search is None else when(should_search, cube)
        )
        .join(
            broadcast_if_small(indexed_stops, _MAX_CUBES_PER_STOP), join_condition, how
        )
        .drop("cube", *stop_keys.values())
    )


def with_nearest(
    points: DataFrame,
    key: Sequence[str],
    stops: DataFrame,
    radii_m: Sequence[float],
    on: Sequence[str] = (),
) -> DataFrame:
    """Add a ``nearest`` struct with the ``distance_m`` and columns of the closest stop.

    Ties are broken by smallest stop ID. ``key`` uniquely identifies a point. The search expands
    through ``radii_m``, retrying only unmatched points; ``nearest`` is null if no radius matches.
    Points already partitioned by ``key`` are not reshuffled as long as the stops can be broadcast.
    """
    extra_cols = [
        name for name in stops.columns if name not in ("stop_id", *geo.STOP, *on)
    ]
    # Deduplicate co-located stops, since only the smallest ID can be selected.
    stops = first_per_key(stops, [*on, *geo.STOP], ["stop_id", *extra_cols])
    distance = geo.distance_m(geo.VEHICLE, geo.STOP).alias("distance_m")
    candidate = when(
        expr("stop_id IS NOT NULL"), struct(distance, "stop_id", *extra_cols)
    )
    point_cols = exprs(
        *(f"first({name}) AS {name}" for name in points.columns if name not in key)
    )

    best_match, should_search = candidate, None
    for radius_m in radii_m:
        points = (
            join_within(points, stops, radius_m, on, "left", should_search)
            .groupBy(*key)
            .agg(*point_cols, F.min(best_match).alias("nearest"))
        )
        best_match = coalesce("nearest", candidate)
        should_search = expr("nearest IS NULL")
    return points


def proximity_graph(stops: DataFrame, radius_m: float) -> tuple[DataFrame, DataFrame]:
    """Build a compact graph that preserves connectivity between stops strictly within ``radius_m``.

    Returns the stops with their ``node``, and the (``node``, ``neighbour``) edges. A node is a cube
    small enough that all its stops are within the radius of each other, so dense clusters generate
    no pairs. Most candidate edges are confirmed by the other cube's representative stop or pruned
    by its bounding box. Positions are compared pairwise only if both checks are inconclusive.
    """
    side_m = (radius_m - geo.ROUNDING_MARGIN_M) / math.sqrt(3) * 0.999
    indexed_stops = stops.withColumn("node", geo.cube_id(geo.STOP, side_m))
    candidates = materialize(_cross_cube_candidates(indexed_stops, radius_m))

    edge_key = ["node", "neighbour"]
    confirmed = candidates.filter("settled").select(edge_key).distinct()
    unresolved = candidates.join(confirmed, edge_key, "left_anti")
    neighbours = candidates.filter("NOT in_node").selectExpr(
        "node AS far_node",
        "neighbour AS far_neighbour",
        "struct(stop_lat, stop_lon) AS member",
    )
    condition = expr("node = far_node AND neighbour = far_neighbour") & (
        geo.distance_m(geo.STOP, _MEMBER) < radius_m
    )
    matched = (
        unresolved.filter("in_node")
        .join(neighbours, condition, "left_semi")
        .select(edge_key)
    )
    return indexed_stops, confirmed.union(matched)


def _cross_cube_candidates(indexed_stops: DataFrame, radius_m: float) -> DataFrame:
    """Pair each distinct position with every other cube whose stops' bounding box is in range.

    The two cubes are ordered as ``node`` < ``neighbour``; ``in_node`` is true if the position is in
    ``node``. ``settled`` is true if it is within the radius of the other cube's representative.
    """
    axes = dict(zip("xyz", exprs(*geo.cartesian(geo.STOP))))
    positions = indexed_stops.selectExpr("node", *geo.STOP).distinct().withColumns(axes)
    cubes = positions.groupBy(col("node").alias("neighbour")).agg(
        F.min(struct(*geo.STOP)).alias("member"),
        *exprs(
            *(
                f"{agg}({axis}) AS {agg}_{axis}"
                for axis in axes
                for agg in ("min", "max")
            )
        ),
    )
    # Representatives of linked cubes are at most three hops apart, each shorter than the radius.
    representatives = cubes.select("neighbour", "member.*").toDF("node", *geo.VEHICLE)
    neighbours = join_within(
        representatives, cubes.select("*", "member.*"), 3 * radius_m
    )

    bbox_dist_sq = " + ".join(
        f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in axes
    )
    return (
        positions.join(neighbours.drop(*geo.VEHICLE, *geo.STOP), "node")
        .filter(
            f"node <> neighbour AND sqrt({bbox_dist_sq}) < {radius_m + geo.ROUNDING_MARGIN_M}"
        )
        .select(
            least("node", "neighbour").alias("node"),
            greatest("node", "neighbour").alias("neighbour"),
            expr("node < neighbour AS in_node"),
            (geo.distance_m(geo.STOP, _MEMBER) < radius_m).alias("settled"),
            *geo.STOP,
        )
    )
