"""Infer each trip's street-level shape from vehicle GPS tracks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    expr,
    floor,
    lit,
    row_number,
    struct,
    when,
)

from kerbline.functions import geo
from kerbline.functions.columns import exprs
from kerbline.operators.proximity import join_within
from kerbline.sources.scratch import materialize
from kerbline.transit import network
from kerbline.transit.network import LEG_END, LEG_START
from kerbline.transit.places import join_legs_within, leg_offset_m

# Grid cells are about 3 m wide, which is finer than GPS accuracy.
_CELLS_PER_DEGREE = 2**15


def infer_shapes(
    points: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    corridor_m: float = 150,
    spacing_m: float = 40,
    min_support: int = 3,
) -> DataFrame:
    """Return the ordered vertices of each observed trip's path, similar to GTFS shapes.

    Vertices follow the trip's stop sequence. Stops with no nearby track are assumed to be
    mislocated and are skipped. Each track point is projected onto the nearest leg and binned into
    steps of about ``spacing_m``. A step with at least ``min_support`` points yields a vertex at
    their median position, which is robust to bad fixes and occasional detours; ``support`` is the
    point count. Points outside the corridor are ignored. Vertices with a ``stop_id`` are stops.
    """
    cells = materialize(_count_points_per_cell(points))
    join_keys = ["trip_id", "stop_id"]
    nearby_stops = join_within(
        cells, network.trip_stops(stop_times, stops), corridor_m, ["trip_id"]
    )
    confirmed = stop_times.join(
        nearby_stops.select(join_keys).distinct(), join_keys, "left_semi"
    )
    legs = materialize(network.build_legs(confirmed, stops))

    stop_vertices = legs.selectExpr(
        "trip_id",
        "leg",
        "-1L AS step",
        "from_lat AS latitude",
        "from_lon AS longitude",
        "stop_id",
    )
    medians = _step_medians(cells, legs, corridor_m, spacing_m).filter(
        f"support >= {min_support}"
    )
    shape_window = Window.partitionBy("trip_id").orderBy("leg", "step")
    segment_m = geo.distance_m(
        geo.Position("prior.latitude", "prior.longitude"), geo.VEHICLE
    )
    return (
        stop_vertices.unionByName(medians, allowMissingColumns=True)
        .withColumn(
            "prior", expr("lag(struct(latitude, longitude))").over(shape_window)
        )
        .select(
            "trip_id",
            row_number().over(shape_window).alias("point_no"),
            *geo.VEHICLE,
            F.sum(coalesce(segment_m, lit(0.0))).over(shape_window).alias("distance_m"),
            "stop_id",
            "support",
        )
    )


def _count_points_per_cell(points: DataFrame) -> DataFrame:
    """Count points per trip and grid cell, so later stages scale only with street coverage."""
    snapped_coords = (
        f"rint({axis} * {_CELLS_PER_DEGREE}) / {_CELLS_PER_DEGREE} AS {axis}"
        for axis in geo.VEHICLE
    )
    return points.groupBy("trip_id", *exprs(*snapped_coords)).agg(
        count("*").alias("points")
    )


def _step_medians(
    cells: DataFrame, legs: DataFrame, corridor_m: float, spacing_m: float
) -> DataFrame:
    fraction = geo.segment_fraction(geo.VEHICLE, LEG_START, LEG_END)
    n_steps = ceil(geo.distance_m(LEG_START, LEG_END) / spacing_m)
    step = when((fraction > 0) & (fraction < 1), floor(fraction * n_steps))
    medians = (f"percentile({axis}, 0.5, points) AS {axis}" for axis in geo.VEHICLE)
    return (
        join_legs_within(cells, legs, corridor_m)
        .groupBy(*cells.columns)
        .agg(F.min(struct(leg_offset_m(), "leg", step.alias("step"))).alias("nearest"))
        .filter("nearest.step IS NOT NULL")
        .groupBy("trip_id", "nearest.leg", "nearest.step")
        .agg(*exprs(*medians), F.sum("points").alias("support"))
    )
