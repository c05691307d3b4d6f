"""Spatial matching of vehicle positions to the network, and clustering of nearby locations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    least,
    lit,
    min_by,
)

from kerbline.functions import geo
from kerbline.functions.clock import seconds_between, time_bucket
from kerbline.functions.columns import exprs
from kerbline.operators.graphs import connected_components
from kerbline.operators.joins import broadcast_if_small
from kerbline.operators.proximity import join_within, proximity_graph, with_nearest
from kerbline.operators.sequences import first_per_key, with_previous
from kerbline.sources.scratch import materialize
from kerbline.transit.arrivals import GAP_MINUTES, RADIUS_M
from kerbline.transit.network import LEG_END, LEG_START, filter_locatable_stops
from kerbline.transit.pings import get_position_fixes
from kerbline.transit.tracks import POINT_KEY

# Nearly every position on a trip has one of its stops within the first radius.
_TRIP_SEARCH_RADII_M = (400, geo.ANY_DISTANCE_M)
_BANDS_PER_DEGREE = 256


def nearest_trip_stop(points: DataFrame, trip_stops: DataFrame) -> DataFrame:
    """Match each track point to the nearest stop on its trip, regardless of distance."""
    candidate_counts = trip_stops.groupBy("trip_id").count()
    nearest_matches = with_nearest(
        points.selectExpr(*POINT_KEY, "trip_id", *geo.VEHICLE),
        POINT_KEY,
        trip_stops.drop("stop_name"),
        _TRIP_SEARCH_RADII_M,
        on=["trip_id"],
    )
    return nearest_matches.join(
        broadcast_if_small(candidate_counts, growth=1), "trip_id", "left"
    ).selectExpr(
        "vehicle_id",
        "timestamp",
        "trip_id",
        "int(coalesce(count, 0)) AS candidates",
        "nearest.stop_id",
        "nearest.stop_sequence",
        "nearest.distance_m / 1000 AS distance_km",
    )


def off_duty_locations(
    pings: DataFrame, stops: DataFrame, radius_m: float = 500
) -> DataFrame:
    """Match each position without a trip to the nearest stop within ``radius_m``, if any."""
    points = first_per_key(
        get_position_fixes(pings.filter("trip_id IS NULL")), POINT_KEY, geo.VEHICLE
    )
    nearest_matches = with_nearest(
        points, POINT_KEY, filter_locatable_stops(stops), (radius_m / 4, radius_m)
    )
    return nearest_matches.selectExpr(
        "vehicle_id",
        "timestamp",
        "nearest.stop_id",
        "nearest.stop_name",
        "nearest.distance_m",
    )


def find_missed_passings(
    points: DataFrame,
    detections: DataFrame,
    trip_stops: DataFrame,
    radius_m: float = RADIUS_M,
    gap_minutes: int = GAP_MINUTES,
) -> DataFrame:
    """Find stop visits that went undetected because the vehicle drove past between two pings.

    Interpolated passings and raw ``detections`` are sessionized into visits per vehicle and stop,
    as in arrival detection. Returns one row per visit with no detection: its first passing with
    ``is_certain`` set, falling back to its first passing.
    """
    keys = ["vehicle_id", "stop_id"]
    passings = interpolate_passings(points, trip_stops, radius_m)
    detail_cols = (
        name for name in passings.columns if name not in (*keys, "passed_at")
    )
    ranking_struct = f"struct(NOT is_certain, passed_at, {', '.join(detail_cols)})"
    events = passings.selectExpr(
        *keys, "passed_at AS time", f"{ranking_struct} AS best"
    ).unionByName(
        detections.selectExpr(*keys, "detected_at AS time"), allowMissingColumns=True
    )

    # Events in one gap-sized bucket share a visit, so pre-aggregate to bound the window's input.
    buckets = events.groupBy(*keys, time_bucket("time", 60 * gap_minutes)).agg(
        *exprs("min(time) AS start", "max(time) AS end", "min(best) AS best"),
        expr("bool_or(best IS NULL) AS seen"),
    )
    visit_window = Window.partitionBy(*keys).orderBy("start")
    visit_id_sql = f"count_if(start - end_before > INTERVAL {gap_minutes} MINUTES)"
    return (
        buckets.withColumn("end_before", lag("end").over(visit_window))
        .withColumn("visit", expr(visit_id_sql).over(visit_window))
        .groupBy(*keys, "visit")
        .agg(*exprs("min(best) AS best", "bool_or(seen) AS seen"))
        .filter("NOT seen")
        .select(*keys, "best.*")
        .select(passings.columns)
    )


def interpolate_passings(
    points: DataFrame,
    trip_stops: DataFrame,
    radius_m: float = RADIUS_M,
    max_certain_m: float = 500,
    max_certain_seconds: int = 120,
) -> DataFrame:
    """When vehicles passed a stop of their trip between two reports that were both too far from it.

    At 30 km/h, reports lie 200 m apart, so a vehicle that does not halt is seldom detected. A step
    between two track points of one trip is taken to be straight and driven at even speed. The
    longer it is, the less that holds: beyond ``certain_m`` or ``certain_seconds``, ``is_certain``
    is false.
    """
    start = geo.Position("previous.latitude", "previous.longitude")
    segments = (
        with_previous(
            points, ["vehicle_id"], "timestamp", ["timestamp", "trip_id", *geo.VEHICLE]
        )
        .filter("previous.trip_id = trip_id")
        .withColumn("step_m", geo.distance_m(start, geo.VEHICLE))
        .withColumn("step_seconds", seconds_between("previous.timestamp", "timestamp"))
    )
    # Join short segments to nearby stops only, and the few long ones to every stop on their trip.
    short_segments, long_segments = (
        segments.filter(f"step_m {op} {max_certain_m}") for op in ("<=", ">")
    )
    candidates = join_within(
        short_segments, trip_stops, max_certain_m + radius_m, on=["trip_id"]
    ).unionByName(
        long_segments.join(broadcast_if_small(trip_stops, growth=1), "trip_id")
    )
    nearest_endpoint_m = least(
        geo.distance_m(start, geo.STOP), geo.distance_m(geo.VEHICLE, geo.STOP)
    )
    return (
        candidates.withColumn(
            "offset_m", geo.segment_offset_m(geo.STOP, start, geo.VEHICLE)
        )
        .filter((col("offset_m") < radius_m) & (nearest_endpoint_m >= radius_m))
        .withColumn("share", geo.segment_fraction(geo.STOP, start, geo.VEHICLE))
        .selectExpr(
            "vehicle_id",
            "route_id",
            "trip_id",
            "stop_id",
            "previous.timestamp + floor(share * step_seconds) * INTERVAL 1 SECOND AS passed_at",
            "offset_m",
            "step_m",
            "step_seconds",
            f"step_m <= {max_certain_m} AND step_seconds <= {max_certain_seconds} AS is_certain",
        )
    )


def leg_offset_m() -> Column:
    """Return the distance in metres from a row's vehicle position to its leg."""
    return geo.segment_offset_m(geo.VEHICLE, LEG_START, LEG_END)


def join_legs_within(
    points: DataFrame, legs: DataFrame, corridor_m: float, how: str = "inner"
) -> DataFrame:
    """Join points to the legs of their trip that pass within ``corridor_m``.

    Legs are exploded into the latitude bands their corridor overlaps, so each point is only
    compared with the legs in its own band.
    """
    margin_deg = (corridor_m + geo.ROUNDING_MARGIN_M) / geo.METRES_PER_DEGREE
    min_band = f"floor((least(from_lat, to_lat) - {margin_deg}D) * {_BANDS_PER_DEGREE})"
    max_band = (
        f"floor((greatest(from_lat, to_lat) + {margin_deg}D) * {_BANDS_PER_DEGREE})"
    )
    # A leg can span any number of bands. Materialize to give the planner accurate size statistics.
    banded_legs = materialize(
        legs.withColumnRenamed("trip_id", "leg_trip_id").selectExpr(
            "*", f"explode(sequence({min_band}, {max_band})) AS band"
        )
    )
    same_band = expr(
        f"trip_id = leg_trip_id AND floor(latitude * {_BANDS_PER_DEGREE}) = band"
    )
    join_condition = same_band & (leg_offset_m() <= corridor_m)
    return points.join(banded_legs, join_condition, how).drop("leg_trip_id", "band")


def find_off_route_points(
    points: DataFrame, legs: DataFrame, corridor_m: float = 100
) -> DataFrame:
    """Return track points over ``corridor_m`` from their trip's polyline, with that distance.

    Only the few points that match no nearby short leg are compared with the full polyline.
    """
    # A stop with bad coordinates can create legs that would explode into thousands of bands.
    short_legs = legs.filter("abs(to_lat - from_lat) < 0.1")
    return (
        join_legs_within(points, short_legs, corridor_m, "left_anti")
        .join(broadcast_if_small(legs, growth=2), "trip_id")
        .groupBy("vehicle_id", "timestamp", "route_id", "trip_id")
        .agg(F.min(leg_offset_m()).alias("offset_m"))
        .filter(col("offset_m") > corridor_m)
    )


def interchange_areas(stops: DataFrame, radius_m: float = 100) -> DataFrame:
    """Cluster stops transitively within ``radius_m``, using the lowest stop ID as ``area_id``."""
    stop_nodes, edges = proximity_graph(filter_locatable_stops(stops), radius_m)
    components = stop_nodes.join(
        connected_components(edges), "node", "left"
    ).selectExpr("stop_id", "coalesce(component, node) AS component")
    area_ids = components.groupBy("component").agg(F.min("stop_id").alias("area_id"))
    return stops.join(
        components.join(area_ids, "component"), "stop_id", "left"
    ).selectExpr("stop_id", "coalesce(area_id, stop_id) AS area_id")


def area_totals(areas: DataFrame, route_calls: DataFrame) -> DataFrame:
    """Return each stop's arrival count with the stop, arrival and route counts of its area.

    ``route_calls`` holds the ``arrivals`` count per stop and route. Both inputs are read twice.
    """
    stop_routes = areas.join(route_calls, "stop_id", "left").fillna(0, ["arrivals"])
    totals = stop_routes.groupBy("area_id").agg(
        count_distinct("stop_id").alias("area_stops"),
        F.sum("arrivals").alias("area_arrivals"),
        count_distinct("route_id").alias("area_routes"),
    )
    return (
        stop_routes.groupBy("stop_id", "area_id")
        .agg(F.sum("arrivals").alias("stop_arrivals"))
        .join(totals, "area_id")
        .select(
            "stop_id",
            "area_id",
            "area_stops",
            "stop_arrivals",
            "area_arrivals",
            "area_routes",
        )
    )


def unlisted_halts(
    points: DataFrame,
    stops: DataFrame,
    min_stop_distance_m: float = 50,
    cells_per_degree: int = 4096,
    min_points: int = 3,
) -> DataFrame:
    """Find clusters of grid cells, away from known stops, where vehicles are often stationary."""
    cell_cols = ["cell_lat", "cell_lon"]
    # Row-major cell IDs sort like (cell_lat, cell_lon) and put neighbours at fixed offsets.
    row_width = 720 * cells_per_degree
    stationary_points = join_within(
        points.filter("speed = 0"),
        filter_locatable_stops(stops),
        min_stop_distance_m,
        how="left_anti",
    )
    cell_vehicle_stats = materialize(
        stationary_points.withColumns(geo.map_cell(geo.VEHICLE, cells_per_degree))
        .groupBy(
            expr(f"cell_lat * {row_width}L + cell_lon AS node"),
            *cell_cols,
            "vehicle_id",
        )
        .agg(
            count("*").alias("points"),
            F.sum("latitude").alias("lat_sum"),
            F.sum("longitude").alias("lon_sum"),
        )
    )
    dense_cells = (
        cell_vehicle_stats.groupBy("node")
        .agg(F.sum("points").alias("cell_points"))
        .filter(f"cell_points >= {min_points}")
        .select("node")
    )
    neighbour_offsets = [1, row_width - 1, row_width, row_width + 1]
    edges = (
        dense_cells.withColumn("step", explode(lit(neighbour_offsets)))
        .selectExpr("node", "node + step AS neighbour")
        .join(dense_cells.toDF("neighbour"), "neighbour", "left_semi")
    )
    return (
        cell_vehicle_stats.join(dense_cells, "node", "left_semi")
        .join(connected_components(edges), "node", "left")
        .groupBy(expr("coalesce(component, node) AS halt"))
        .agg(
            min_by("cell_lat", "node").alias("cell_lat"),
            min_by("cell_lon", "node").alias("cell_lon"),
            count_distinct("node").alias("cells"),
            F.sum("points").alias("points"),
            count_distinct("vehicle_id").alias("vehicles"),
            expr("sum(lat_sum) / sum(points) AS latitude"),
            expr("sum(lon_sum) / sum(points) AS longitude"),
        )
        .drop("halt")
    )
