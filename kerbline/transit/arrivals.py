"""Detect vehicle arrivals at stops.

* A *detection* is a ping close to a stop on its own trip.
* A *visit* is a session of one vehicle's detections at one stop, with no gap above ``gap_minutes``.
* An *arrival* is a visit's first detection.
* A *contact* aggregates a vehicle's detections at a stop within one ``gap_minutes`` time bucket.
  They all belong to one visit, so only the first detection and the last timestamp are needed.

Contacts are partially aggregated before any shuffle, and there are at most about 60 per day,
vehicle and stop, regardless of dwell time or duplicate pings. This bounds every window partition in
this module, and means that arrivals need no separate deduplication step.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    when,
)

from kerbline.functions import geo
from kerbline.functions.clock import seconds_between, time_bucket
from kerbline.functions.columns import sort_key
from kerbline.operators.proximity import join_within
from kerbline.transit.pings import (
    PING_COLUMNS,
    filter_positioned,
    with_moved,
    with_timestamp,
)

RADIUS_M = 20
GAP_MINUTES = 25

# Detection columns other than vehicle and stop, in the sort order that picks the first detection.
DETECTION_ORDER = (
    "detected_at",
    "trip_id",
    "distance_m",
    "route_id",
    "stop_name",
    "stop_sequence",
)
_STOP_CALL_COLUMNS = (
    "vehicle_id",
    "route_id",
    "trip_id",
    "stop_id",
    "stop_name",
    "stop_sequence",
)


def find_raw_detections(
    pings: DataFrame, trip_stops: DataFrame, radius_m: float = RADIUS_M
) -> DataFrame:
    """Return detections without deduplicating pings. Supports both batch and streaming input."""
    matched = join_within(
        filter_positioned(pings), trip_stops, radius_m, on=["trip_id"]
    )
    return (
        with_timestamp(matched)
        .filter("timestamp IS NOT NULL")
        .withColumn("distance_m", geo.distance_m(geo.VEHICLE, geo.STOP))
        .withColumnsRenamed({"id": "vehicle_id", "timestamp": "detected_at"})
    )


def detections(
    pings: DataFrame, trip_stops: DataFrame, radius_m: float = RADIUS_M
) -> DataFrame:
    """Return one row per clean ping and stop on its trip strictly within ``radius_m``."""
    # Deduplicate after the join to shuffle only the few pings that are near a stop.
    deduplicated = find_raw_detections(
        pings.selectExpr(*PING_COLUMNS), trip_stops, radius_m
    ).distinct()
    return deduplicated.selectExpr(*_STOP_CALL_COLUMNS, "detected_at", "distance_m")


def contacts(
    stop_detections: DataFrame, gap_minutes: int = GAP_MINUTES, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate detections into contacts, each with its first detection and ``last_seen`` time."""
    keys = [*by, "vehicle_id", "stop_id", "date_key"]
    return (
        stop_detections.withColumn("date_key", expr("date(detected_at)"))
        .groupBy(time_bucket("detected_at", 60 * gap_minutes), *keys)
        .agg(
            F.min(sort_key(DETECTION_ORDER)).alias("opener"),
            F.max("detected_at").alias("last_seen"),
        )
        .selectExpr(*keys, *(f"opener.{name}" for name in DETECTION_ORDER), "last_seen")
    )


def filter_uncovered_contacts(
    new_contacts: DataFrame, existing_contacts: DataFrame
) -> DataFrame:
    """Return new contacts not contained in an existing one; only these can change an arrival."""
    join_keys = ["vehicle_id", "stop_id", "date_key"]
    existing_intervals = existing_contacts.select(
        *(col(name).alias(f"known_{name}") for name in (*join_keys, "last_seen")),
        sort_key(DETECTION_ORDER).alias("known_opener"),
    )
    is_covered = (
        expr(" AND ".join(f"{name} = known_{name}" for name in join_keys))
        & expr("last_seen <= known_last_seen")
        & (col("known_opener") <= sort_key(DETECTION_ORDER))
    )
    return new_contacts.join(existing_intervals, is_covered, "left_anti")


def arrivals_from_contacts(
    stop_contacts: DataFrame, gap_minutes: int = GAP_MINUTES, by: Sequence[str] = ()
) -> DataFrame:
    """Build the arrival fact table. Contacts may be duplicated or overlap, e.g. across loads."""
    preceding_window = (
        Window.partitionBy("vehicle_id", "stop_id", *by)
        .orderBy(*map(asc_nulls_last, DETECTION_ORDER))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous = stop_contacts.withColumn(
        "prev_arrival", F.max("last_seen").over(preceding_window)
    )
    return as_arrivals(
        with_previous.filter(_new_visit_condition(gap_minutes)), "prev_arrival", *by
    )


def as_arrivals(first_detections: DataFrame, *extra_columns: str) -> DataFrame:
    """Project each visit's first detection onto the arrival fact schema."""
    return first_detections.selectExpr(
        *_STOP_CALL_COLUMNS,
        "detected_at AS arrival_timestamp",
        "hour(detected_at) AS hour",
        "date(detected_at) AS date_key",
        "distance_m",
        *extra_columns,
    )


def stop_arrivals(
    pings: DataFrame,
    trip_stops: DataFrame,
    radius_m: float = RADIUS_M,
    gap_minutes: int = GAP_MINUTES,
) -> DataFrame:
    """Return one arrival per visit. ``prev_arrival`` is the last detection time before it."""
    raw_detections = find_raw_detections(pings, trip_stops, radius_m)
    return arrivals_from_contacts(contacts(raw_detections, gap_minutes), gap_minutes)


def summarize_visits(
    stop_detections: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Return each visit's start, end, dwell time, detection and trip counts, and min distance."""
    ordered_window = Window.partitionBy("vehicle_id", "stop_id").orderBy(
        "detected_at", "trip_id"
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    contacts_by_trip = stop_detections.groupBy(
        "vehicle_id", "stop_id", "trip_id", time_bucket("detected_at", 60 * gap_minutes)
    ).agg(
        F.min("detected_at").alias("detected_at"),
        F.max("detected_at").alias("last_seen"),
        count("*").alias("detections"),
        F.min("distance_m").alias("closest_m"),
    )
    return (
        contacts_by_trip.withColumn(
            "prev_arrival", F.max("last_seen").over(preceding_window)
        )
        .withColumn(
            "visit",
            expr(f"count_if({_new_visit_condition(gap_minutes)})").over(ordered_window),
        )
        .groupBy("vehicle_id", "stop_id", "visit")
        .agg(
            F.min("detected_at").alias("first_detection"),
            F.max("last_seen").alias("last_detection"),
            F.sum("detections").alias("detections"),
            count_distinct("trip_id").alias("trips"),
            seconds_between("min(detected_at)", "max(last_seen)").alias(
                "dwell_seconds"
            ),
            F.min("closest_m").alias("closest_m"),
        )
        .drop("visit")
    )


def compare_rules(
    pings: DataFrame, trip_stops: DataFrame, radii_m: Sequence[int] = (20, 30)
) -> DataFrame:
    """Count daily arrivals per route for each radius, with and without stationary pings.

    Pings are joined to stops once, at the largest radius. Detections that satisfy the same rules
    are aggregated into contacts before being exploded into one row per rule.
    """
    rule_columns = ["radius_m", "thinned"]
    radius_matches = (
        when(col("distance_m") < radius, radius) for radius in sorted(radii_m)
    )
    raw_detections = find_raw_detections(with_moved(pings), trip_stops, max(radii_m))
    contacts_by_rule = (
        contacts(
            raw_detections.withColumn("within_m", coalesce(*radius_matches)),
            by=["within_m", "moved"],
        )
        .repartition("vehicle_id", "stop_id")
        .withColumn("radius_m", explode(lit(list(radii_m))))
        .filter("within_m <= radius_m")
        .withColumn(
            "thinned", expr("explode(IF(moved, array(false, true), array(false)))")
        )
    )
    return (
        arrivals_from_contacts(contacts_by_rule, by=rule_columns)
        .groupBy(*rule_columns, "route_id", "date_key")
        .agg(
            count("*").alias("arrivals"),
            count_distinct("vehicle_id").alias("vehicles"),
            count_distinct("stop_id").alias("stops_reached"),
        )
    )


def _new_visit_condition(gap_minutes: int) -> str:
    return f"prev_arrival IS NULL OR detected_at - prev_arrival > INTERVAL {gap_minutes} MINUTES"
