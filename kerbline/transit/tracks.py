"""Build vehicle tracks and sessionize them into runs (individual journeys)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    last,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
)

from kerbline.functions import geo
from kerbline.functions.clock import seconds_between, time_bucket
from kerbline.operators.sequences import (
    first_per_key,
    with_previous,
    with_running_total,
)
from kerbline.sources.scratch import materialize
from kerbline.transit.network import deduplicate_stop_times
from kerbline.transit.pings import get_position_fixes, in_service
from kerbline.transit.speed import MAX_KMH

# Tie-break order for deduplicating reports with the same vehicle and timestamp.
REPORT_ORDER = ("trip_id", "latitude", "longitude", "speed", "route_id")
POINT_KEY = ("timestamp", "vehicle_id")
POINT_COLUMNS = (
    "vehicle_id",
    "timestamp",
    "route_id",
    "trip_id",
    "latitude",
    "longitude",
    "speed",
)


def track_points(pings: DataFrame) -> DataFrame:
    """Return one position per in-service vehicle and timestamp."""
    reports = get_position_fixes(in_service(pings))
    return first_per_key(reports, POINT_KEY, REPORT_ORDER).selectExpr(*POINT_COLUMNS)


def with_steps(points: DataFrame, max_kmh: int = MAX_KMH) -> DataFrame:
    """Add metres and seconds since the vehicle's previous point; flag steps above ``max_kmh``."""
    previous_position = geo.Position("previous.latitude", "previous.longitude")
    return (
        with_previous(points, ["vehicle_id"], "timestamp", ["timestamp", *geo.VEHICLE])
        .withColumns(
            {
                "step_m": geo.distance_m(previous_position, geo.VEHICLE),
                "step_seconds": seconds_between("previous.timestamp", "timestamp"),
            }
        )
        .selectExpr(
            "* EXCEPT (previous)",
            f"(step_m / step_seconds * 3.6D > {max_kmh}) <=> true AS is_jump",
        )
    )


def daily_distance(steps: DataFrame, max_step_seconds: int = 300) -> DataFrame:
    """Sum kilometres and service hours per vehicle and date, excluding GPS jumps and long gaps."""
    valid_step_filter = (
        f"FILTER (WHERE NOT is_jump AND step_seconds <= {max_step_seconds})"
    )
    return steps.groupBy("vehicle_id", expr("date(timestamp) AS date_key")).agg(
        count("*").alias("points"),
        count_if("is_jump").alias("jumps"),
        count_distinct("route_id").alias("routes_served"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        expr(f"coalesce(sum(step_m) {valid_step_filter}, 0) / 1000 AS distance_km"),
        expr(
            f"coalesce(sum(step_seconds) {valid_step_filter}, 0) / 3600 AS service_hours"
        ),
    )


def split_into_runs(points: DataFrame, gap_minutes: int = 25) -> DataFrame:
    """Sessionize each vehicle's track, splitting on a trip change or a gap over ``gap_minutes``.

    Partial runs are built in parallel within hourly buckets. A summary row per vehicle and hour
    then determines whether the hour's first partial run continues the previous run, and the offset
    for its run numbers.
    """
    same_run_sql = (
        "(trip_before = trip_id AND"
        f" started_at - time_before <= INTERVAL {gap_minutes} MINUTES) <=> true"
    )
    bucket_key = ["slice", "vehicle_id"]
    bucket_window = Window.partitionBy(*bucket_key).orderBy("started_at")
    partial_runs = materialize(
        points.withColumn("slice", time_bucket("timestamp"))
        .withColumnRenamed("timestamp", "started_at")
        .withColumns(
            {
                "trip_before": lag("trip_id").over(bucket_window),
                "time_before": lag("started_at").over(bucket_window),
            }
        )
        .withColumn("piece", expr(f"count_if(NOT {same_run_sql})").over(bucket_window))
        .groupBy(*bucket_key, "piece", "trip_id")
        .agg(
            min_by("route_id", "started_at").alias("route_id"),
            count("*").alias("points"),
            F.min("started_at").alias("started_at"),
            F.max("started_at").alias("ended_at"),
        )
    )

    vehicle_window = Window.partitionBy("vehicle_id").orderBy("slice")
    run_offsets = (
        partial_runs.groupBy(*bucket_key)
        .agg(
            F.min("started_at").alias("started_at"),
            min_by("trip_id", "piece").alias("trip_id"),
            F.max("ended_at").alias("ended_at"),
            max_by("trip_id", "piece").alias("last_trip"),
            count("*").alias("pieces"),
        )
        .withColumns(
            {
                "trip_before": lag("last_trip").over(vehicle_window),
                "time_before": lag("ended_at").over(vehicle_window),
            }
        )
        .withColumn(
            "runs_so_far",
            expr(f"sum(pieces - int({same_run_sql}))").over(vehicle_window),
        )
        .selectExpr(*bucket_key, "runs_so_far - pieces AS runs_before")
    )
    return (
        partial_runs.join(run_offsets, bucket_key)
        .groupBy("vehicle_id", expr("int(runs_before + piece) AS run_no"), "trip_id")
        .agg(
            min_by("route_id", "started_at").alias("route_id"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("points").alias("points"),
        )
        .withColumn("duration_seconds", seconds_between("started_at", "ended_at"))
    )


def peak_fleet(trip_runs: DataFrame) -> DataFrame:
    """Compute peak concurrent runs per route and date using a sweep-line algorithm."""
    runs_with_route = trip_runs.filter("route_id IS NOT NULL")
    # ended_at is inclusive, so decrement the count one microsecond later.
    deltas = (
        runs_with_route.selectExpr(
            "route_id",
            "stack(2, started_at, 1, ended_at + INTERVAL 1 MICROSECOND, -1) AS (moment, change)",
        )
        .groupBy("route_id", "moment")
        .agg(F.sum("change").alias("change"), expr("max(change) > 0 AS is_start"))
    )
    peaks = (
        with_running_total(deltas, ["route_id"], "moment", col("change"))
        .filter("is_start")
        .groupBy("route_id", expr("date(moment) AS date_key"))
        .agg(
            F.max("running_total").alias("peak_vehicles"),
            expr("min(struct(-running_total, moment)).moment AS peak_at"),
        )
    )
    daily_counts = runs_with_route.groupBy(
        "route_id", expr("date(started_at) AS date_key")
    ).agg(
        count("*").alias("runs"),
        count_distinct("vehicle_id").alias("vehicles"),
    )
    return daily_counts.join(peaks, ["route_id", "date_key"])


def match_detections_to_runs(trip_runs: DataFrame, detections: DataFrame) -> DataFrame:
    """Return distinct detections within a run of the same vehicle and trip, with that ``run``.

    A vehicle's runs never overlap, so a detection can only match the most recently started run.
    This allows a sort-based as-of join within hourly buckets instead of a range join.
    """
    run_buckets = sequence(time_bucket("started_at"), time_bucket("ended_at"))
    run_starts = trip_runs.select(
        explode(run_buckets).alias("slice"),
        "vehicle_id",
        col("started_at").alias("moment"),
        struct("run_no", "trip_id", "started_at", "ended_at").alias("run"),
    )
    distinct_detections = detections.select(
        time_bucket("detected_at").alias("slice"),
        "vehicle_id",
        col("detected_at").alias("moment"),
        "trip_id",
        "stop_id",
        "stop_sequence",
    ).distinct()
    asof_window = (
        Window.partitionBy("slice", "vehicle_id")
        .orderBy("moment", isnull("run"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        run_starts.unionByName(distinct_detections, allowMissingColumns=True)
        .withColumn("run", last("run", ignorenulls=True).over(asof_window))
        .filter("trip_id = run.trip_id AND moment <= run.ended_at")
        .drop("slice")
    )


def detection_coverage(
    trip_runs: DataFrame, detections: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Compute the fraction of each trip's runs that were detected at each of its stops."""
    detected_run_counts = (
        match_detections_to_runs(trip_runs, detections)
        .groupBy("trip_id", "stop_id")
        .agg(expr("count(DISTINCT vehicle_id, run.run_no) AS runs_detected"))
    )
    return (
        deduplicate_stop_times(stop_times)
        .drop("listings")
        .join(
            trip_runs.groupBy("trip_id").agg(count("*").alias("runs")),
            "trip_id",
            "left",
        )
        .join(detected_run_counts, ["trip_id", "stop_id"], "left")
        .fillna(0, ["runs", "runs_detected"])
        .withColumn("coverage", try_divide("runs_detected", "runs"))
    )


def build_stop_calls(trip_runs: DataFrame, detections: DataFrame) -> DataFrame:
    """Collapse a run's consecutive detections at a stop into a call with a 1-based ``call_no``."""
    run_key = ["vehicle_id", "run_no"]
    tiebreakers = ["stop_sequence", "stop_id"]
    matched = match_detections_to_runs(trip_runs, detections).select(
        "vehicle_id", "run.run_no", "moment", *tiebreakers
    )
    lagged = materialize(
        with_previous(matched, run_key, "moment", ["stop_id"], tiebreakers)
    )
    return (
        with_running_total(
            lagged,
            run_key,
            "moment",
            expr("NOT previous.stop_id <=> stop_id"),
            tiebreakers,
        )
        .groupBy(*run_key, expr("int(running_total) AS call_no"), "stop_id")
        .agg(F.min("moment").alias("arrived_at"), F.max("moment").alias("departed_at"))
    )
