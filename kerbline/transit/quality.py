"""Data quality checks for the source feeds and the fact tables built from them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, try_divide

from kerbline.functions import geo
from kerbline.functions.clock import micros_between
from kerbline.operators.joins import null_safe_join
from kerbline.operators.quantiles import values_at_ranks
from kerbline.sources.scratch import materialize
from kerbline.transit.pings import PING_COLUMNS, with_timestamp

LATE_MINUTES = 30


def daily_health(speed_fact: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compute daily ping, vehicle, monitored stop and arrival counts, and arrivals per vehicle."""
    ping_counts = speed_fact.groupBy("date_key").agg(
        count("*").alias("pings"),
        count_distinct("vehicle_id").alias("unique_vehicles"),
    )
    arrival_counts = arrivals.groupBy("date_key").agg(
        count_distinct("stop_id").alias("stops_monitored"),
        count("*").alias("arrivals"),
    )
    return (
        ping_counts.filter("date_key IS NOT NULL")
        .join(arrival_counts, "date_key", "left")
        .fillna(0, ["stops_monitored", "arrivals"])
        .withColumn("arrivals_per_vehicle", try_divide("arrivals", "unique_vehicles"))
    )


def reconcile_facts(speed_fact: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compute control totals for both fact tables per route and date, for comparing builds."""
    keys = ["route_id", "date_key"]
    speed_totals = speed_fact.groupBy(*keys).agg(
        count("*").alias("speed_rows"),
        count_distinct("vehicle_id").alias("vehicles"),
        F.sum("speed").alias("speed_sum"),
    )
    arrival_totals = arrivals.groupBy(*keys).agg(
        count("*").alias("arrivals"),
        count_distinct("stop_id").alias("stops_reached"),
        F.min("arrival_timestamp").alias("first_arrival"),
        F.max("arrival_timestamp").alias("last_arrival"),
    )
    control_totals = null_safe_join(speed_totals, arrival_totals, keys, "left")
    return control_totals.fillna(0, ["arrivals", "stops_reached"])


def summarize_lateness(pings: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Summarize duplicate, unparseable, early, late and date-mismatched pings per ingest date."""
    # min(struct) uses sort-based aggregation, which is fastest with a high-cardinality first key.
    unique_pings = (
        with_timestamp(pings)
        .groupBy("timestamp", *PING_COLUMNS)
        .agg(expr("min(struct(ingest_ts, ingest_date)) AS delivery"))
    )
    date_mismatch_sql = "count_if(date(timestamp) <> ingest_date) AS misdated"
    delay_histogram = materialize(
        unique_pings.selectExpr("timestamp", "delivery.*")
        .groupBy("ingest_date", micros_between("timestamp", "ingest_ts").alias("value"))
        .agg(count("*").alias("frequency"), expr(date_mismatch_sql))
    )
    counts = delay_histogram.groupBy("ingest_date").agg(
        F.sum("frequency").alias("new_reports"),
        expr("sum(IF(value IS NULL, frequency, 0)) AS unreadable"),
        expr("sum(IF(value < 0, frequency, 0)) AS early"),
        expr(f"sum(IF(value >= {late_minutes * 60_000_000}, frequency, 0)) AS late"),
        F.sum("misdated").alias("other_date"),
    )
    median_bounds = values_at_ranks(
        delay_histogram.filter("value IS NOT NULL"),
        ["ingest_date"],
        {"lower_middle": "(size + 1) DIV 2", "upper_middle": "size DIV 2 + 1"},
        bin_width=1_000_000,
    )
    return (
        pings.groupBy("ingest_date")
        .agg(count("*").alias("row_count"))
        .join(counts, "ingest_date", "left")
        .fillna(0)
        .join(median_bounds, "ingest_date", "left")
        .selectExpr(
            "ingest_date",
            "row_count",
            "new_reports",
            "row_count - new_reports AS repeats",
            "unreadable",
            "early",
            "late",
            "other_date",
            "(lower_middle + upper_middle) / 2e6 AS median_delay_seconds",
        )
    )


def check_referential_integrity(
    pings: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
) -> DataFrame:
    """Report invalid foreign keys and undetectable stops, with the number of affected rows.

    Each table is read once and reduced to its distinct IDs before the lookup joins.
    """
    known_routes = routes.selectExpr("route_id", "true AS known_route")
    trip_routes = trips.selectExpr("trip_id", "route_id AS trip_route_id")
    ping_violations = _find_violations(
        pings.groupBy("route_id", "trip_id")
        .count()
        .join(known_routes, "route_id", "left")
        .join(trip_routes, "trip_id", "left")
        .join(
            stop_times.selectExpr("trip_id", "true AS has_stops").distinct(),
            "trip_id",
            "left",
        ),
        ping_unknown_route=("route_id", "known_route IS NULL"),
        ping_unknown_trip=("trip_id", "trip_route_id IS NULL"),
        ping_trip_without_stops=("trip_id", "has_stops IS NULL"),
        ping_route_mismatch=("trip_id", "trip_route_id <> route_id"),
    )
    stop_time_violations = _find_violations(
        stop_times.groupBy("trip_id", "stop_id")
        .count()
        .join(stops.selectExpr("stop_id", "true AS known_stop"), "stop_id", "left")
        .join(trip_routes, "trip_id", "left"),
        call_unknown_stop=("stop_id", "known_stop IS NULL"),
        call_unknown_trip=("trip_id", "trip_route_id IS NULL"),
    )
    trip_violations = _find_violations(
        trips.groupBy("route_id").count().join(known_routes, "route_id", "left"),
        trip_unknown_route=("route_id", "known_route IS NULL"),
    )
    stop_violations = _find_violations(
        stops.select(
            "stop_id", geo.is_valid(geo.STOP).alias("valid"), expr("1L AS count")
        ).join(
            stop_times.selectExpr("stop_id", "true AS used").distinct(),
            "stop_id",
            "left",
        ),
        stop_bad_position=("stop_id", "NOT valid"),
        stop_unused=("stop_id", "used IS NULL"),
    )
    return (
        reduce(
            DataFrame.union,
            (ping_violations, stop_time_violations, trip_violations, stop_violations),
        )
        .groupBy("finding", "value")
        .agg(F.sum("count").alias("row_count"))
    )


def _find_violations(key_counts: DataFrame, **checks: tuple[str, str]) -> DataFrame:
    """Return a row per non-null value flagged by a ``finding=(value_col, condition)`` check."""
    stack_args = ", ".join(
        f"'{finding}', IF({condition}, string({value_col}), NULL)"
        for finding, (value_col, condition) in checks.items()
    )
    stacked = key_counts.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (finding, value)", "count"
    )
    return stacked.filter("value IS NOT NULL")
