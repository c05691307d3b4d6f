"""The speed fact table and the traffic aggregates derived from it."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    convert_timezone,
    count,
    count_distinct,
    expr,
    lit,
    row_number,
    try_divide,
    window,
)

from kerbline.functions import geo
from kerbline.functions.clock import is_weekend
from kerbline.functions.columns import exprs
from kerbline.transit.pings import PING_COLUMNS, deduplicate_in_service, with_timestamp

MAX_KMH = 120
REJECTION_REASONS = ("no_vehicle", "bad_time", "bad_speed")
SERVICE_TZ = "Europe/Bucharest"
ROUTE_HOUR_KEY = ("route_id", "hour", "date_key")

_MEAN_SPEED = "try_cast(avg(speed) AS DECIMAL(4, 1)) AS avg_speed"
_STANDSTILL_SHARE = "count_if(speed = 0) / count(*) AS standstill_share"


def speed_fact(pings: DataFrame) -> DataFrame:
    """Build the speed fact table, with one reading per deduplicated in-service ping."""
    return as_readings(deduplicate_in_service(pings))


def as_readings(clean_pings: DataFrame) -> DataFrame:
    """Convert clean pings to readings, adding ``timestamp``, ``hour`` and ``date_key``.

    The raw ``ping_time`` is retained because it is needed to identify duplicate pings.
    """
    return with_timestamp(clean_pings).selectExpr(
        "id AS vehicle_id",
        *PING_COLUMNS[1:],
        "timestamp",
        "hour(timestamp) AS hour",
        "date(timestamp) AS date_key",
    )


def with_rejection_reason(fact: DataFrame, max_kmh: int = MAX_KMH) -> DataFrame:
    """Add a ``reason`` column with the first failed validation check, or null if valid."""
    reason_sql = f"""CASE WHEN vehicle_id IS NULL THEN 'no_vehicle'
        WHEN timestamp IS NULL THEN 'bad_time'
        WHEN speed IS NULL OR speed NOT BETWEEN 0 AND {max_kmh} THEN 'bad_speed' END"""
    return fact.withColumn("reason", expr(reason_sql))


def valid_readings(fact: DataFrame, max_kmh: int = MAX_KMH) -> DataFrame:
    """Filter to readings with a vehicle ID, a timestamp and a plausible speed."""
    return with_rejection_reason(fact, max_kmh).filter("reason IS NULL").drop("reason")


def hourly_speed(fact: DataFrame) -> DataFrame:
    """Compute speed statistics per route and hour, with calendar columns."""
    return aggregate_hourly_speed(fact.groupBy(*ROUTE_HOUR_KEY))


def aggregate_hourly_speed(grouped_readings: GroupedData) -> DataFrame:
    """Compute the ``hourly_speed`` statistics on readings already grouped by ``ROUTE_HOUR_KEY``."""
    statistics = grouped_readings.agg(
        expr(_MEAN_SPEED),
        count("vehicle_id").alias("sample_count"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
    )
    return statistics.withColumn("is_weekend", is_weekend("date_key")).selectExpr(
        *ROUTE_HOUR_KEY,
        "dayofweek(date_key) AS day_of_week",
        "month(date_key) AS month",
        "avg_speed",
        "is_weekend",
        "sample_count",
        "min_speed",
        "max_speed",
    )


def compute_hourly_partials(fact: DataFrame) -> DataFrame:
    """Compute partial aggregates per route, hour and ``load_id`` for ``merge_hourly_partials``."""
    return fact.groupBy(*ROUTE_HOUR_KEY, "load_id").agg(
        *exprs(
            "sum(speed) AS speed_sum",
            "count(speed) AS speed_count",
            "count(vehicle_id) AS sample_count",
            "min(speed) AS min_speed",
            "max(speed) AS max_speed",
            "array(load_id) AS loads",
        )
    )


def merge_hourly_partials(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates per route and hour, with their ``loads`` and ``avg_speed``."""
    return partials.groupBy(*ROUTE_HOUR_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("speed_sum", "speed_count", "sample_count")
        ),
        *exprs(
            "min(min_speed) AS min_speed",
            "max(max_speed) AS max_speed",
            "array_sort(flatten(collect_list(loads))) AS loads",
            "try_cast(try_divide(sum(speed_sum), sum(speed_count)) AS DECIMAL(4, 1)) AS avg_speed",
        ),
    )


def hourly_speed_in_zone(fact: DataFrame, service_tz: str = SERVICE_TZ) -> DataFrame:
    """Compute mean speed per route and UTC hour, labelled with local time in ``service_tz``.

    Grouping by UTC separates the two occurrences of the repeated local hour when DST ends.
    """
    return (
        fact.groupBy("route_id", window("timestamp", "1 hour"))
        .agg(expr(_MEAN_SPEED), count("vehicle_id").alias("sample_count"))
        .withColumn(
            "local", convert_timezone(lit("UTC"), lit(service_tz), "window.start")
        )
        .withColumn("is_weekend", is_weekend("date(local)"))
        .selectExpr(
            "route_id",
            "window.start AS hour_start_utc",
            "date(local) AS local_date",
            "hour(local) AS local_hour",
            "int(bigint(local - window.start) DIV 60) AS utc_offset_minutes",
            "is_weekend",
            "avg_speed",
            "sample_count",
        )
    )


def route_hours(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Compute mean speed and standstill share for route-hours with enough readings to train on."""
    return (
        readings.filter("route_id IS NOT NULL")
        .groupBy("route_id", "date_key", "hour")
        .agg(
            count("*").alias("readings"),
            avg("speed").alias("avg_speed"),
            expr(_STANDSTILL_SHARE),
        )
        .filter(f"readings >= {min_readings}")
        .drop("readings")
    )


def congestion_profile(readings: DataFrame) -> DataFrame:
    """Compute each route's hourly speed profile for weekdays and weekends."""
    hourly_stats = (
        readings.filter("route_id IS NOT NULL")
        .groupBy("route_id", is_weekend("date_key").alias("is_weekend"), "hour")
        .agg(
            count("*").alias("readings"),
            count_distinct("date_key").alias("days"),
            avg("speed").alias("avg_speed"),
            expr(_STANDSTILL_SHARE),
            F.sum("speed").alias("speed_sum"),
        )
    )
    route_window = Window.partitionBy("route_id")
    route_avg_speed = F.sum("speed_sum").over(route_window) / F.sum("readings").over(
        route_window
    )
    rank_window = Window.partitionBy("route_id", "is_weekend").orderBy(
        "avg_speed", "hour"
    )
    return (
        hourly_stats.withColumn("speed_index", try_divide("avg_speed", route_avg_speed))
        .withColumn("slow_rank", row_number().over(rank_window))
        .drop("speed_sum")
    )


def congestion_grid(readings: DataFrame, cells_per_degree: int = 256) -> DataFrame:
    """Compute speed statistics per grid cell and hour of day, across all routes."""
    cell_hour_key = ["cell_lat", "cell_lon", "hour"]
    # Pre-aggregate per vehicle, because two distinct counts expand each input row threefold.
    per_vehicle = (
        readings.filter(geo.is_valid(geo.VEHICLE))
        .withColumns(geo.map_cell(geo.VEHICLE, cells_per_degree))
        .groupBy(*cell_hour_key, "vehicle_id", "route_id")
        .agg(
            count("*").alias("seen"),
            expr("count_if(speed > 0) AS moving"),
            F.sum("speed").alias("speed_sum"),
        )
    )
    return per_vehicle.groupBy(*cell_hour_key).agg(
        F.sum("seen").alias("readings"),
        count_distinct("vehicle_id").alias("vehicles"),
        count_distinct("route_id").alias("routes_seen"),
        expr("sum(speed_sum) / sum(seen) AS avg_speed"),
        expr("try_divide(sum(speed_sum), sum(moving)) AS moving_speed"),
        expr("sum(seen - moving) / sum(seen) AS standstill_share"),
    )


def moving_speed_percentiles(readings: DataFrame) -> DataFrame:
    """Compute the 15th, 50th and 85th percentiles of positive speeds per route and hour of day.

    Valid speeds are small integers, so a histogram is both exact and smaller than a sketch.
    """
    cumulative_window = Window.partitionBy("route_id", "hour").orderBy("speed")
    percentile_exprs = (
        f"min(speed) FILTER (WHERE 100 * up_to >= {percent} * readings) AS p{percent}_speed"
        for percent in (15, 50, 85)
    )
    return (
        readings.filter("speed > 0 AND route_id IS NOT NULL")
        .groupBy("route_id", "hour", "speed")
        .count()
        .withColumn("up_to", F.sum("count").over(cumulative_window))
        .withColumn(
            "readings", F.sum("count").over(Window.partitionBy("route_id", "hour"))
        )
        .groupBy("route_id", "hour", "readings")
        .agg(*exprs(*percentile_exprs))
    )
