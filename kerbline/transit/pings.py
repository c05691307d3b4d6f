"""Cleaning and filtering of vehicle pings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr

from kerbline.functions import geo
from kerbline.functions.clock import (
    in_operating_hours,
    parse_date,
    parse_timestamp,
    time_bucket,
)
from kerbline.functions.columns import evaluate_once
from kerbline.operators.joins import null_safe_join
from kerbline.operators.sequences import with_previous
from kerbline.sources.scratch import materialize

# Deduplication key: rows that match on all of these columns are the same ping, polled repeatedly.
PING_COLUMNS = (
    "id",
    "route_id",
    "trip_id",
    "latitude",
    "longitude",
    "speed",
    "ping_time",
)

_STATED_HOUR = "substring_index(ping_time, ':', 1) AS stated_hour"
# Only a vehicle with a stuck clock reports this many pings in a single hour.
_HOUR_SKEW_THRESHOLD = 100_000


def in_service(pings: DataFrame) -> DataFrame:
    """Return pings with a non-null ``trip_id``, even if it is empty or unknown."""
    return pings.filter("trip_id IS NOT NULL")


def deduplicate_in_service(pings: DataFrame) -> DataFrame:
    """Return in-service pings without the duplicates caused by repeated polling."""
    return in_service(pings).selectExpr(*PING_COLUMNS).distinct()


def get_new_clean_pings(pings: DataFrame, existing_pings: DataFrame) -> DataFrame:
    """Return deduplicated in-service pings that are not already in ``existing_pings``.

    A single aggregation drops both duplicates and existing pings, and partial aggregation
    combines duplicates before the shuffle.
    """
    return (
        in_service(pings)
        .selectExpr(*PING_COLUMNS, "false AS is_known")
        .union(existing_pings.selectExpr(*PING_COLUMNS, "true AS is_known"))
        .groupBy(*PING_COLUMNS)
        .agg(bool_or("is_known").alias("is_known"))
        .filter("NOT is_known")
        .drop("is_known")
    )


def vehicle_hours(pings: DataFrame) -> DataFrame:
    """Return each in-service vehicle's distinct reported hours, as raw text, with their dates."""
    hours = in_service(pings).selectExpr("id", _STATED_HOUR).distinct()
    return hours.withColumn("date_key", parse_date("split(stated_hour, '[T ]')[0]"))


def filter_by_vehicle_hours(pings: DataFrame, hours: DataFrame) -> DataFrame:
    """Return pings whose vehicle and hour appear in ``hours``, the output of ``vehicle_hours``."""
    join_keys = ["id", "stated_hour"]
    return null_safe_join(
        pings.selectExpr("*", _STATED_HOUR), hours, join_keys, "left_semi"
    )


def with_timestamp(pings: DataFrame) -> DataFrame:
    """Add ``timestamp``, parsed from ``ping_time``, or null if parsing fails."""
    return pings.withColumn("timestamp", evaluate_once(parse_timestamp("ping_time")))


def filter_positioned(pings: DataFrame) -> DataFrame:
    """Return pings with a vehicle ID and valid coordinates."""
    return pings.filter(expr("id IS NOT NULL") & geo.is_valid(geo.VEHICLE))


def get_position_fixes(pings: DataFrame) -> DataFrame:
    """Return pings with an ID (as ``vehicle_id``), valid coordinates and a parsed ``timestamp``."""
    timestamped = with_timestamp(filter_positioned(pings)).filter(
        "timestamp IS NOT NULL"
    )
    return timestamped.withColumnRenamed("id", "vehicle_id")


def filter_operating_hours(pings: DataFrame) -> DataFrame:
    """Return deduplicated in-service pings between 06:00 and 01:00, with their ``hour``."""
    operating_pings = with_timestamp(deduplicate_in_service(pings)).filter(
        in_operating_hours("timestamp")
    )
    return operating_pings.selectExpr(*PING_COLUMNS, "hour(timestamp) AS hour")


def with_moved(pings: DataFrame, crowded_hour: int = _HOUR_SKEW_THRESHOLD) -> DataFrame:
    """Return clean pings with a vehicle ID and timestamp, flagging position changes as ``moved``.

    A vehicle's first ping counts as moved. To mitigate skew, an hour with more than
    ``crowded_hour`` pings from one vehicle is split across several tasks.
    """
    skewed_hours = materialize(
        in_service(pings)
        .groupBy("id", expr(_STATED_HOUR))
        .count()
        .filter(f"count > {crowded_hour} AND id IS NOT NULL")
        .withColumn("hour", parse_timestamp("stated_hour || ':00:00'"))
        .filter("hour IS NOT NULL")
        .select("id", time_bucket("hour").alias("slice"))
    )
    timestamped = with_timestamp(deduplicate_in_service(pings)).filter(
        "id IS NOT NULL AND timestamp IS NOT NULL"
    )
    tiebreakers = ["latitude", "longitude", "trip_id", "route_id", "speed", "ping_time"]
    return with_previous(
        timestamped, ["id"], "timestamp", geo.VEHICLE, tiebreakers, skewed_hours
    ).selectExpr(*PING_COLUMNS, "NOT previous <=> struct(latitude, longitude) AS moved")


def position_changes(pings: DataFrame) -> DataFrame:
    """Return each vehicle's first clean ping and every later one where its position changed."""
    return with_moved(pings).filter("moved").drop("moved")
