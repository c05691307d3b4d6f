"""Low-latency transformations of the ping stream, with state bounded by a watermark.

Pings must arrive in ``ingest_ts`` order. Only *timely* pings are processed: their event time is
parseable, not after ``ingest_ts`` and less than 30 minutes before it. A timely ping therefore never
falls behind a 30-minute watermark, and clock skew can never push the watermark ahead.

Each function takes a feed (see ``feeds``) and returns a stream for append mode, unless noted
otherwise. In append mode, the end-of-feed marker advances the watermark to the far future, which
emits all open windows and permanently ends the job.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    session_window,
    unix_micros,
    when,
    window,
)

from kerbline.functions.clock import to_utc_instant
from kerbline.functions.columns import sort_key
from kerbline.transit import arrivals, speed
from kerbline.transit.pings import PING_COLUMNS, in_service, with_timestamp
from kerbline.transit.quality import LATE_MINUTES

_IS_TIMELY = f"timestamp <= ingest_ts AND ingest_ts - timestamp < INTERVAL {LATE_MINUTES} MINUTES"
_MAX_TIMESTAMP = "TIMESTAMP '9999-12-31 00:00:00Z'"


def filter_timely(feed: DataFrame) -> DataFrame:
    """Add the parsed ``timestamp`` and keep only timely rows."""
    return with_timestamp(feed).filter(_IS_TIMELY)


def untimely_pings(feed: DataFrame) -> DataFrame:
    """Return the in-service rows that fail the timeliness check, for a side table."""
    timestamped = with_timestamp(in_service(feed))
    return timestamped.filter(f"({_IS_TIMELY}) IS NOT TRUE").drop(
        "timestamp", "end_of_feed"
    )


def clean_pings(feed: DataFrame) -> DataFrame:
    """Deduplicate timely in-service pings, emitting each when first seen. Requires update mode."""
    # The watermark only evicts state and never delays output, so ping event times can drive it.
    pings = _with_watermark(_filter_timely_in_service(feed), "timestamp")
    # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
    with_batch_time = pings.withColumn("batch", current_timestamp())
    return (
        _group_duplicates(with_batch_time)
        .agg(expr("min(batch) = max(batch) AS is_new"))
        .filter("is_new")
    )


def hourly_speed(feed: DataFrame) -> DataFrame:
    """Emit hourly speed statistics per route, once no more timely pings can arrive for the hour."""
    hourly_groups = (
        _group_duplicates(
            _with_watermark(_filter_timely_in_service(feed), "timestamp", feed)
        )
        .agg(F.min("timestamp").alias("timestamp"))
        .selectExpr(
            "*",
            "id AS vehicle_id",
            "hour(timestamp) AS hour",
            "date(timestamp) date_key",
        )
        .groupBy(window("event_time", "1 hour"), *speed.ROUTE_HOUR_KEY)
    )
    return speed.aggregate_hourly_speed(hourly_groups)


def stop_arrivals(
    feed: DataFrame,
    trip_stops: DataFrame,
    radius_m: float = arrivals.RADIUS_M,
    gap_minutes: int = arrivals.GAP_MINUTES,
) -> DataFrame:
    """Emit each arrival once its visit ends. A visit is a session window of detections."""
    detections = _with_watermark(
        arrivals.find_raw_detections(filter_timely(feed), trip_stops, radius_m),
        "detected_at",
        feed,
    )
    visit_window = session_window("event_time", f"{gap_minutes} minutes")
    return arrivals.as_arrivals(
        detections.groupBy("vehicle_id", "stop_id", visit_window)
        .agg(F.min(sort_key(arrivals.DETECTION_ORDER)).alias("opener"))
        .select("vehicle_id", "stop_id", "opener.*")
    )


def silence_alerts(feed: DataFrame, silence_minutes: int = 5) -> DataFrame:
    """Emit an alert when a vehicle last seen in service sends no report for ``silence_minutes``.

    Its last report ends a session window. The rest of the feed advances the watermark, so the alert
    fires without waiting for that vehicle to report again.
    """
    reports = _with_watermark(
        filter_timely(feed.filter("id IS NOT NULL")), "timestamp", feed
    )
    return (
        reports.withColumn("age", -unix_micros("event_time"))
        .groupBy("id", session_window("event_time", f"{silence_minutes} minutes"))
        .agg(F.min(sort_key(["age", "trip_id", "timestamp"])).alias("latest"))
        .filter("latest.trip_id IS NOT NULL")
        .selectExpr(
            "id AS vehicle_id",
            "latest.timestamp AS last_seen",
            f"latest.timestamp + INTERVAL {silence_minutes} MINUTES AS alert_at",
            "latest.trip_id",
        )
    )


def _filter_timely_in_service(feed: DataFrame) -> DataFrame:
    return filter_timely(in_service(feed)).selectExpr(*PING_COLUMNS, "timestamp")


def _group_duplicates(pings: DataFrame) -> GroupedData:
    """Group identical pings for deduplication. ``dropDuplicates`` would shuffle every copy."""
    return pings.groupBy(*PING_COLUMNS, "event_time")


def _with_watermark(
    df: DataFrame, time_column: str, feed: DataFrame | None = None
) -> DataFrame:
    """Add a watermarked ``event_time``. If given, ``feed`` drives the watermark by ingestion time.

    Every feed row acts as a heartbeat, so the watermark advances even when all rows are filtered
    out. The heartbeats cost a second scan of the feed.
    """
    events = df.withColumn("event_time", to_utc_instant(time_column))
    delay = f"{LATE_MINUTES} minutes"
    if feed is None:
        return events.withWatermark("event_time", delay)
    heartbeat_time = when(col("end_of_feed"), expr(_MAX_TIMESTAMP)).otherwise(
        to_utc_instant("ingest_ts")
    )
    heartbeats = feed.select(
        heartbeat_time.alias("event_time"), lit(True).alias("is_tick")
    )
    return (
        events.unionByName(heartbeats, allowMissingColumns=True)
        .withWatermark("event_time", delay)
        # Reference event_time to prevent Spark from pushing this filter below the watermark.
        .filter("is_tick IS NULL OR event_time IS NULL")
        .drop("is_tick")
    )
