"""Streaming jobs that append low-latency results from the ping feed to the lake."""

from pyspark.sql import DataFrame

from kerbline.sources.lake import Live
from kerbline.streaming import live
from kerbline.streaming.runner import Runner


def append_clean_pings(feed: DataFrame, tables: Live, runner: Runner) -> None:
    """Append deduplicated timely pings, and route untimely pings to a side table."""
    clean_table = tables.clean_pings
    untimely_table = tables.untimely_pings
    runner.for_each_batch(
        clean_table.name,
        live.clean_pings(feed),
        clean_table.replace_load,
        mode="update",
    )
    runner.for_each_batch(
        untimely_table.name, live.untimely_pings(feed), untimely_table.add_batch
    )


def append_arrivals(
    feed: DataFrame, trip_stops: DataFrame, tables: Live, runner: Runner
) -> None:
    """Append each arrival once its visit's session window closes."""
    runner.append(live.stop_arrivals(feed, trip_stops), tables.arrivals)


def append_hourly_speed(feed: DataFrame, tables: Live, runner: Runner) -> None:
    """Append speed statistics per route once each hourly window closes."""
    runner.append(live.hourly_speed(feed), tables.speed_hourly)


def append_silence_alerts(feed: DataFrame, tables: Live, runner: Runner) -> None:
    """Append an alert whenever an in-service vehicle stops reporting."""
    runner.append(live.silence_alerts(feed), tables.silence_alerts)
