"""Incrementally update tables from a stream with arbitrarily late or out-of-order rows.

No watermark can bound such lateness, so these jobs keep no streaming state. Each micro-batch is
merged directly into the target tables, touching only the affected date partitions.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_micros

from kerbline.functions.clock import to_utc_instant
from kerbline.operators.sequences import first_per_key
from kerbline.plans.arrival_merge import merge_arrivals
from kerbline.plans.silver import append_new_pings
from kerbline.plans.steps import run_concurrently
from kerbline.sources.lake import Gold, Silver
from kerbline.sources.scratch import scratch_tables
from kerbline.streaming.runner import Runner
from kerbline.transit import parsing, pings, service, serving, tracks


def maintain_speed_fact(
    bronze_vehicles: DataFrame, silver: Silver, runner: Runner
) -> None:
    """Append new pings to the speed fact table, and quarantine rows that are not JSON objects."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_tables(batch.sparkSession) as materialize:
            unparsed_text = expr("IF(is_object, NULL, raw_json)")
            parsed = materialize(
                parsing.parse_pings(batch).withColumn("raw_json", unparsed_text)
            )
            malformed = parsed.filter("NOT is_object")
            run_concurrently(
                batch.sparkSession,
                speed=lambda: append_new_pings(parsed, silver.speed, batch_id),
                malformed=lambda: silver.malformed_pings.add_batch(malformed, batch_id),
            )

    runner.for_each_batch("speed_fact", bronze_vehicles, merge_batch)


def maintain_daily_arrivals(
    feed: DataFrame, trip_stops: DataFrame, silver: Silver, gold: Gold, runner: Runner
) -> None:
    """Incrementally update the arrival fact table and daily statistics to match a full rebuild."""

    def refresh_daily_stats(dates: set[date]) -> None:
        daily_stats = service.daily_arrivals(silver.arrivals.read(dates))
        gold.arrivals_daily.replace_dates(serving.with_headway(daily_stats), dates)

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        merge_arrivals(
            batch, trip_stops, silver.facts.current(), after_rewrite=refresh_daily_stats
        )

    runner.for_each_batch("daily_arrivals", feed, merge_batch)


def maintain_latest_positions(feed: DataFrame, gold: Gold, runner: Runner) -> None:
    """Upsert each vehicle's latest position, ignoring reports timestamped after ``ingest_ts``."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        reports = pings.get_position_fixes(batch).filter("timestamp <= ingest_ts")
        existing = gold.latest_positions.read()
        candidates = reports.selectExpr(*tracks.POINT_COLUMNS).union(
            existing.drop("in_service")
        )
        latest = first_per_key(
            candidates.withColumn("age", -unix_micros(to_utc_instant("timestamp"))),
            keys=["vehicle_id"],
            order=["age", *tracks.REPORT_ORDER, "timestamp"],
        )
        gold.latest_positions.publish(
            latest.selectExpr("*", "trip_id IS NOT NULL AS in_service"),
            version=batch_id,
        )

    runner.for_each_batch("latest_positions", feed, merge_batch)
