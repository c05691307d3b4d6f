"""Queries that run the streaming jobs over a stored table until all its rows are processed.

Where order matters, the table is first written as an ordered backlog, which the job processes in
a single run of bounded micro-batches.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbline.queries.dataset import Dataset, create_empty_lake
from kerbline.sources.inputs import read_input, stream_input
from kerbline.sources.lake import Lake
from kerbline.sources.scratch import materialize, scratch_folder
from kerbline.streaming import appending, buffering, upkeep
from kerbline.streaming.feeds import FileFeed
from kerbline.streaming.runner import Runner


def stream_buffered_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the polls in batches of 24 and return one row per flush."""
    lake = create_empty_lake(spark)
    with _replay(lake, data_dir, "vehicle_polls") as (stream, runner):
        buffering.land_buffered_polls(stream, lake.bronze, runner)
    return lake.bronze.flushes.read().drop("poll_ids", "batch_id")


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the speed fact table from bronze JSON and return it."""
    lake = create_empty_lake(spark)
    runner = Runner(lake.checkpoints)
    upkeep.maintain_speed_fact(
        stream_input(spark, data_dir, "bronze_vehicles"), lake.silver, runner
    )
    runner.wait()
    return lake.silver.speed.read().drop("ping_time", "load_id")


def stream_vehicles_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on-time pings and route untimely ones to a side table."""
    lake = create_empty_lake(spark)
    with _replay(lake, data_dir) as (stream, runner):
        appending.append_clean_pings(stream, lake.live, runner)
    return lake.live.clean_pings.read().drop("load_id")


def stream_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stop arrivals from on-time pings."""
    lake = create_empty_lake(spark)
    trip_stops = materialize(Dataset(spark, data_dir).trip_stops())
    with _replay(lake, data_dir) as (stream, runner):
        appending.append_arrivals(stream, trip_stops, lake.live, runner)
    return lake.live.arrivals.read()


def stream_speed_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time pings into hourly route speeds."""
    lake = create_empty_lake(spark)
    with _replay(lake, data_dir) as (stream, runner):
        appending.append_hourly_speed(stream, lake.live, runner)
    return lake.live.speed_hourly.read().drop("min_speed", "max_speed")


def stream_silent_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever an in-service vehicle stops reporting for over five minutes."""
    lake = create_empty_lake(spark)
    with _replay(lake, data_dir) as (stream, runner):
        appending.append_silence_alerts(stream, lake.live, runner)
    return lake.live.silence_alerts.read()


def stream_arrivals_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update and return the daily arrival statistics, including late pings."""
    lake = create_empty_lake(spark)
    trip_stops = materialize(Dataset(spark, data_dir).trip_stops())
    with _replay(lake, data_dir) as (stream, runner):
        upkeep.maintain_daily_arrivals(
            stream, trip_stops, lake.silver, lake.gold, runner
        )
    return lake.gold.arrivals_daily.read().drop("date_key", "avg_headway_minutes")


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each vehicle's latest reported position and return the resulting table."""
    lake = create_empty_lake(spark)
    runner = Runner(lake.checkpoints)
    upkeep.maintain_latest_positions(
        stream_input(spark, data_dir, "vehicle_pings"), lake.gold, runner
    )
    runner.wait()
    return lake.gold.latest_positions.read()


@contextmanager
def _replay(
    lake: Lake, data_dir: str, table_name: str = "vehicle_pings"
) -> Iterator[tuple[DataFrame, Runner]]:
    """Yield a table as a finite stream along with a runner, then wait for its jobs to finish."""
    spark = lake.root.spark
    runner = Runner(
        lake.checkpoints, state_partitions=spark.sparkContext.defaultParallelism
    )
    with scratch_folder(spark) as scratch_dir:
        feed = FileFeed(scratch_dir, table_name)
        feed.deliver(read_input(spark, data_dir, table_name))
        feed.close()
        yield feed.stream(), runner
        runner.wait()
