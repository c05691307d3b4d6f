"""Queries for stop arrivals, service frequency and regularity."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.queries.dataset import Dataset, create_empty_lake
from kerbline.sources.inputs import read_input
from kerbline.transit import arrivals, network, service, travel


def stop_times_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stop times to one row per trip and stop."""
    return network.deduplicate_stop_times(read_input(spark, data_dir, "stop_times"))


def stop_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every clean ping within 20 m of a stop on its trip."""
    return Dataset(spark, data_dir).detections()


def fact_stop_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first detection of each vehicle visit to a stop."""
    return Dataset(spark, data_dir).arrivals()


def arrival_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize detections into stop visits, each with its start, end and duration."""
    return arrivals.summarize_visits(Dataset(spark, data_dir).detections())


def arrival_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily arrivals per route at 20 and 30 m, with and without unchanged positions."""
    data = Dataset(spark, data_dir)
    return arrivals.compare_rules(data["vehicle_pings"], data.trip_stops())


def agg_arrivals_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival and vehicle counts and the first and last arrival per stop, route and date."""
    return service.daily_arrivals(Dataset(spark, data_dir).arrivals())


def arrivals_headway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headway statistics and the expected wait per route, stop and date."""
    return service.headway_statistics(Dataset(spark, data_dir).arrivals())


def approx_headway_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate headway percentiles per route, for weekdays and weekends."""
    return service.headway_percentiles(Dataset(spark, data_dir).arrivals())


def approx_vehicles_per_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches per stop and merge them into weekly and monthly distinct vehicles."""
    table = create_empty_lake(spark).gold.stop_days
    table.overwrite(service.stop_day_summaries(Dataset(spark, data_dir).arrivals()))
    return service.vehicles_per_period(table.read())


def arrivals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up arrival counts by vehicle type, route and direction, with a network total."""
    data = Dataset(spark, data_dir)
    return service.rollup(data.arrivals(), data["trips"], data["routes"])


def route_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in speed and service volume per route."""
    data = Dataset(spark, data_dir)
    return service.monthly_trend(data.valid_readings(), data.arrivals())


def outlier_service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's service days, flagging outliers by arrival count."""
    return service.service_days(Dataset(spark, data_dir).arrivals())


def vehicle_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that reach a stop just after another vehicle on the same trip."""
    return service.detect_bunching(Dataset(spark, data_dir).arrivals())


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wait times for transfers between routes at a shared stop."""
    return service.transfer_waits(Dataset(spark, data_dir).arrivals())


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return travel times between consecutive stops."""
    data = Dataset(spark, data_dir)
    return travel.segment_times(travel.build_hops(data.arrivals(), data["stop_times"]))


def fastest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest in-vehicle time from the busiest stop to every reachable stop."""
    data = Dataset(spark, data_dir)
    return travel.fastest_from_hub(data.arrivals(), data["stop_times"])
