"""Queries for clean pings, the speed fact table and traffic statistics."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans import validation
from kerbline.queries.dataset import Dataset, create_empty_lake
from kerbline.sources.inputs import read_input
from kerbline.transit import pings, speed


def vehicles_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated pings of in-service vehicles."""
    return pings.deduplicate_in_service(read_input(spark, data_dir, "vehicle_pings"))


def operating_hours_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean pings with an event time between 06:00 and 01:00."""
    return pings.filter_operating_hours(read_input(spark, data_dir, "vehicle_pings"))


def position_change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean pings where the vehicle's position changed."""
    return pings.position_changes(read_input(spark, data_dir, "vehicle_pings"))


def fact_vehicle_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per clean ping, with its hour and date."""
    return Dataset(spark, data_dir).speed_fact()


def fact_vehicle_speed_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected readings to separate partitions and return the accepted ones."""
    silver = create_empty_lake(spark).silver
    validation.validate_readings(read_input(spark, data_dir, "vehicle_pings"), silver)
    return validation.read_accepted(silver.checked_readings)


def agg_speed_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean speed per route and hour, with calendar columns."""
    return speed_hourly_extended(spark, data_dir).drop("min_speed", "max_speed")


def speed_hourly_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum speed per route and hour."""
    return speed.hourly_speed(Dataset(spark, data_dir).speed_fact())


def speed_hourly_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly route speeds in the service's local time zone."""
    return speed.hourly_speed_in_zone(Dataset(spark, data_dir).speed_fact())


def route_congestion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's hourly speed profile for weekdays and weekends."""
    return speed.congestion_profile(Dataset(spark, data_dir).valid_readings())


def congestion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed by grid cell and hour of day."""
    return speed.congestion_grid(Dataset(spark, data_dir).valid_readings())


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slow, typical and free-flow moving speed percentiles per route and hour of day."""
    return speed.moving_speed_percentiles(Dataset(spark, data_dir).valid_readings())
