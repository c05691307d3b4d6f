"""Queries for feed ingestion, bronze parsing and data quality checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans import landing, validation
from kerbline.queries.dataset import Dataset, create_empty_lake
from kerbline.sources.inputs import read_input
from kerbline.transit import parsing, quality, responses

RUN_DATE = date(2025, 11, 5)


def land_vehicle_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the vehicle polls in bronze and return one row per element of each valid poll."""
    bronze = create_empty_lake(spark).bronze
    landing.land_vehicles(read_input(spark, data_dir, "vehicle_polls"), bronze)
    return bronze.vehicles.read()


def refresh_reference_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the network refreshes and return the four bronze tables of the latest complete one."""
    bronze = create_empty_lake(spark).bronze
    landing.refresh_network(read_input(spark, data_dir, "reference_polls"), bronze)
    return bronze.network.read()


def bronze_parse_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every bronze vehicle row into typed ping columns."""
    return parsing.parse_pings(read_input(spark, data_dir, "bronze_vehicles")).drop(
        "raw_json"
    )


def bronze_parse_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Parse the pings in the nightly job's ingest window for ``run_date``."""
    raw_pings = parsing.filter_ingest_window(
        read_input(spark, data_dir, "bronze_vehicles"), run_date
    )
    return parsing.parse_pings(raw_pings).drop("raw_json")


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle feed's fields and JSON types per day, flagging new ones."""
    return parsing.schema_drift(read_input(spark, data_dir, "bronze_vehicles"))


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the bronze pings and return the quarantined rows with their raw JSON and reason."""
    silver = create_empty_lake(spark).silver
    validation.quarantine_pings(read_input(spark, data_dir, "bronze_vehicles"), silver)
    quarantined = validation.read_rejected(silver.checked_pings)
    return quarantined.select("raw_json", "ingest_ts", "ingest_date", "reason")


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown trips, routes and stops, and invalid stops, with the rows each affects."""
    data = Dataset(spark, data_dir)
    return quality.check_referential_integrity(
        data["vehicle_pings"],
        data["stop_times"],
        data["stops"],
        data["trips"],
        data["routes"],
    )


def polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find poller outages longer than one minute."""
    return responses.polling_gaps(read_input(spark, data_dir, "vehicle_polls"))


def ingest_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate, late and misdated pings per ingest date."""
    return quality.summarize_lateness(read_input(spark, data_dir, "vehicle_pings"))


def data_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles tracked, stops monitored and arrivals detected per date."""
    data = Dataset(spark, data_dir)
    return quality.daily_health(data.speed_fact(), data.arrivals())
