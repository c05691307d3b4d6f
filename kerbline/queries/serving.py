"""Queries that answer logged requests to the three read endpoints from stored gold tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.queries.dataset import Dataset, create_empty_lake
from kerbline.transit import service, serving, speed, timetable


def serve_infer_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each timetable request, return the route's inferred times per stop name."""
    data = Dataset(spark, data_dir)
    table = create_empty_lake(spark).gold.schedule
    table.overwrite(timetable.infer(data.arrivals(), data["stops"]))
    return serving.answer_timetable_requests(data["api_requests"], table.read())


def serve_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each arrivals request, return the route's daily arrivals and mean headway per stop."""
    data = Dataset(spark, data_dir)
    table = create_empty_lake(spark).gold.arrivals_daily
    table.overwrite(serving.with_headway(service.daily_arrivals(data.arrivals())))
    return serving.answer_arrivals_requests(data["api_requests"], table.read())


def serve_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each speed request, return the route's mean, minimum and maximum speed per hour."""
    data = Dataset(spark, data_dir)
    table = create_empty_lake(spark).gold.speed_hourly
    table.overwrite(serving.with_reading_count(speed.hourly_speed(data.speed_fact())))
    return serving.answer_speed_requests(data["api_requests"], table.read())
