"""Shared inputs for the queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbline.sources.inputs import read_input
from kerbline.sources.lake import Lake
from kerbline.sources.scratch import new_scratch_path
from kerbline.transit import arrivals, network, speed, tracks


@dataclass(frozen=True)
class Dataset:
    """A directory of input tables and the facts derived from them, all evaluated lazily."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, table_name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, table_name)

    def trip_stops(self) -> DataFrame:
        return network.trip_stops(self["stop_times"], self["stops"])

    def speed_fact(self) -> DataFrame:
        return speed.speed_fact(self["vehicle_pings"]).drop("ping_time")

    def valid_readings(self) -> DataFrame:
        return speed.valid_readings(self.speed_fact())

    def detections(self) -> DataFrame:
        return arrivals.detections(self["vehicle_pings"], self.trip_stops())

    def arrivals(self) -> DataFrame:
        return arrivals.stop_arrivals(self["vehicle_pings"], self.trip_stops())

    def track_points(self) -> DataFrame:
        return tracks.track_points(self["vehicle_pings"])


def create_empty_lake(spark: SparkSession) -> Lake:
    """A lake in a new folder under ``spark.checkpoint.dir``."""
    return Lake(new_scratch_path(spark, "lake"))
