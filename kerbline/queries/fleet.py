"""Queries for vehicle tracks, trip runs and positions relative to the network."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans.steps import run_concurrently
from kerbline.queries.dataset import Dataset
from kerbline.sources.scratch import materialize
from kerbline.transit import arrivals, network, places, service, tracks


def vehicle_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's track with point-to-point distances, flagging position jumps."""
    return tracks.with_steps(Dataset(spark, data_dir).track_points())


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kilometres and hours in service per vehicle and date."""
    return tracks.daily_distance(vehicle_tracks(spark, data_dir))


def trip_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split vehicle tracks into individual trip runs."""
    return tracks.split_into_runs(Dataset(spark, data_dir).track_points())


def peak_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently running vehicles per route and date."""
    return tracks.peak_fleet(materialize(trip_runs(spark, data_dir)))


def stop_detection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each trip's runs that were detected at each of its stops."""
    data = Dataset(spark, data_dir)
    runs = materialize(trip_runs(spark, data_dir))
    return tracks.detection_coverage(runs, data.detections(), data["stop_times"])


def nearest_trip_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each track point to the nearest stop on its trip."""
    data = Dataset(spark, data_dir)
    return places.nearest_trip_stop(data.track_points(), data.trip_stops())


def missed_stop_passings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits to a stop that fell between two reports, each with its estimated time."""
    data = Dataset(spark, data_dir)
    raw_detections = arrivals.find_raw_detections(
        data["vehicle_pings"], data.trip_stops()
    )
    return places.find_missed_passings(
        data.track_points(), raw_detections, data.trip_stops()
    )


def off_duty_nearest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position of a vehicle without a trip, with the nearest stop within 500 m."""
    data = Dataset(spark, data_dir)
    return places.off_duty_locations(data["vehicle_pings"], data["stops"])


def off_route_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find track points more than 100 m from their trip's polyline."""
    data = Dataset(spark, data_dir)
    return places.find_off_route_points(
        data.track_points(), network.build_legs(data["stop_times"], data["stops"])
    )


def stop_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby stops into interchange areas and count their arrivals."""
    data = Dataset(spark, data_dir)
    # Clustering runs many small jobs, which leaves capacity to scan the pings concurrently.
    results = run_concurrently(
        spark,
        areas=lambda: materialize(places.interchange_areas(data["stops"])),
        route_calls=lambda: materialize(service.count_route_arrivals(data.arrivals())),
    )
    return places.area_totals(**results)


def unlisted_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations away from any listed stop where vehicles are repeatedly stationary."""
    data = Dataset(spark, data_dir)
    return places.unlisted_halts(data.track_points(), data["stops"])
