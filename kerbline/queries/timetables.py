"""Queries for inferred timetables and schedule adherence."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans import gtfs
from kerbline.queries.dataset import Dataset
from kerbline.sources.scratch import new_scratch_path
from kerbline.sources.tables import VersionedTableGroup
from kerbline.transit import service, timetable, tracks


def arrival_trip_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the arrivals within each route, stop and date."""
    return timetable.numbered_arrivals(Dataset(spark, data_dir).arrivals())


def inferred_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer weekday and weekend timetables by averaging the n-th arrival time across dates."""
    data = Dataset(spark, data_dir)
    return timetable.infer(data.arrivals(), data["stops"])


def schedule_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred timetable, flagging reliable entries."""
    return timetable.with_reliability(inferred_schedule(spark, data_dir))


def schedule_without_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the timetable, excluding each route's outlier days."""
    data = Dataset(spark, data_dir)
    return timetable.infer(service.filter_normal_days(data.arrivals()), data["stops"])


def schedule_by_service_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the timetable, assigning arrivals after midnight to the previous service day."""
    data = Dataset(spark, data_dir)
    return timetable.infer(
        data.arrivals(), data["stops"], timetable.SERVICE_DAY_START_HOUR, decimals=None
    )


def schedule_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the timetable, trimming outlier samples until every entry is stable."""
    return timetable.infer_trimmed(Dataset(spark, data_dir).arrivals())


def schedule_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival's deviation from the nearest time in its timetable."""
    return timetable.deviations(Dataset(spark, data_dir).arrivals())


def export_observed_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the observed trip runs as GTFS and read back their stop times."""
    data = Dataset(spark, data_dir)
    exports = VersionedTableGroup(new_scratch_path(spark, "gtfs"), gtfs.Feed)
    network = {name: data[name] for name in ("stops", "trips", "routes")}
    gtfs.export(
        tracks.split_into_runs(data.track_points()), data.detections(), network, exports
    )
    return exports.current().timetable()
