"""Export observed journeys as a GTFS timetable.

Each GTFS file is a directory of CSV part files with headers, because the stop times are too large
for a single writer.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, date_format, expr, lit, to_date

from kerbline.functions import geo
from kerbline.plans.steps import Counts, report, run_concurrently
from kerbline.sources.files import Location
from kerbline.sources.scratch import scratch_tables
from kerbline.sources.tables import VersionedTableGroup
from kerbline.transit import tracks

# Schema of each exported file, using column names from the GTFS specification.
FILE_SCHEMAS = {
    "agency": "agency_id STRING, agency_name STRING, agency_url STRING, agency_timezone STRING",
    "routes": (
        "route_id BIGINT, agency_id STRING, route_short_name STRING, route_long_name STRING,"
        " route_type INT"
    ),
    "stops": "stop_id BIGINT, stop_name STRING, stop_lat DOUBLE, stop_lon DOUBLE",
    "trips": (
        "route_id BIGINT, service_id STRING, trip_id STRING, trip_headsign STRING, direction_id INT"
    ),
    "stop_times": (
        "trip_id STRING, arrival_time STRING, departure_time STRING, stop_id BIGINT,"
        " stop_sequence INT"
    ),
    "calendar_dates": "service_id STRING, date STRING, exception_type INT",
}
# (source file, foreign key column, referenced file)
FOREIGN_KEYS = (
    ("routes", "agency_id", "agency"),
    ("trips", "route_id", "routes"),
    ("trips", "service_id", "calendar_dates"),
    ("stop_times", "trip_id", "trips"),
    ("stop_times", "stop_id", "stops"),
)
OUTCOMES = ("exported", "unknown_trip", "unknown_route", "too_few_calls")

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RUN_KEY = ["vehicle_id", "run_no"]


@dataclass(frozen=True)
class Agency:
    name: str = "Observed service"
    url: str = "https://example.org/"


@dataclass(frozen=True)
class Feed:
    """Reader and writer for the files of one GTFS export."""

    location: Location

    def write(self, name: str, df: DataFrame) -> None:
        columns = (column.split()[0] for column in FILE_SCHEMAS[name].split(","))
        df.select(*columns).write.options(**_CSV_OPTIONS).csv(
            self._path(name), mode="overwrite"
        )

    def read(self, name: str) -> DataFrame:
        # Names may contain line breaks. Stop times have none, so their files can stay splittable.
        reader = self.location.spark.read.options(
            multiLine=name != "stop_times", **_CSV_OPTIONS
        )
        return reader.schema(FILE_SCHEMAS[name]).csv(self._path(name))

    def broken_references(self) -> DataFrame:
        """Return the ``reference`` and ``value`` of each foreign key violation."""
        violation_dfs = (
            self.read(source)
            .select(column)
            .distinct()
            .join(self.read(target), column, "left_anti")
            .selectExpr(
                f"'{source}.{column}' AS reference", f"string({column}) AS value"
            )
            for source, column, target in FOREIGN_KEYS
        )
        return reduce(DataFrame.union, violation_dfs)

    def timetable(self) -> DataFrame:
        """Return one row per stop call, with its journey's route and service date."""
        journeys = self.read("trips").join(self.read("calendar_dates"), "service_id")
        return (
            self.read("stop_times")
            .join(journeys, "trip_id")
            .selectExpr(
                "trip_id AS journey_id",
                "route_id",
                "to_date(date, 'yyyyMMdd') AS service_date",
                "stop_sequence",
                "stop_id",
                "arrival_time",
                "departure_time",
            )
        )

    def _path(self, name: str) -> str:
        return (self.location / f"{name}.txt").path


def export(
    trip_runs: DataFrame,
    detections: DataFrame,
    network: dict[str, DataFrame],
    exports: VersionedTableGroup[Feed],
    agency: Agency = Agency(),
) -> Counts:
    """Replace the export with runs that have a known trip and route and at least two stop calls.

    ``network`` holds the ``stops``, ``trips`` and ``routes``. A journey's service date is its UTC
    start date. The previous export is replaced only if the new one passes the referential
    integrity check. Returns the number of runs for each of the ``OUTCOMES``.
    """
    spark = trip_runs.sparkSession
    outcome_sql = """CASE WHEN route_id IS NULL THEN 'unknown_trip'
        WHEN is_listed IS NULL THEN 'unknown_route'
        WHEN has_second_call IS NULL THEN 'too_few_calls' ELSE 'exported' END AS outcome"""
    with scratch_tables(spark) as store, exports.replacing() as feed:
        runs = store(trip_runs.drop("route_id"))
        stop_calls = store(tracks.build_stop_calls(runs, detections))
        second_calls = stop_calls.filter("call_no = 2").selectExpr(
            *_RUN_KEY, "true AS has_second_call"
        )
        classified_runs = store(
            runs.join(network["trips"], "trip_id", "left")
            .join(
                network["routes"].selectExpr("route_id", "true AS is_listed"),
                "route_id",
                "left",
            )
            .join(second_calls, _RUN_KEY, "left")
            .selectExpr("*", outcome_sql)
        )
        tables = _build_feed_tables(
            classified_runs.filter("outcome = 'exported'"), stop_calls, network, agency
        )
        run_concurrently(
            spark,
            **{name: partial(feed.write, name, tables[name]) for name in FILE_SCHEMAS},
        )
        if violations := feed.broken_references().take(10):
            raise RuntimeError(
                f"the export holds references that do not resolve: {violations}"
            )
        counts = dict(classified_runs.groupBy("outcome").count().collect())
    return report("timetable export", {name: counts.get(name, 0) for name in OUTCOMES})


def _build_feed_tables(
    runs: DataFrame,
    stop_calls: DataFrame,
    network: dict[str, DataFrame],
    agency: Agency,
) -> dict[str, DataFrame]:
    journeys = runs.withColumns(
        {
            "trip_id": concat_ws("-", *_RUN_KEY),
            "service_id": date_format(to_date("started_at"), "yyyyMMdd"),
        }
    )
    stop_times = stop_calls.join(journeys, _RUN_KEY).withColumns(
        {
            "stop_sequence": col("call_no"),
            "arrival_time": _format_gtfs_time("arrived_at"),
            "departure_time": _format_gtfs_time("departed_at"),
        }
    )
    agency_fields = {
        "id": "1",
        "name": agency.name,
        "url": agency.url,
        "timezone": "Etc/UTC",
    }
    agency_cols = {
        f"agency_{field}": lit(value) for field, value in agency_fields.items()
    }
    service_dates = journeys.select("service_id").distinct()
    return {
        "agency": runs.sparkSession.range(1, numPartitions=1).withColumns(agency_cols),
        "routes": network["routes"].withColumns(agency_cols),
        "stops": network["stops"].filter(geo.is_valid(geo.STOP)),
        "trips": journeys,
        "stop_times": stop_times,
        "calendar_dates": service_dates.selectExpr(
            "*", "service_id AS date", "1 AS exception_type"
        ),
    }


def _format_gtfs_time(time_col: str) -> Column:
    """Format a timestamp as HH:MM:SS since the start of the service date. Hours may exceed 23."""
    hours_sql = f"datediff(date({time_col}), date(started_at)) * 24 + hour({time_col})"
    return expr(
        f"format_string('%02d:%02d:%02d', {hours_sql}, minute({time_col}), second({time_col}))"
    )
