"""CLI command handlers. Each handler's docstring is used as its help text.

Return values are printed as JSON: row counts for jobs and query results for lookups.
"""

from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans import (
    compaction,
    gold,
    gtfs,
    harvest,
    inference,
    landing,
    operation,
    silver,
    stages,
    validation,
)
from kerbline.plans.steps import Counts
from kerbline.queries.catalogue import QUERIES
from kerbline.queries.dataset import Dataset
from kerbline.sources import saved_responses
from kerbline.sources.database import Database
from kerbline.sources.files import Location
from kerbline.sources.inputs import read_input
from kerbline.sources.lake import Lake
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import VersionedTableGroup, Table
from kerbline.streaming import appending, buffering, upkeep
from kerbline.streaming.feeds import FileFeed, stream_landed_pings
from kerbline.streaming.runner import Runner
from kerbline.transit import serving, tracks

STREAM_JOBS = (
    "land",
    "speed-fact",
    "clean-pings",
    "arrivals",
    "hourly-speed",
    "silence-alerts",
    "daily-arrivals",
    "latest-positions",
)


def land(spark: SparkSession, args: Namespace) -> Counts:
    """Append polled vehicle responses to bronze."""
    polls = _read_vehicle_polls(spark, args)
    if args.since:
        polls = polls.filter(f"polled_at >= TIMESTAMP_NTZ '{args.since}'")
    return landing.land_vehicles(polls, _open_lake(spark, args).bronze)


def refresh(spark: SparkSession, args: Namespace) -> Counts:
    """Replace the bronze network with the latest complete snapshot and update the stop history."""
    polls = _read_network_polls(spark, args)
    lake = _open_lake(spark, args)
    counts = landing.refresh_network(polls, lake.bronze)
    return counts | silver.merge_stop_history(polls, lake.silver)


def build_silver(spark: SparkSession, args: Namespace) -> Counts:
    """Load the day before the run date into silver, or rebuild silver from all of bronze."""
    lake = _open_lake(spark, args)
    if lake.bronze.network.version() is None:
        raise SystemExit("bronze holds no network yet; run the refresh command first")
    vehicles = lake.bronze.vehicles.read()
    network = lake.bronze.network.read()
    return silver.bronze_to_silver(
        vehicles, network, lake.silver, args.run_date, args.days, args.rebuild
    )


def infer_dimensions(spark: SparkSession, args: Namespace) -> Counts:
    """Write the network dimensions with inferred schemas that include every source field."""
    lake = _open_lake(spark, args)
    _require_tables(lake.bronze.network.current())
    return inference.build_inferred_dimensions(lake.bronze.network.read(), lake.silver)


def build_gold(spark: SparkSession, args: Namespace) -> Counts:
    """Overwrite the three gold tables from silver."""
    lake = _open_lake(spark, args)
    _require_tables(lake.silver.speed)
    return gold.silver_to_gold(lake.silver, lake.gold)


def publish(spark: SparkSession, args: Namespace) -> Counts:
    """Replace the gold tables in the database named by KERBLINE_DB_URL."""
    lake = _open_lake(spark, args)
    _require_tables(*lake.gold.served.current().tables)
    return gold.publish(lake.gold, _database(spark))


def run(spark: SparkSession, args: Namespace) -> Counts:
    """Run one or all stages from responses to gold. Reuse a run's name to resume it."""
    polls = _read_vehicle_polls(spark, args), _read_network_polls(spark, args)
    return stages.feeds_to_gold(*polls, _open_lake(spark, args), args.name, args.stage)


def operate(spark: SparkSession, args: Namespace) -> Counts:
    """Run the scheduled jobs that are due, catching up on missed runs."""
    polls = _read_vehicle_polls(spark, args), _read_network_polls(spark, args)
    lake = _open_lake(spark, args)
    database = Database.configured(spark)
    now = args.now or _utc_now()
    return operation.run_due_jobs(*polls, lake, args.since, now, database, args.zone)


def compact(spark: SparkSession, args: Namespace) -> Counts:
    """Compact small files in the bronze vehicles table."""
    table = _open_lake(spark, args).bronze.vehicles
    _require_tables(table)
    return compaction.compact(
        table, args.target_mb * 1024 * 1024, args.before or _utc_now().date()
    )


def quarantine(spark: SparkSession, args: Namespace) -> Counts:
    """Split landed pings into valid rows and quarantined rows with rejection reasons."""
    lake = _open_lake(spark, args)
    _require_tables(lake.bronze.vehicles)
    return validation.quarantine_pings(lake.bronze.vehicles.read(), lake.silver)


def harvest_files(spark: SparkSession, args: Namespace) -> Counts:
    """Store the timetable files crawled from operator sites."""
    pages, files = (
        read_input(spark, args.input, name) for name in ("site_pages", "site_files")
    )
    return harvest.store_timetable_files(pages, files, _open_lake(spark, args).bronze)


def export_gtfs(spark: SparkSession, args: Namespace) -> dict[str, int | str]:
    """Export observed journeys as a GTFS feed and report the output directory."""
    data = Dataset(spark, args.input)
    exports = VersionedTableGroup(Location(spark, args.output), gtfs.Feed)
    network = {name: data[name] for name in ("stops", "trips", "routes")}
    runs = tracks.split_into_runs(data.track_points())
    agency = gtfs.Agency(args.agency, args.agency_url)
    counts = gtfs.export(runs, data.detections(), network, exports, agency)
    return counts | {"folder": exports.current().location.path}


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until it catches up, or indefinitely if --every is set."""
    lake = _open_lake(spark, args)
    runner = Runner(lake.checkpoints, args.every)

    def read_stream(table: str = "vehicle_pings", in_order: bool = True) -> DataFrame:
        if args.inbox:
            return FileFeed(Location(spark, args.inbox), table).stream()
        if table == "vehicle_pings":
            _require_tables(lake.bronze.vehicles)
            return stream_landed_pings(lake.bronze, in_order)
        if not args.responses:
            raise SystemExit("the land job needs --inbox or --responses")
        return saved_responses.stream_vehicle_polls(spark, args.responses)

    match args.job:
        case "land":
            buffering.land_buffered_polls(
                read_stream("vehicle_polls"), lake.bronze, runner
            )
        case "speed-fact":
            _require_tables(lake.bronze.vehicles)
            upkeep.maintain_speed_fact(
                lake.bronze.vehicles.stream(), lake.silver, runner
            )
        case "clean-pings":
            appending.append_clean_pings(read_stream(), lake.live, runner)
        case "arrivals":
            appending.append_arrivals(
                read_stream(), _network_snapshot(lake), lake.live, runner
            )
        case "hourly-speed":
            appending.append_hourly_speed(read_stream(), lake.live, runner)
        case "silence-alerts":
            appending.append_silence_alerts(read_stream(), lake.live, runner)
        case "daily-arrivals":
            pings = read_stream(in_order=False)
            trip_stops = _network_snapshot(lake)
            upkeep.maintain_daily_arrivals(
                pings, trip_stops, lake.silver, lake.gold, runner
            )
        case "latest-positions":
            upkeep.maintain_latest_positions(
                read_stream(in_order=False), lake.gold, runner
            )
    runner.wait()


def close_feed(spark: SparkSession, args: Namespace) -> None:
    """Signal an inbox's jobs to flush buffered results. This ends the feed for the live tables."""
    FileFeed(Location(spark, args.inbox), "vehicle_pings").close()


def timetable(spark: SparkSession, args: Namespace) -> dict[str, list[str]]:
    """Look up a route's inferred times per stop name."""
    schedule = _read_serving_table(spark, args, _open_lake(spark, args).gold.schedule)
    return dict(
        serving.timetable_of_route(schedule, args.route, args.weekend).collect()
    )


def arrivals(spark: SparkSession, args: Namespace) -> list[dict]:
    """Look up a route's daily arrivals, vehicles and mean headway per stop."""
    daily = _read_serving_table(
        spark, args, _open_lake(spark, args).gold.arrivals_daily
    )
    return _collect_records(
        serving.arrivals_of_route(daily, args.route, args.date_from, args.date_to)
    )


def speed(spark: SparkSession, args: Namespace) -> list[dict]:
    """Look up a route's mean, lowest and highest speed per hour."""
    hourly = _read_serving_table(spark, args, _open_lake(spark, args).gold.speed_hourly)
    return _collect_records(
        serving.speed_of_route(hourly, args.route, args.date_from, args.date_to)
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on the input tables and write the result or show its first rows."""
    result = QUERIES[args.name](spark, args.input)
    if args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        result.show(truncate=False)


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    layer_paths = {name: getattr(args, name) for name in ("bronze", "silver", "gold")}
    overrides = {
        name: Location(spark, path) for name, path in layer_paths.items() if path
    }
    return Lake(Location(spark, args.lake), **overrides)


def _require_tables(*tables: Table) -> None:
    """Exit if a table is missing, so a mistyped path cannot overwrite results with empty data."""
    for table in tables:
        if not table.location.exists():
            raise SystemExit(f"there is no table at {table.location.path}")


def _read_vehicle_polls(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.responses:
        return saved_responses.vehicle_polls(spark, args.responses)
    return read_input(spark, args.input, "vehicle_polls")


def _read_network_polls(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.responses:
        return saved_responses.read_network_polls(spark, args.responses)
    return read_input(spark, args.input, "reference_polls")


def _network_snapshot(lake: Lake) -> DataFrame:
    """Snapshot trip stops to isolate a long-running stream from the nightly dimension overwrite."""
    _require_tables(*lake.silver.dimensions.current().values())
    return materialize(silver.read_trip_stops(lake.silver))


def _database(spark: SparkSession) -> Database:
    database = Database.configured(spark)
    if database is None:
        raise SystemExit("set KERBLINE_DB_URL or spark.kerbline.db.url")
    return database


def _read_serving_table(
    spark: SparkSession, args: Namespace, table: Table
) -> DataFrame:
    if args.database:
        return _database(spark).read(table.name)
    _require_tables(table)
    return table.read()


def _collect_records(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
