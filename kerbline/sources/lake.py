"""The layout of the lake: raw bronze, cleaned silver and aggregated gold."""

from kerbline.sources.files import Location
from kerbline.sources.inputs import INGEST_FIELDS, PING_SCHEMA, SCHEMAS
from kerbline.sources.tables import (
    VersionedTableGroup,
    CompletionLog,
    SideTable,
    Table,
    VersionedTable,
)

_STOP_CALL_FIELDS = (
    "vehicle_id BIGINT, route_id BIGINT, trip_id STRING, stop_id BIGINT, stop_name STRING,"
    " stop_sequence INT"
)
_ARRIVAL_FIELDS = f"{_STOP_CALL_FIELDS}, arrival_timestamp TIMESTAMP_NTZ, hour INT, date_key DATE, distance_m DOUBLE"

DIMENSION_FEEDS = ("stops", "trips", "stop_times")
SPEED_FACT_SCHEMA = (
    "vehicle_id BIGINT, route_id BIGINT, trip_id STRING, latitude DOUBLE, longitude DOUBLE,"
    " speed INT, timestamp TIMESTAMP_NTZ, hour INT, date_key DATE"
)
ARRIVAL_FACT_SCHEMA = f"{_ARRIVAL_FIELDS}, prev_arrival TIMESTAMP_NTZ"
HOURLY_SPEED_SCHEMA = (
    "route_id BIGINT, hour INT, date_key DATE, day_of_week INT, month INT, avg_speed DECIMAL(4,1),"
    " is_weekend INT, sample_count BIGINT, min_speed INT, max_speed INT"
)


class Bronze:
    """Raw feed elements and rejected responses."""

    def __init__(self, root: Location):
        self.vehicles = Table(
            root / "vehicles",
            f"poll_id BIGINT, position INT, raw_json STRING, vehicle_id BIGINT, {INGEST_FIELDS}",
            partition_by=("ingest_date",),
        )
        self.rejected_polls = Table(
            root / "rejected_polls", f"{SCHEMAS['vehicle_polls']}, reason STRING"
        )
        self.poll_buffer = VersionedTable(
            root / "poll_buffer",
            "run_id BIGINT, poll_id BIGINT, polled_at TIMESTAMP_NTZ, elements ARRAY<STRING>,"
            " place BIGINT",
        )
        self.flushes = Table(
            root / "flushes",
            "run_id BIGINT, flush_no INT, polls INT, row_count BIGINT,"
            f" first_polled_at TIMESTAMP_NTZ, {INGEST_FIELDS}, poll_ids ARRAY<BIGINT>, batch_id BIGINT",
            partition_by=("ingest_date",),
        )
        # Partitioned by network feed. The feeds are versioned together to keep them consistent.
        self.network = VersionedTable(
            root / "network",
            f"feed STRING, position INT, refresh_id BIGINT, raw_json STRING, {INGEST_FIELDS}",
            partition_by=("feed", "ingest_date"),
        )
        self.rejected_network_polls = Table(
            root / "rejected_network_polls",
            f"{SCHEMAS['reference_polls']}, reason STRING",
        )
        # File names are untrusted web input, so they are used as table keys rather than paths.
        self.timetable_files = VersionedTable(
            root / "timetable_files",
            "site STRING, file_name STRING, route_url STRING, file_url STRING, file_id BIGINT,"
            " file_bytes BINARY",
            sort_by=("site", "file_name"),
        )


class Facts:
    """One version of the fact tables, partitioned by the ping's event date."""

    def __init__(self, root: Location):
        # ping_time is part of the deduplication key; load_id is the first load containing the ping.
        self.speed = Table(
            root / "fact_vehicle_speed",
            f"{SPEED_FACT_SCHEMA}, ping_time STRING, load_id BIGINT",
            partition_by=("date_key",),
        )
        # Stored in the speed fact's directory, so a rebuild resets the load log with the data.
        self.loads = CompletionLog(self.speed.location / "_loads")
        self.contacts = Table(
            root / "stop_contacts",
            f"{_STOP_CALL_FIELDS}, detected_at TIMESTAMP_NTZ, distance_m DOUBLE, last_seen TIMESTAMP_NTZ,"
            " date_key DATE",
            partition_by=("date_key",),
        )
        # Last-seen times per vehicle, stop and month: for each date (days), the first date
        # (opening) and the last date (closing).
        self.contact_months = Table(
            root / "contact_months",
            "vehicle_id BIGINT, stop_id BIGINT, opening TIMESTAMP_NTZ, closing TIMESTAMP_NTZ,"
            " days ARRAY<TIMESTAMP_NTZ>, month DATE",
            partition_by=("month",),
        )
        self.arrivals = Table(
            root / "fact_stop_arrival", ARRIVAL_FACT_SCHEMA, partition_by=("date_key",)
        )


def _dimension_tables(root: Location) -> dict[str, Table]:
    return {
        feed: Table(root / f"dim_{feed}", SCHEMAS[feed]) for feed in DIMENSION_FEEDS
    }


class Silver:
    """Typed dimensions and facts. Loads add to the current facts; rebuilds create a new version."""

    def __init__(self, root: Location):
        self.dimensions = VersionedTableGroup(root / "dimensions", _dimension_tables)
        self.inferred_dimensions = VersionedTableGroup(
            root / "inferred_dimensions",
            lambda version_root: {
                feed: version_root / f"dim_{feed}" for feed in DIMENSION_FEEDS
            },
        )
        self.facts = VersionedTableGroup(root / "facts", Facts)
        self.stop_history = VersionedTable(
            root / "stop_history",
            "stop_id BIGINT, version INT, stop_name STRING, stop_lat DOUBLE, stop_lon DOUBLE,"
            " valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, ended_by STRING",
        )
        self.malformed_pings = SideTable(
            root / "malformed_pings", SCHEMAS["bronze_vehicles"]
        )
        # These two tables each have an accepted and a rejected partition, written in one pass.
        self.checked_pings = VersionedTable(
            root / "checked_pings",
            f"{SCHEMAS['vehicle_pings']}, raw_json STRING, reason STRING, outcome STRING",
            partition_by=("outcome",),
        )
        self.checked_readings = VersionedTable(
            root / "checked_readings",
            f"{SPEED_FACT_SCHEMA}, reason STRING, outcome STRING",
            partition_by=("outcome",),
        )

    @property
    def speed(self) -> Table:
        return self.facts.current().speed

    @property
    def arrivals(self) -> Table:
        return self.facts.current().arrivals


class ServingTables:
    """One version of the serving tables, sorted by route because every lookup filters on it."""

    def __init__(self, root: Location):
        self.speed_hourly = Table(
            root / "agg_speed_hourly",
            f"{HOURLY_SPEED_SCHEMA}, reading_count BIGINT",
            partition_by=("date_key",),
            sort_by=("route_id",),
        )
        self.arrivals_daily = Table(
            root / "agg_arrivals_daily",
            "stop_id BIGINT, route_id BIGINT, arrival_date DATE, actual_arrivals BIGINT,"
            " vehicles_serving BIGINT, first_arrival TIMESTAMP_NTZ, last_arrival TIMESTAMP_NTZ,"
            " date_key DATE, avg_headway_minutes DOUBLE",
            partition_by=("arrival_date",),
            sort_by=("route_id",),
        )
        self.schedule = Table(
            root / "inferred_schedule",
            "route_id BIGINT, stop_id BIGINT, stop_name STRING, trip_sequence INT, is_weekend INT,"
            " avg_arrival_time STRING, sample_count BIGINT, stddev_minutes DOUBLE",
            sort_by=("route_id", "stop_id", "is_weekend", "trip_sequence"),
        )
        self.tables = (self.speed_hourly, self.arrivals_daily, self.schedule)


class Gold:
    """Aggregate tables. The three serving tables are replaced together."""

    def __init__(self, root: Location):
        self.served = VersionedTableGroup(root / "served", ServingTables)
        self.attempts = CompletionLog(root / "served" / "_attempts")
        # Hourly speeds stored as running sums, so each load can be merged in incrementally.
        self.merged_speed_hourly = Table(
            root / "merged_speed_hourly",
            "route_id BIGINT, hour INT, date_key DATE, speed_sum BIGINT, speed_count BIGINT,"
            " sample_count BIGINT, min_speed INT, max_speed INT, loads ARRAY<BIGINT>,"
            " avg_speed DECIMAL(4,1)",
            partition_by=("date_key",),
            sort_by=("route_id",),
        )
        self.loads = CompletionLog(self.merged_speed_hourly.location / "_loads")
        self.stop_days = VersionedTable(
            root / "stop_days",
            "stop_id BIGINT, date_key DATE, arrivals BIGINT, vehicles BINARY",
            partition_by=("date_key",),
        )
        self.latest_positions = VersionedTable(
            root / "latest_positions",
            "vehicle_id BIGINT, timestamp TIMESTAMP_NTZ, route_id BIGINT, trip_id STRING,"
            " latitude DOUBLE, longitude DOUBLE, speed INT, in_service BOOLEAN",
        )

    @property
    def speed_hourly(self) -> Table:
        return self.served.current().speed_hourly

    @property
    def arrivals_daily(self) -> Table:
        return self.served.current().arrivals_daily

    @property
    def schedule(self) -> Table:
        return self.served.current().schedule


class Live:
    """Append-only sinks of the low-latency streams. Unlike silver, covers on-time pings only."""

    def __init__(self, root: Location):
        self.clean_pings = Table(
            root / "clean_pings", f"{PING_SCHEMA}, load_id BIGINT", ("load_id",)
        )
        self.untimely_pings = SideTable(
            root / "untimely_pings", SCHEMAS["vehicle_pings"]
        )
        self.arrivals = Table(root / "arrivals", _ARRIVAL_FIELDS)
        self.speed_hourly = Table(root / "speed_hourly", HOURLY_SPEED_SCHEMA)
        self.silence_alerts = Table(
            root / "silence_alerts",
            "vehicle_id BIGINT, last_seen TIMESTAMP_NTZ, alert_at TIMESTAMP_NTZ, trip_id STRING",
        )


class Lake:
    """All tables and stream checkpoints under one root. Layer locations can be overridden."""

    def __init__(
        self,
        root: Location,
        bronze: Location | None = None,
        silver: Location | None = None,
        gold: Location | None = None,
    ):
        self.root = root
        self.bronze = Bronze(bronze or root / "bronze")
        self.silver = Silver(silver or root / "silver")
        self.gold = Gold(gold or root / "gold")
        self.live = Live(root / "live")
        self.checkpoints = root / "checkpoints"
        self.job_log = Table(
            root / "job_log",
            "job STRING, due_at TIMESTAMP_NTZ, ran_at TIMESTAMP_NTZ, caught_up BOOLEAN,"
            " rows_written BIGINT, outcome STRING",
        )
