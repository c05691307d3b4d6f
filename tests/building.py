"""Factories for small test inputs."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.functions.geo import METRES_PER_DEGREE
from kerbline.sources.inputs import SCHEMAS
from kerbline.transit import network

# Three stops, 500 m apart from south to north. Trips A and B serve all three; C only the last.
LONGITUDE = 28.8


def latitude_at(metres_north: float) -> float:
    return 47 + metres_north / METRES_PER_DEGREE


STOPS = [(n + 1, f"Stop {n + 1}", latitude_at(500 * n), LONGITUDE) for n in range(3)]
STOP_TIMES = [(trip, stop, stop) for trip in "AB" for stop in (1, 2, 3)] + [("C", 3, 1)]


def at(text: str) -> datetime:
    """Parse HH:MM[:SS] with an optional date prefix, defaulting to Monday 2025-11-03."""
    return datetime.fromisoformat(text if "-" in text else f"2025-11-03 {text}")


def make_ping(
    time: str, metres: float = 0, received: str | None = None, **overrides
) -> dict:
    """Build a ping for vehicle 1 on trip A, ``metres`` north of the first stop."""
    ingest_ts = at(received) if received else at(time) + timedelta(minutes=1)
    return {
        "id": 1,
        "route_id": 8,
        "trip_id": "A",
        "latitude": latitude_at(metres),
        "longitude": LONGITUDE,
        "speed": 20,
        "ping_time": at(time).isoformat() + "Z",
        "ingest_ts": ingest_ts,
        "ingest_date": ingest_ts.date(),
    } | overrides


def to_feed_payload(row: dict) -> dict:
    """Convert a ping to the feed's payload format."""
    fields = ("id", "route_id", "trip_id", "latitude", "longitude", "speed")
    return {name: row[name] for name in fields} | {"timestamp": row["ping_time"]}


def landed(row: dict) -> tuple:
    return json.dumps(to_feed_payload(row)), row["ingest_ts"], row["ingest_date"]


def make_network_feeds(
    stops=STOPS, stop_times=STOP_TIMES, trips=(), routes=()
) -> dict[str, list[dict]]:
    """Build the records of the four network feeds, keyed by feed name."""
    feed_rows = {
        "stops": stops,
        "stop_times": stop_times,
        "trips": trips,
        "routes": routes,
    }
    return {
        feed: make_arrow_table(SCHEMAS[feed], rows).to_pylist()
        for feed, rows in feed_rows.items()
    }


def make_refresh(refresh_id: int, time: str, **feed_rows) -> list[dict]:
    """Build the four successful feed responses for one refresh."""
    return [
        {
            "poll_id": 10 * refresh_id + index,
            "refresh_id": refresh_id,
            "feed": feed,
            "polled_at": at(time) + timedelta(seconds=index),
            "http_status": 200,
            "body": json.dumps(elements, ensure_ascii=False),
        }
        for index, (feed, elements) in enumerate(
            make_network_feeds(**feed_rows).items()
        )
    ]


def make_bronze_network(**feed_rows) -> list[tuple]:
    return [
        (feed, json.dumps(element), at("01:00"), at("01:00").date())
        for feed, elements in make_network_feeds(**feed_rows).items()
        for element in elements
    ]


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame; ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def trip_stops(spark: SparkSession, stop_times=STOP_TIMES, stops=STOPS) -> DataFrame:
    return network.trip_stops(
        make_df(spark, "stop_times", stop_times), make_df(spark, "stops", stops)
    )


def write_inputs(data_dir: Path, tables: Mapping[str, list]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
