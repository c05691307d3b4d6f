"""Schemas and readers for input tables at ``<data_dir>/<name>.parquet`` (a file or directory)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# One full file split.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

PING_SCHEMA = (
    "id BIGINT, route_id BIGINT, trip_id STRING, latitude DOUBLE, longitude DOUBLE, speed INT,"
    " ping_time STRING"
)
INGEST_FIELDS = "ingest_ts TIMESTAMP_NTZ, ingest_date DATE"
_RESPONSE_FIELDS = "polled_at TIMESTAMP_NTZ, http_status INT, body STRING"
_FETCH_FIELDS = "url STRING, fetched_at TIMESTAMP_NTZ, http_status INT"

SCHEMAS = {
    "vehicle_pings": f"{PING_SCHEMA}, {INGEST_FIELDS}",
    "bronze_vehicles": f"raw_json STRING, {INGEST_FIELDS}",
    "vehicle_polls": f"poll_id BIGINT, run_id BIGINT, {_RESPONSE_FIELDS}",
    "stops": "stop_id BIGINT, stop_name STRING, stop_lat DOUBLE, stop_lon DOUBLE",
    "stop_times": "trip_id STRING, stop_id BIGINT, stop_sequence INT",
    "trips": "trip_id STRING, route_id BIGINT, direction_id INT, trip_headsign STRING",
    "routes": "route_id BIGINT, route_short_name STRING, route_long_name STRING, route_type INT",
    "bronze_reference": f"feed STRING, raw_json STRING, {INGEST_FIELDS}",
    "reference_polls": f"poll_id BIGINT, refresh_id BIGINT, feed STRING, {_RESPONSE_FIELDS}",
    "site_pages": f"page_id BIGINT, {_FETCH_FIELDS}, html STRING",
    "site_files": f"file_id BIGINT, {_FETCH_FIELDS}, file_bytes BINARY",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "api_requests": (
        "request_id BIGINT, requested_at TIMESTAMP_NTZ, endpoint STRING, route_id BIGINT,"
        " is_weekend BOOLEAN, date_from STRING, date_to STRING"
    ),
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table in place as a stream, with no ordering guarantee."""
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return stream_files(spark, f"{data_dir}/{{{name}}}.parquet", SCHEMAS[name])


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files as they arrive."""
    return create_bounded_reader(spark).schema(schema).parquet(path)


def create_bounded_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes files oldest first, in size-limited micro-batches.

    The default limit is one file split per core.
    """
    max_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)
