"""Read feed responses saved as plain files into poll DataFrames.

Fetching happens outside Spark; any client that can save a response works, even ``curl`` in a loop.
Each response is one file, moved into place once it is fully written::

    <folder>/<feed>/<run>/<YYYYMMDD>T<HHMMSS>[.<status>].json

``feed`` is ``vehicles`` or one of the four network feeds, ``run`` is the ID of the polling run or
network refresh, and the timestamp is the poll time in UTC. The status defaults to 200. A poller
that stops for the night may save any text with the status ``end``. Spark skips empty files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, regexp_replace, when, xxhash64
from pyspark.sql.types import StructType

from kerbline.sources.inputs import SCHEMAS, create_bounded_reader

_PATH_PATTERN = r"/(\w+)/(\d{1,18})/(\d{8}T\d{6})(?:\.(\d{3}|end))?\.json\z"
_READ_OPTIONS = {"wholetext": True, "recursiveFileLookup": True}


def vehicle_polls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the saved responses of the vehicle feed."""
    files = spark.read.text(f"{base_dir}/vehicles", **_READ_OPTIONS)
    return (
        _parse_response_files(files)
        .filter("NOT end_of_feed")
        .select(_get_column_names("vehicle_polls"))
    )


def stream_vehicle_polls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the vehicle polls, including an ``end_of_feed`` marker row wherever polling stops."""
    files = create_bounded_reader(spark).text(f"{base_dir}/vehicles", **_READ_OPTIONS)
    return _parse_response_files(files).select(
        *_get_column_names("vehicle_polls"), "end_of_feed"
    )


def read_network_polls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the saved responses of the four network feeds."""
    files = spark.read.text(
        f"{base_dir}/{{stops,stop_times,trips,routes}}", **_READ_OPTIONS
    )
    refreshes = _parse_response_files(files).withColumnRenamed("run_id", "refresh_id")
    return refreshes.select(_get_column_names("reference_polls"))


def _parse_response_files(files: DataFrame) -> DataFrame:
    """Return one row per file with a valid path. ``poll_id`` is a hash of the relative path."""
    relative_path, feed, run_id, poll_time, status = (
        regexp_extract("_metadata.file_path", _PATH_PATTERN, group)
        for group in range(5)
    )
    iso_time = regexp_replace(
        poll_time, "(....)(..)(..)T(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return files.select(
        xxhash64(relative_path).alias("poll_id"),
        feed.alias("feed"),
        run_id.try_cast("bigint").alias("run_id"),
        iso_time.try_cast("timestamp_ntz").alias("polled_at"),
        when(status == "", 200).otherwise(status.try_cast("int")).alias("http_status"),
        col("value").alias("body"),
        (status == "end").alias("end_of_feed"),
    ).filter("polled_at IS NOT NULL")


def _get_column_names(table_name: str) -> list[str]:
    return StructType.fromDDL(SCHEMAS[table_name]).names
