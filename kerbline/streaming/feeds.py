"""Feeds: streams of rows in ingestion order.

A feed adds one column to its source schema, ``end_of_feed``. It is true only in an otherwise empty
marker row that signals the end of the feed and tells jobs to flush any buffered output.
"""

import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from kerbline.sources.files import Location
from kerbline.sources.inputs import SCHEMAS, create_bounded_reader
from kerbline.sources.lake import Bronze
from kerbline.sources.scratch import TEMP_WRITE_OPTIONS
from kerbline.transit import parsing

# The columns that define ingestion order for each kind of feed.
_SORT_COLUMNS = {
    "vehicle_pings": ("ingest_ts",),
    "bronze_vehicles": ("ingest_ts",),
    "vehicle_polls": ("polled_at", "poll_id"),
}
# A stateful job groups each core's share of a batch in memory, where pings take about 40 times
# their size on disk.
_BATCH_BYTES_PER_CORE = 8 * 1024 * 1024
# A file is never split across batches, so keep each one below the per-core limit.
_ROWS_PER_FILE = 200_000


def stream_landed_pings(bronze: Bronze, preserve_order: bool = True) -> DataFrame:
    """Stream pings as they land in bronze, as an unbounded feed.

    Files from the same write are unordered, so with ``preserve_order`` each batch reads all
    available files. Otherwise, the batch size is bounded.
    """
    table = bronze.vehicles
    unbounded_reader = table.location.spark.readStream.schema(table.schema)
    landed = (
        unbounded_reader.parquet(table.location.path)
        if preserve_order
        else table.stream()
    )
    return parsing.parse_pings(landed).selectExpr("*", "false AS end_of_feed")


@dataclass(frozen=True)
class FileFeed:
    """A feed backed by a directory of Parquet files with the schema of the input table ``kind``.

    File modification times must follow row order, which ``deliver`` guarantees. A backlog of any
    size can then be split into batches of ``batch_bytes`` while preserving that order. The default
    is 8 MiB per core, so a larger backlog needs more batches but no more memory.
    """

    location: Location
    kind: str
    batch_bytes: int | None = None

    def stream(self) -> DataFrame:
        self.location.make_folder()
        spark = self.location.spark
        max_bytes = (
            self.batch_bytes
            or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        reader = create_bounded_reader(spark, max_bytes)
        reader.schema(f"{SCHEMAS[self.kind]}, end_of_feed BOOLEAN")
        return reader.parquet(self.location.path, recursiveFileLookup=True)

    def deliver(self, df: DataFrame) -> None:
        """Append rows that were ingested after all previously delivered rows.

        Rows are range-partitioned by ingestion order with a hash tiebreaker, so even rows with the
        same timestamp are spread across several files.
        """
        range_keys = [*_SORT_COLUMNS[self.kind], xxhash64(*df.columns)]
        self._add(
            df.repartitionByRange(*range_keys).sortWithinPartitions(
                *_SORT_COLUMNS[self.kind]
            )
        )

    def close(self) -> None:
        self._add(
            self.location.spark.range(1, numPartitions=1).selectExpr(
                "true AS end_of_feed"
            )
        )

    def _add(self, sorted_df: DataFrame) -> None:
        """Stage the files, set increasing modification times, and publish them with one rename."""
        # File streams ignore directories whose names start with an underscore.
        staging_dir = self.location / f"_{uuid.uuid4().hex}"
        sorted_df.write.options(
            maxRecordsPerFile=_ROWS_PER_FILE, **TEMP_WRITE_OPTIONS
        ).parquet(staging_dir.path)

        # Each delivery directory is named after the modification time of its last file.
        delivery_matches = (
            re.fullmatch(r"delivery-(\d+)", name) for name in self.location.names()
        )
        mtime_ms = max(
            [
                time.time_ns() // 1_000_000,
                *(int(match[1]) for match in delivery_matches if match),
            ]
        )
        file_matches = (
            re.fullmatch(r"part-(\d+)-.*c(\d+)\..*", name)
            for name in staging_dir.names()
        )
        for match in sorted(
            filter(None, file_matches), key=lambda m: (int(m[1]), int(m[2]))
        ):
            mtime_ms += 1
            (staging_dir / match[0]).set_modified_ms(mtime_ms)
        staging_dir.move_to(self.location / f"delivery-{mtime_ms}")
