"""Parquet tables whose writes are safe to retry. Concurrent writers are not supported."""

import secrets
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from kerbline.operators.joins import null_safe_anti_join
from kerbline.sources.files import Location
from kerbline.sources.inputs import stream_files

Dates = Collection[date | None]
Content = TypeVar("Content")

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_distinct_dates(
    source: DataFrame | Observation, column: str
) -> set[date | None]:
    """Collect a date column's distinct values. The result grows with date range, not row count.

    This scans the data, unless given an observation recorded by ``store_and_collect_dates``.
    """
    if isinstance(source, Observation):
        return {
            None if day == _NULL_PARTITION else date.fromisoformat(day)
            for day in source.get[column]
        }
    return {row[0] for row in source.select(column).distinct().collect()}


def store_and_collect_dates(
    materialize: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    column: str = "date_key",
) -> tuple[DataFrame, set[date | None]]:
    """Materialize ``df`` and return it with its distinct dates, in a single pass."""
    observation = Observation()
    # Collect strings: collecting dates would drop null and shift 5 to 14 October 1582.
    dates_expr = expr(
        f"collect_set(coalesce(string({column}), '{_NULL_PARTITION}')) AS {column}"
    )
    materialized = materialize(df.observe(observation, dates_expr))
    return materialized, get_distinct_dates(observation, column)


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with a declared schema. Writes return the written row count.

    Methods that take dates require the first partition column to be a date.
    """

    location: Location
    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.location.path.rpartition("/")[2]

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def date_column(self) -> str:
        return self.partition_by[0]

    def dates(self) -> set[date | None]:
        """List the partition dates from directory names, without opening any files."""
        prefix = f"{self.date_column}="
        days = (
            name[len(prefix) :]
            for name in self.location.names()
            if name.startswith(prefix)
        )
        return {
            None if day == _NULL_PARTITION else date.fromisoformat(day) for day in days
        }

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the given date partitions, or all rows. A table never written reads as empty."""
        if dates is not None:
            dates = self.dates().intersection(dates)
        if dates == set() or not self.location.exists():
            return self._empty()
        return self.scan(dates).selectExpr(*self.columns)

    def stream(self) -> DataFrame:
        """Stream the table's files as they appear. Compacting a partition redelivers its rows."""
        return stream_files(self.location.spark, self.location.path, self.schema)

    def scan(self, dates: Dates | None = None) -> DataFrame:
        """Scan all date partitions or the given existing ones, exposing the ``_metadata`` column.

        Other partitions are pruned before file listing.
        """
        locations = [self.location] if dates is None else map(self._folder_of, dates)
        reader = self.location.spark.read.schema(self.schema).option(
            "basePath", self.location.path
        )
        return reader.parquet(*sorted(location.path for location in locations))

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table non-atomically. Use ``VersionedTableGroup`` if it has readers."""
        return self.write(
            self._clustered(df), "overwrite", partitionOverwriteMode="static"
        )

    def append(self, df: DataFrame) -> int:
        return self.write(self._clustered(df), "append")

    def append_missing(
        self, df: DataFrame, keys: Sequence[str], dates: Dates | None = None
    ) -> int:
        """Append the rows whose keys are not already in the table.

        Only the date partitions present in ``df`` are checked. Unless the caller passes those
        ``dates``, ``df`` is scanned twice.
        """
        if self.location.exists():
            if self.partition_by and dates is None:
                dates = get_distinct_dates(df, self.date_column)
            df = null_safe_anti_join(df, self.read(dates), keys)
        return self.append(df)

    def replace_dates(self, df: DataFrame, dates: Dates) -> int:
        """Overwrite the given date partitions with ``df``, leaving other partitions untouched.

        ``df`` may read from the partitions being replaced. Each date has a directory afterwards,
        unless the job is interrupted while Spark is swapping that partition.
        """
        observation = Observation()
        partition_expr = f"coalesce(string({self.date_column}), '{_NULL_PARTITION}')"
        df = self._clustered(df).observe(
            observation, expr(f"collect_set({partition_expr}) AS folders")
        )
        row_count = self.write(df, "overwrite", partitionOverwriteMode="dynamic")
        # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
        written_partitions = set(observation.get["folders"])
        for empty_date in (
            day
            for day in dates
            if str(day or _NULL_PARTITION) not in written_partitions
        ):
            empty_df = self._empty().drop(self.date_column)
            empty_df.write.parquet(self._folder_of(empty_date).path, mode="overwrite")
        return row_count

    def replace_load(self, df: DataFrame, load_id: int) -> int:
        """Overwrite one load with ``df``. The table must be partitioned by ``load_id``."""
        load_df = df.selectExpr("*", f"{load_id}L AS load_id")
        return self.write(load_df, "overwrite", partitionOverwriteMode="dynamic")

    def write(self, df: DataFrame, mode: str, **options: str) -> int:
        """Write ``df`` without repartitioning: one file per task and table partition."""
        # A unique staging directory avoids committing files left behind by a killed write.
        options["mapreduce.job.application.attempt.id"] = str(secrets.randbits(31))
        df = df.selectExpr(*self.columns)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        observation = Observation()
        writer = df.observe(observation, expr("count(*) AS rows")).write.options(
            **options
        )
        writer.partitionBy(*self.partition_by).parquet(self.location.path, mode=mode)
        return observation.get["rows"]

    def _folder_of(self, day: date | None) -> Location:
        return self.location / f"{self.date_column}={day or _NULL_PARTITION}"

    def _empty(self) -> DataFrame:
        row = lit(None).cast(StructType.fromDDL(self.schema)).alias("row")
        return self.location.spark.range(0).select(row).select("row.*").filter("false")

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns; Spark splits a large partition across tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df


class VersionedTableGroup(Generic[Content]):
    """Tables that are replaced together atomically. ``layout`` maps a directory to the tables.

    Versions alternate between two directories and are committed by a marker written after the data.
    The current version therefore stays readable during the next write, even as that write's input,
    and after a failed write.
    """

    def __init__(self, location: Location, layout: Callable[[Location], Content]):
        self.location, self._layout = location, layout

    def version(self) -> int | None:
        """Return the current version number, or None if nothing has been published."""
        return self._latest()[0]

    def current(self) -> Content:
        return self._layout(self.location / self._latest()[1])

    @contextmanager
    def replacing(self, version: int | None = None) -> Iterator[Content]:
        """Yield staging tables to overwrite, and publish them if the block succeeds."""
        current_version, current_slot = self._latest()
        staging_dir = self.location / ("b" if current_slot == "a" else "a")
        yield self._layout(staging_dir)
        new_version = (current_version or 0) + 1 if version is None else version
        (staging_dir / "_version" / str(new_version)).touch()

    def _latest(self) -> tuple[int | None, str]:
        published = [
            (int(version), slot)
            for slot in ("a", "b")
            for version in (self.location / slot / "_version").names()
        ]
        return max(published, default=(None, "b"))


class VersionedTable(VersionedTableGroup[Table]):
    """A single table that is replaced atomically."""

    def __init__(
        self,
        location: Location,
        schema: str,
        partition_by: tuple[str, ...] = (),
        sort_by: tuple[str, ...] = (),
    ):
        super().__init__(
            location, lambda slot_dir: Table(slot_dir, schema, partition_by, sort_by)
        )
        self.name = location.path.rpartition("/")[2]

    def read(self) -> DataFrame:
        return self.current().read()

    def overwrite(self, df: DataFrame) -> int:
        with self.replacing() as table:
            return table.overwrite(df)

    def publish(self, df: DataFrame, version: int) -> int:
        """Overwrite the table, unless this version or a later one is already published."""
        current_version = self.version()
        if current_version is not None and version <= current_version:
            return 0
        with self.replacing(version) as table:
            return table.overwrite(df)


class SideTable:
    """A side output for the rows a stream rejects, written per micro-batch.

    Rows with a bronze key (``poll_id``, ``position``) are deduplicated, even when redelivered after
    bronze is compacted. Rows from other sources have no such key and are all kept.
    """

    _PLACE = ("poll_id", "position")

    def __init__(self, location: Location, schema: str):
        schema = f"{schema}, poll_id BIGINT, position INT, load_id BIGINT"
        self._table = Table(location, schema, ("ingest_date", "load_id"))
        self.name = self._table.name

    def read(self) -> DataFrame:
        return self._table.read()

    def add_batch(self, df: DataFrame, batch_id: int) -> int:
        """Write a batch, overwriting the output of any earlier attempt at it."""
        if set(self._PLACE) <= set(df.columns):
            existing = self._table.read(get_distinct_dates(df, "ingest_date")).filter(
                f"load_id < {batch_id}"
            )
            df = df.distinct().join(existing, list(self._PLACE), "left_anti")
        else:
            df = df.selectExpr("*", "bigint(NULL) AS poll_id", "int(NULL) AS position")
        return self._table.replace_load(df.hint("rebalance", "ingest_date"), batch_id)


@dataclass(frozen=True)
class CompletionLog:
    """Tracks completed steps with one empty marker file per step."""

    location: Location

    def __contains__(self, step: str | int) -> bool:
        return (self.location / str(step)).exists()

    def record(self, step: str | int) -> None:
        (self.location / str(step)).touch()
