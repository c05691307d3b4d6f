"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage, and gives the planner its true size.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbline.sources.files import Location

# Dictionary encoding takes a third of the write time and makes the planner underestimate size.
TEMP_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


def new_scratch_path(spark: SparkSession, purpose: str) -> Location:
    """Return a unique path that every executor can access."""
    return (
        Location(spark, _shared_root(spark)) / f"kerbline-{purpose}-{uuid.uuid4().hex}"
    )


def _shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    In local mode, fall back to ``KERBLINE_SCRATCH_DIR``, then to the warehouse directory.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return os.environ.get("KERBLINE_SCRATCH_DIR") or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back. The files are not cleaned up."""
    return _store(df, new_scratch_path(df.sparkSession, "rows"))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a temporary directory that is deleted on exit."""
    temp_dir = new_scratch_path(spark, "scratch")
    try:
        yield temp_dir
    finally:
        file_system, path = temp_dir.hadoop()
        file_system.delete(path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose files are deleted on exit."""
    with scratch_folder(spark) as temp_dir:
        yield lambda df: _store(df, temp_dir / uuid.uuid4().hex)


def _store(df: DataFrame, location: Location) -> DataFrame:
    df.write.options(**TEMP_WRITE_OPTIONS).parquet(location.path)
    return df.sparkSession.read.schema(df.schema).parquet(location.path)
