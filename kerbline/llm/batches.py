"""Utilities for processing text and grouped rows in bounded-size Arrow batches."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, pmod

from kerbline.session import temporary_settings
from kerbline.sources.scratch import scratch_tables

Materializer = Callable[[DataFrame], DataFrame]
Batches = Iterable[pa.RecordBatch]

_STEP_SETTINGS = {
    # Once a step is materialized, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames to shared scratch tables, removed on exit."""
    with temporary_settings(spark, _STEP_SETTINGS), scratch_tables(spark) as store:
        yield store


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sample_by_hash(df: DataFrame, n: int, hash_col: Column) -> pa.Table:
    """Sample up to ``n`` distinct rows using ``hash_col``.

    Rows are prefiltered by hash; otherwise every task would return its own top ``n`` rows.
    """
    modulus = max(df.count() // (2 * n), 1)
    return (
        df.filter(pmod(hash_col, modulus) == 0)
        .distinct()
        .orderBy(hash_col)
        .limit(n)
        .toArrow()
    )


def valid_utf8_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def text_bytes() -> Column:
    return valid_utf8_text().cast("binary").alias("text")


def chunk_ranges(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each at most ``max_size`` excluding its last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // max_size
    return pairwise([*run_starts(chunk_ids).tolist(), len(sizes)])


def split_text_batches(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text``."""
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    return np.flatnonzero(run_start_mask(*columns))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def pack_records(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each slice of ``records`` between consecutive ``bounds`` into one binary value."""
    offsets = pa.array(np.asarray(bounds) * records.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_records(
    values: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize binary ``values`` into a flat record array and each value's offsets in it."""
    records = np.frombuffer(b"".join(values.to_pylist()), dtype)
    return (
        records,
        np.r_[0, np.cumsum(pc.binary_length(values).to_numpy())] // records.itemsize,
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow``, releasing unused memory after each batch and at the end of the task.

    Spark reuses Python workers, and the Arrow and NumPy allocators both retain freed memory.
    A worker would otherwise hold the sum of their peak usage through all later jobs.
    """

    def release_between_batches(batches: Batches) -> Batches:
        for batch in batches:
            _release_memory()
            yield batch

    def process_partition(batches: Batches) -> Batches:
        yield from func(release_between_batches(batches))
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], Batches],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` with tables of complete groups and the group boundaries in each table.

    Unlike ``applyInArrow``, this has no per-group overhead, so it suits millions of small groups.
    Keys must be non-null integers. The caller must ensure that group sizes are bounded.
    """

    def get_group_bounds(table: pa.Table) -> np.ndarray:
        return np.append(
            run_starts(*(table[key].to_numpy() for key in keys)), table.num_rows
        )

    def process_groups(batches: Batches) -> Batches:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*pending, batch])
            group_starts = get_group_bounds(table)[:-1]
            if len(group_starts) > 1:
                yield from func(table.slice(0, group_starts[-1]), group_starts)
            pending = table.slice(group_starts[-1]).to_batches()
        if pending:
            table = pa.Table.from_batches(pending)
            yield from func(table, get_group_bounds(table))

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_batches(sorted_df, process_groups, schema)
