"""Small-file compaction for date-partitioned tables with frequent appends."""

import uuid
from dataclasses import replace
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from kerbline.plans.steps import Counts, report
from kerbline.session import temporary_settings
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import CompletionLog, Table, get_distinct_dates

TARGET_FILE_BYTES = 256 * 1024 * 1024

# Prevent a scan from splitting files or packing several files into one task.
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
}


def get_file_stats(table: Table) -> DataFrame:
    """Return ``files``, ``bytes`` and ``rows`` per date partition without reading data columns."""
    return (
        table.scan()
        .groupBy(table.date_column, "_metadata.file_name", "_metadata.file_size")
        .count()
        .groupBy(table.date_column)
        .agg(
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("count").alias("rows"),
        )
    )


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES, before: date = date.max
) -> Counts:
    """Rewrite each partition earlier than ``before`` into as few files as the target size allows.

    Compacted partitions are staged first and replace the originals only if the row counts match.
    The staging copy is kept until the overwrite completes, so the next run can recover from a
    failure. Concurrent writes to these partitions are unsafe; use ``before`` to exclude dates that
    are still being ingested.
    """
    restored_count = _recover_interrupted_compaction(table)
    # Collects only one row per date.
    fragmented_partitions = [
        stats
        for stats in get_file_stats(table)
        .filter(col(table.date_column) < before)
        .collect()
        if stats.files > _target_file_count(stats.bytes, target_bytes)
    ]
    file_counts = {
        stats[0]: _target_file_count(stats.bytes, target_bytes)
        for stats in fragmented_partitions
    }
    if file_counts:
        staging_table = replace(
            table, location=table.location / "_compaction" / uuid.uuid4().hex
        )
        staging_table.write(_repartition_by_file_count(table, file_counts), "error")
        if _row_counts(staging_table, file_counts) != _row_counts(table, file_counts):
            raise RuntimeError(
                f"{table.name} changed while being compacted; nothing was replaced"
            )
        CompletionLog(staging_table.location).record("_verified")
        with temporary_settings(table.location.spark, _ONE_FILE_PER_TASK):
            table.write(
                staging_table.read(file_counts),
                "overwrite",
                partitionOverwriteMode="dynamic",
            )
        CompletionLog(staging_table.location).record("_applied")
        file_system, staging_path = staging_table.location.hadoop()
        file_system.delete(staging_path, True)
    row_count = sum(stats.rows for stats in fragmented_partitions)
    return report(
        "compaction",
        {"dates": len(file_counts), "rows": row_count, "restored_rows": restored_count},
    )


def compact_and_audit(
    bronze: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a bronze table and return control totals and before/after file counts per date."""
    before_df = materialize(
        get_file_stats(bronze).selectExpr("ingest_date", "files AS files_before")
    )
    compact(bronze, target_bytes)
    totals_df = (
        bronze.read()
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("raw_json").alias("distinct_texts"),
            expr("sum(octet_length(raw_json)) AS text_bytes"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
    )
    after_df = get_file_stats(bronze).selectExpr("ingest_date", "files AS files_after")
    return totals_df.join(before_df, "ingest_date").join(after_df, "ingest_date")


def _target_file_count(size_bytes: int, target_bytes: int) -> int:
    return -(-size_bytes // target_bytes)


def _row_counts(table: Table, dates: dict[date, int]) -> dict[date, int]:
    return dict(table.read(dates).groupBy(table.date_column).count().collect())


def _repartition_by_file_count(table: Table, file_counts: dict[date, int]) -> DataFrame:
    """Read the given dates and repartition each evenly into one task per target file.

    Rows are hashed by file name and row index, so duplicate rows do not cause skew and the
    assignment is deterministic across task retries.
    """
    task_offsets = accumulate(file_counts.values(), initial=0)
    tasks_by_date = ", ".join(
        f"DATE '{day}', struct({offset} AS first, {count} AS count)"
        for (day, count), offset in zip(file_counts.items(), task_offsets)
    )
    hash_bucket_sql = (
        "int(pmod(xxhash64(_metadata.file_name, _metadata.row_index), tasks.count))"
    )
    return (
        table.scan(file_counts)
        .withColumn("tasks", expr(f"map({tasks_by_date})[{table.date_column}]"))
        .withColumn("task", expr(f"tasks.first + {hash_bucket_sql}"))
        .repartitionById(sum(file_counts.values()), "task")
    )


def _recover_interrupted_compaction(table: Table) -> int:
    """Restore any rows lost in an interrupted compaction overwrite and return their count."""
    restored_count = 0
    for name in (table.location / "_compaction").names():
        staging_table = replace(table, location=table.location / "_compaction" / name)
        completion_log = CompletionLog(staging_table.location)
        if "_verified" in completion_log and "_applied" not in completion_log:
            staged_df = staging_table.read()
            existing_df = table.read(get_distinct_dates(staged_df, table.date_column))
            restored_count += table.append(staged_df.exceptAll(existing_df))
            completion_log.record("_applied")
    return restored_count
