"""Buffer streamed polls and flush them in groups, to avoid a small bronze file every 25 seconds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    to_date,
)

from kerbline.functions.clock import in_operating_hours
from kerbline.operators.sequences import with_running_total
from kerbline.plans.steps import run_concurrently
from kerbline.sources.lake import Bronze
from kerbline.sources.scratch import scratch_tables
from kerbline.sources.tables import Table
from kerbline.streaming.runner import Runner
from kerbline.transit import responses

POLLS_PER_FLUSH = 24


def land_buffered_polls(
    feed: DataFrame,
    bronze: Bronze,
    runner: Runner,
    polls_per_flush: int = POLLS_PER_FLUSH,
) -> None:
    """Buffer each run's valid polls within operating hours, and flush every full group to bronze.

    Polls are grouped in order of ``polled_at`` and ``poll_id``; a late poll joins the currently
    open group. Polls are deduplicated by ``poll_id``. An end-of-feed marker flushes the remaining
    polls of its run, or of all runs if its ``run_id`` is null. Polling may continue afterwards.

    The buffer is a table, so it survives restarts and never drops a poll. It holds the pending
    polls plus one offset row per run, with null ``elements``, recording the last flushed offset. It
    is updated only after a batch is written, and writes skip existing rows, so retries are safe.
    """

    def flush_batch(batch: DataFrame, batch_id: int) -> None:
        if bronze.poll_buffer.version() == batch_id:
            return
        with scratch_tables(batch.sparkSession) as materialize:
            buffer = bronze.poll_buffer.read()
            new_polls = _filter_new_polls(
                batch, buffer, _read_recent_flushes(batch, batch_id, bronze.flushes)
            )
            grouped = _assign_flush_groups(
                _append_to_buffer(new_polls, buffer), polls_per_flush
            )
            polls = materialize(_with_run_ended(grouped, batch))
            should_flush = expr(f"run_ended OR polls = {polls_per_flush}")
            to_flush = polls.filter(should_flush)
            summaries = _summarize_flushes(to_flush).selectExpr(
                "*", f"{batch_id}L AS batch_id"
            )
            run_concurrently(
                batch.sparkSession,
                rows=lambda: bronze.vehicles.append_missing(
                    responses.to_bronze_vehicles(to_flush, stamp="flushed_at"),
                    ["poll_id", "position"],
                ),
                log=lambda: bronze.flushes.append_missing(
                    summaries, ["run_id", "flush_no"]
                ),
            )
            offsets = _get_flush_offsets(buffer, to_flush, polls_per_flush)
            next_buffer = polls.filter(~should_flush).unionByName(
                offsets, allowMissingColumns=True
            )
            bronze.poll_buffer.publish(next_buffer, version=batch_id)

    runner.for_each_batch("land_in_groups", feed, flush_batch)


def _read_recent_flushes(batch: DataFrame, batch_id: int, flushes: Table) -> DataFrame:
    """Read earlier batches' flushes that are recent enough to contain a poll from this batch."""
    dates = flushes.dates()
    min_date = dates and batch.agg(F.min(to_date("polled_at"))).first()[0]
    recent = flushes.read({day for day in dates if min_date and day >= min_date})
    return recent.filter(f"batch_id < {batch_id}")


def _filter_new_polls(
    batch: DataFrame, buffer: DataFrame, flushes: DataFrame
) -> DataFrame:
    """Return distinct valid polls within operating hours that are not yet buffered or flushed."""
    seen_ids = buffer.select("poll_id").union(flushes.select(explode("poll_ids")))
    return (
        responses.with_elements(batch.filter(in_operating_hours("polled_at")))
        .filter("reason IS NULL")
        .select("run_id", "poll_id", "polled_at", "elements")
        .distinct()
        .join(seen_ids, "poll_id", "left_anti")
    )


def _append_to_buffer(new_polls: DataFrame, buffer: DataFrame) -> DataFrame:
    """Assign each new poll an offset (``place``) in its run, and union with the pending polls."""
    max_offsets = buffer.groupBy("run_id").agg(F.max("place").alias("places_taken"))
    new_polls = new_polls.join(max_offsets, "run_id", "left")
    return (
        with_running_total(new_polls, ["run_id"], "polled_at", lit(1), ties=["poll_id"])
        .withColumn("place", expr("coalesce(places_taken, 0) + running_total"))
        .select(buffer.columns)
        .union(buffer.filter("elements IS NOT NULL"))
    )


def _assign_flush_groups(polls: DataFrame, polls_per_flush: int) -> DataFrame:
    flush_window = Window.partitionBy("run_id", "flush_no")
    numbered = polls.selectExpr(
        "*", f"int((place - 1) DIV {polls_per_flush} + 1) AS flush_no"
    )
    return numbered.withColumns(
        {
            "polls": count("poll_id").over(flush_window),
            "flushed_at": F.max("polled_at").over(flush_window),
        }
    )


def _with_run_ended(polls: DataFrame, batch: DataFrame) -> DataFrame:
    end_markers = batch.filter("end_of_feed").selectExpr("run_id", "true AS run_ended")
    ends_all_runs = end_markers.agg(bool_or(isnull("run_id"))).first()[0]
    if ends_all_runs is False:
        return polls.join(end_markers.distinct(), "run_id", "left").fillna(
            False, ["run_ended"]
        )
    return polls.withColumn("run_ended", lit(bool(ends_all_runs)))


def _summarize_flushes(flushed: DataFrame) -> DataFrame:
    return flushed.groupBy("run_id", "flush_no").agg(
        expr("int(count(*)) AS polls"),
        expr("sum(size(elements)) AS row_count"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("ingest_ts"),
        expr("date(max(polled_at)) AS ingest_date"),
        collect_list("poll_id").alias("poll_ids"),
    )


def _get_flush_offsets(
    buffer: DataFrame, flushed: DataFrame, polls_per_flush: int
) -> DataFrame:
    """Return each run's last flushed offset, rounded up to a group boundary for partial groups."""
    previous_offsets = buffer.filter("elements IS NULL").select("run_id", "place")
    new_offsets = flushed.selectExpr(
        "run_id", f"flush_no * {polls_per_flush}L AS place"
    )
    return (
        previous_offsets.union(new_offsets)
        .groupBy("run_id")
        .agg(F.max("place").alias("place"))
    )
