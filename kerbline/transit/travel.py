"""Observed travel times between consecutive stops and across the network."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, expr, struct

from kerbline.functions.clock import micros_between
from kerbline.operators.graphs import shortest_paths
from kerbline.operators.quantiles import values_at_ranks
from kerbline.operators.sequences import with_previous
from kerbline.sources.scratch import materialize
from kerbline.transit.network import consecutive_stops

MAX_HOP_SECONDS = 25 * 60
SEGMENT_KEY = ("from_stop_id", "to_stop_id")


def build_hops(arrivals: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return each hop between consecutive stops of a trip, with its duration in ``micros``."""
    arrival_columns = ["arrival_timestamp", "trip_id", "stop_id"]
    projected = arrivals.selectExpr("vehicle_id", "stop_sequence", *arrival_columns)
    return (
        with_previous(
            projected,
            ["vehicle_id"],
            arrival_columns[0],
            arrival_columns,
            ties=["stop_sequence", "stop_id"],
        )
        .filter("previous.trip_id = trip_id")
        .selectExpr(
            "vehicle_id",
            "trip_id",
            "previous.stop_id AS from_stop_id",
            "stop_id AS to_stop_id",
            "previous.arrival_timestamp AS started_at",
            "arrival_timestamp AS ended_at",
        )
        .withColumn("micros", micros_between("started_at", "ended_at"))
        .filter(f"micros BETWEEN 1 AND {MAX_HOP_SECONDS * 1_000_000}")
        .join(consecutive_stops(stop_times), ["trip_id", *SEGMENT_KEY], "left_semi")
    )


def segment_times(hops: DataFrame) -> DataFrame:
    """Compute the mean and the exact median and 90th percentile of hop duration per segment."""
    histogram = materialize(
        hops.groupBy(*SEGMENT_KEY, expr("micros AS value")).agg(
            count("*").alias("frequency")
        )
    )
    ranks = {"median": "(size + 1) DIV 2", "p90": "(9 * size + 9) DIV 10"}
    totals = histogram.groupBy(*SEGMENT_KEY).agg(
        expr("sum(value / 1e6 * frequency) AS seconds")
    )
    return (
        values_at_ranks(histogram, SEGMENT_KEY, ranks, bin_width=1_000_000)
        .join(totals, list(SEGMENT_KEY))
        .selectExpr(
            *SEGMENT_KEY,
            "size AS hops",
            "seconds / size AS avg_seconds",
            "median / 1e6 AS median_seconds",
            "p90 / 1e6 AS p90_seconds",
        )
    )


def fastest_from_hub(arrivals: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute the shortest in-vehicle time from the hub (most arrivals) to each reachable stop."""
    arrivals = materialize(
        arrivals.select(
            "vehicle_id", "trip_id", "stop_id", "stop_sequence", "arrival_timestamp"
        )
    )
    hub = arrivals.groupBy("stop_id").count().orderBy(desc("count"), "stop_id").first()
    if hub is None:
        return arrivals.selectExpr(
            "stop_id", "stop_id AS hub_stop_id", "0D AS seconds", "0 AS links"
        )

    lines = _observed_lines(segment_times(build_hops(arrivals, stop_times)), stop_times)
    return shortest_paths(lines, hub.stop_id).selectExpr(
        "node AS stop_id",
        f"{hub.stop_id}L AS hub_stop_id",
        "cost / 1e6 AS seconds",
        "links",
    )


def _observed_lines(segments: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Convert trips to lines with cumulative cost in microseconds, split at unobserved segments."""
    costs = segments.selectExpr(
        *SEGMENT_KEY, "bigint(rint(median_seconds * 1e6)) AS cost"
    )
    trip_window = Window.partitionBy("trip_id").orderBy("place")
    gap_count = expr("count_if(cost IS NULL)").over(trip_window)
    return (
        consecutive_stops(stop_times)
        .join(costs, list(SEGMENT_KEY), "left")
        .select(
            struct("trip_id", gap_count.alias("breaks")).alias("line"),
            "place",
            expr("to_stop_id AS node"),
            expr("sum(coalesce(cost, 0))").over(trip_window).alias("from_start"),
        )
    )
