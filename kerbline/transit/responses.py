"""Validation and parsing of polled feed responses, and detection of polling gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_except, bool_or, col, count, expr, lit, when

from kerbline.functions import json_text
from kerbline.functions.clock import seconds_between
from kerbline.functions.columns import evaluate_once
from kerbline.operators.sequences import last_per_key, with_previous, with_running_total
from kerbline.sources.scratch import materialize

NETWORK_FEEDS = ("stops", "stop_times", "trips", "routes")


def with_elements(responses: DataFrame) -> DataFrame:
    """Add the raw JSON ``elements`` of valid responses and a failure ``reason`` for invalid ones.

    A response is valid if its status is 200 and its body is a well-formed JSON array. Its ``body``
    is then set to null, since ``elements`` holds the same data.
    """
    elements = when(expr("http_status = 200"), json_text.array_elements("body"))
    reason = """CASE WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status <> 200 THEN 'http_error' WHEN elements IS NULL THEN 'not_an_array' END"""
    return responses.withColumn("elements", evaluate_once(elements)).withColumns(
        {"reason": expr(reason), "body": expr("IF(elements IS NULL, body, NULL)")}
    )


def explode_elements(responses: DataFrame, stamp: str = "polled_at") -> DataFrame:
    """Explode ``elements`` into bronze rows with ``raw_json`` and a 1-based ``position``.

    ``stamp`` is the column or SQL expression used as the ingest timestamp.
    """
    return (
        responses.selectExpr("*", "posexplode(elements) AS (index, raw_json)")
        .withColumns(
            {
                "position": expr("index + 1"),
                "ingest_ts": expr(stamp),
                "ingest_date": expr(f"date({stamp})"),
            }
        )
        .drop("elements", "index")
    )


def to_bronze_vehicles(polls: DataFrame, stamp: str = "polled_at") -> DataFrame:
    """Convert vehicle polls to bronze rows, extracting ``vehicle_id`` from each payload."""
    vehicle_id = json_text.object_fields("raw_json", "id BIGINT")["id"]
    return explode_elements(polls, stamp).withColumn("vehicle_id", vehicle_id)


def refreshes_after(network_polls: DataFrame, refresh_id: int | None) -> DataFrame:
    """Return responses from refreshes after ``refresh_id``, or all responses if it is ``None``."""
    if refresh_id is None:
        return network_polls
    return network_polls.filter(col("refresh_id") > refresh_id)


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest valid response per refresh and network feed.

    ``responses`` comes from ``with_elements``. A refresh is ``complete`` if every feed succeeded.
    """
    valid_responses = responses.filter(col("feed").isin(*NETWORK_FEEDS)).filter(
        "reason IS NULL"
    )
    latest = last_per_key(
        valid_responses.select(
            "refresh_id", "feed", "polled_at", "poll_id", "elements"
        ),
        keys=["refresh_id", "feed"],
        order=["polled_at", "poll_id"],
    )
    valid_feed_count = count("feed").over(Window.partitionBy("refresh_id"))
    return latest.withColumn("complete", valid_feed_count == len(NETWORK_FEEDS))


def refresh_outcomes(responses: DataFrame) -> DataFrame:
    """List the ``missing_feeds`` with no valid response per refresh; empty if it is complete."""
    valid_feeds = expr(
        "collect_set(IF(reason IS NULL AND is_network_feed, feed, NULL))"
    )
    return (
        responses.withColumn("is_network_feed", col("feed").isin(*NETWORK_FEEDS))
        .groupBy("refresh_id")
        .agg(array_except(lit(list(NETWORK_FEEDS)), valid_feeds).alias("missing_feeds"))
    )


def polling_gaps(polls: DataFrame, gap_threshold_seconds: int = 60) -> DataFrame:
    """Find gaps between valid responses in each polling run and count the failed polls in them."""
    is_valid = expr("http_status <=> 200") & json_text.is_array("body")
    polls_by_time = materialize(
        polls.select("run_id", "polled_at", "poll_id", is_valid.alias("good"))
        .distinct()
        .groupBy("run_id", "polled_at")
        .agg(bool_or("good").alias("good"), count("*").alias("polls"))
    )
    cumulative_failures = with_running_total(
        polls_by_time, ["run_id"], "polled_at", expr("IF(good, 0, polls)")
    )
    valid_polls = cumulative_failures.filter("good")
    return (
        with_previous(
            valid_polls, ["run_id"], "polled_at", ["polled_at", "running_total"]
        )
        .withColumn("gap_seconds", seconds_between("previous.polled_at", "polled_at"))
        .filter(f"gap_seconds > {gap_threshold_seconds}")
        .selectExpr(
            "run_id",
            "previous.polled_at AS gap_start",
            "polled_at AS gap_end",
            "gap_seconds",
            "running_total - previous.running_total AS failed_polls",
        )
    )
