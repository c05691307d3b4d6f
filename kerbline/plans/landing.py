"""Ingest polled responses into bronze."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbline.plans.steps import Counts, log, report, run_concurrently
from kerbline.sources.lake import Bronze
from kerbline.sources.scratch import scratch_tables
from kerbline.transit import responses


def land_vehicles(polls: DataFrame, bronze: Bronze) -> Counts:
    """Append each element of the valid polls to bronze and quarantine invalid polls with a reason.

    Existing rows are skipped, so a rerun also completes an interrupted write.
    """
    with scratch_tables(polls.sparkSession) as store:
        parsed_polls = store(responses.with_elements(polls.distinct()))
        vehicles_df = responses.to_bronze_vehicles(parsed_polls)
        rejected_df = parsed_polls.filter("reason IS NOT NULL")
        counts = run_concurrently(
            polls.sparkSession,
            bronze_vehicles=lambda: bronze.vehicles.append_missing(
                vehicles_df, ["poll_id", "position"]
            ),
            rejected_polls=lambda: bronze.rejected_polls.append_missing(
                rejected_df, ["poll_id"]
            ),
        )
    return report("land vehicles", counts)


def refresh_network(polls: DataFrame, bronze: Bronze) -> Counts:
    """Replace the four network tables with the latest refresh in which all four feeds succeeded.

    Each complete refresh is a full snapshot, so only the latest is written. The previous version
    stays readable until the new one is fully written. Without a complete refresh, the network
    tables are unchanged.
    """
    pending_polls = responses.refreshes_after(polls, bronze.network.version())
    with scratch_tables(polls.sparkSession) as store:
        parsed_polls = store(responses.with_elements(pending_polls))
        complete_ids, skipped_ids = _split_refresh_ids(parsed_polls)
        rejected_df = parsed_polls.filter("reason IS NOT NULL")
        results = run_concurrently(
            polls.sparkSession,
            tables=lambda: _replace_network(parsed_polls, complete_ids, bronze),
            rejected=lambda: bronze.rejected_network_polls.append_missing(
                rejected_df, ["poll_id"]
            ),
        )
    failure_counts = {
        "rejected_network_polls": results["rejected"],
        "skipped_refreshes": len(skipped_ids),
    }
    return report("refresh network", results["tables"] | failure_counts)


def _split_refresh_ids(parsed_polls: DataFrame) -> tuple[list[int], list[int]]:
    """Return the complete and skipped refresh IDs, logging a warning for each skipped refresh.

    Refreshes are monthly, so the result is small enough to collect.
    """
    complete_ids, skipped_ids = [], []
    for refresh_id, missing_feeds in sorted(
        responses.refresh_outcomes(parsed_polls).collect()
    ):
        (skipped_ids if missing_feeds else complete_ids).append(refresh_id)
        if missing_feeds:
            log.warning(
                "refresh %s skipped: nothing good from %s",
                refresh_id,
                ", ".join(missing_feeds),
            )
    return complete_ids, skipped_ids


def _replace_network(
    parsed_polls: DataFrame, complete_ids: list[int], bronze: Bronze
) -> Counts:
    counts_by_feed = {}
    if complete_ids:
        latest_responses = responses.get_latest_responses(
            parsed_polls.filter(col("refresh_id") == complete_ids[-1])
        )
        bronze.network.publish(
            responses.explode_elements(latest_responses), version=complete_ids[-1]
        )
        counts_by_feed = dict(bronze.network.read().groupBy("feed").count().collect())
    return {
        f"bronze_{feed}": counts_by_feed.get(feed, 0)
        for feed in responses.NETWORK_FEEDS
    }
