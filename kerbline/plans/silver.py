"""Bronze-to-silver jobs: build the dimensions, and rebuild or incrementally load both fact tables.

Incremental loads only append to the speed fact and the stop contacts; ``arrival_merge`` derives the
rest from those. An interrupted load is recovered by rerunning it.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerbline.plans.arrival_merge import contact_months, merge_arrivals
from kerbline.plans.steps import Counts, report, run_concurrently
from kerbline.sources.lake import Silver
from kerbline.sources.scratch import scratch_tables
from kerbline.sources.tables import Table, store_and_collect_dates
from kerbline.transit import arrivals, network, parsing, pings, responses, speed


def bronze_to_silver(
    bronze_vehicles: DataFrame,
    bronze_network: DataFrame,
    silver: Silver,
    run_date: date | None = None,
    lookback_days: int = 1,
    rebuild: bool = False,
) -> Counts:
    """Overwrite the dimensions and merge pings ingested the day before ``run_date`` into the facts.

    Increase ``lookback_days`` to backfill missed runs. Pass ``rebuild`` instead of a date to
    rebuild the facts from all bronze data.
    """
    if rebuild == (run_date is not None):
        raise ValueError("give either a run date or rebuild")
    counts = build_dimensions(bronze_network, silver)
    trip_stops = read_trip_stops(silver)
    if rebuild:
        return counts | rebuild_facts(
            parsing.parse_pings(bronze_vehicles), trip_stops, silver
        )
    with scratch_tables(bronze_vehicles.sparkSession) as store:
        raw_df = parsing.filter_ingest_window(bronze_vehicles, run_date, lookback_days)
        load_df = store(parsing.parse_pings(raw_df).selectExpr(*pings.PING_COLUMNS))
        return counts | merge_facts(
            load_df, trip_stops, silver, load_id=int(f"{run_date:%Y%m%d}")
        )


def build_dimensions(bronze_network: DataFrame, silver: Silver) -> Counts:
    """Atomically replace the three dimensions with the JSON objects parsed from their feeds."""

    def build_dimension(feed: str, table: Table) -> Counts:
        observation = Observation()
        parsed_df = parsing.parse_network_feed(bronze_network, feed)
        observed_df = parsed_df.observe(
            observation, expr("count_if(NOT is_object) AS rejected")
        )
        written_count = table.overwrite(observed_df.filter("is_object"))
        return {
            table.name: written_count,
            f"{table.name}_rejected": observation.get["rejected"],
        }

    with silver.dimensions.replacing() as tables:
        steps = {
            feed: partial(build_dimension, feed, table)
            for feed, table in tables.items()
        }
        results = run_concurrently(bronze_network.sparkSession, **steps).values()
    return report(
        "dimensions",
        {name: count for counts in results for name, count in counts.items()},
    )


def read_trip_stops(silver: Silver) -> DataFrame:
    """Return the stops at which each trip can be detected, based on the current dimensions."""
    tables = silver.dimensions.current()
    return network.trip_stops(
        tables["stop_times"].read(), tables["stops"].read().distinct()
    )


def rebuild_facts(
    all_pings: DataFrame, trip_stops: DataFrame, silver: Silver
) -> Counts:
    """Atomically rebuild both fact tables, reading and parsing the pings only once."""
    with silver.facts.replacing() as facts:
        speed_df = speed.speed_fact(all_pings).selectExpr("*", "0L AS load_id")
        counts = {facts.speed.name: facts.speed.overwrite(speed_df)}
        stored_pings = facts.speed.read().withColumnRenamed("vehicle_id", "id")
        facts.contacts.overwrite(
            arrivals.contacts(arrivals.find_raw_detections(stored_pings, trip_stops))
        )
        contacts = facts.contacts.read()
        counts[facts.arrivals.name] = run_concurrently(
            all_pings.sparkSession,
            visits=lambda: facts.arrivals.overwrite(
                arrivals.arrivals_from_contacts(contacts)
            ),
            months=lambda: facts.contact_months.overwrite(contact_months(contacts)),
        )["visits"]
    return report("rebuild facts", counts)


def apply_load(
    load_df: DataFrame, trip_stops: DataFrame, silver: Silver, load_id: int
) -> Counts:
    """Merge a load of pings into both fact tables, unless it is already recorded as complete."""
    if load_id in silver.facts.current().loads:
        return {}
    return merge_facts(load_df, trip_stops, silver, load_id)


def merge_facts(
    load_df: DataFrame, trip_stops: DataFrame, silver: Silver, load_id: int
) -> Counts:
    """Merge pings into both facts, matching a full rebuild even with late or duplicate data."""
    facts = silver.facts.current()
    if facts.speed.location.exists():
        counts = run_concurrently(
            load_df.sparkSession,
            fact_vehicle_speed=lambda: append_new_pings(load_df, facts.speed, load_id)[
                0
            ],
            arrival_dates=lambda: len(merge_arrivals(load_df, trip_stops, facts)),
        )
    else:
        # Read the initial load only once: the speed fact then contains exactly its clean pings.
        counts = {facts.speed.name: append_new_pings(load_df, facts.speed, load_id)[0]}
        stored_pings = facts.speed.read().withColumnRenamed("vehicle_id", "id")
        counts["arrival_dates"] = len(merge_arrivals(stored_pings, trip_stops, facts))
    facts.loads.record(load_id)
    return report(f"load {load_id}", counts)


def append_new_pings(
    load_df: DataFrame, speed_table: Table, load_id: int
) -> tuple[int, set[date | None]]:
    """Append pings not yet in the speed fact. Return the appended count and the load's dates."""
    with scratch_tables(load_df.sparkSession) as store:
        dates, new_pings = None, pings.deduplicate_in_service(load_df)
        if speed_table.location.exists():
            # A few late pings can span many dates, so compare only the matching vehicle-hours.
            vehicle_hours, dates = store_and_collect_dates(
                store, pings.vehicle_hours(load_df)
            )
            dates |= {None}
            stored_pings = speed_table.read(dates).withColumnRenamed("vehicle_id", "id")
            new_pings = pings.get_new_clean_pings(
                load_df, pings.filter_by_vehicle_hours(stored_pings, vehicle_hours)
            )
        appended_count = speed_table.append(
            speed.as_readings(new_pings).selectExpr("*", f"{load_id}L AS load_id")
        )
    return appended_count, dates or speed_table.dates()


def merge_stop_history(network_polls: DataFrame, silver: Silver) -> Counts:
    """Update the stop history with all complete refreshes newer than its current version."""
    pending_polls = responses.refreshes_after(
        network_polls, silver.stop_history.version()
    )
    with scratch_tables(network_polls.sparkSession) as store:
        latest_responses = responses.get_latest_responses(
            responses.with_elements(pending_polls)
        )
        snapshots_df = store(latest_responses.filter("complete AND feed = 'stops'"))
        latest_refresh_id = snapshots_df.agg(F.max("refresh_id")).first()[0]
        if latest_refresh_id is None:
            return {}
        stops_df = parsing.parse_network_feed(
            responses.explode_elements(snapshots_df), "stops"
        )
        history_df = network.extend_stop_history(
            silver.stop_history.read(),
            snapshots_df.select("refresh_id", "polled_at"),
            stops_df,
        )
        written_count = silver.stop_history.publish(history_df, latest_refresh_id)
    return report("stop history", {"stop_history": written_count})
