"""Incremental merge into the arrival fact, with cost proportional to the load, not the history.

A new contact only affects arrivals for its vehicle-stop pair, on two dates: its own date and the
pair's next contact date. A monthly summary provides that date and the pair's previous contact time,
so only the affected contact partitions are read and only the affected pairs are recomputed.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, collect_list, lag, to_date, trunc

from kerbline.plans.steps import run_concurrently
from kerbline.sources.lake import Facts
from kerbline.sources.scratch import scratch_tables
from kerbline.sources.tables import store_and_collect_dates
from kerbline.transit import arrivals

_PAIR_KEYS = ["vehicle_id", "stop_id"]
_PAIR_DAY_KEYS = [*_PAIR_KEYS, "date_key"]


def merge_arrivals(
    load_df: DataFrame,
    trip_stops: DataFrame,
    facts: Facts,
    after_rewrite: Callable[[set[date]], object] | None = None,
) -> set[date]:
    """Merge a load into the arrival fact and return the dates that were rewritten.

    The load's contacts are written last, so after any earlier failure, including one in
    ``after_rewrite``, a retry rewrites the same dates.
    """
    with scratch_tables(load_df.sparkSession) as store:
        new_contacts, dates = store_and_collect_dates(
            store, arrivals.contacts(arrivals.find_raw_detections(load_df, trip_stops))
        )
        has_history = facts.contacts.location.exists()
        if dates & facts.contacts.dates():
            new_contacts, dates = store_and_collect_dates(
                store,
                arrivals.filter_uncovered_contacts(
                    new_contacts, facts.contacts.read(dates)
                ),
            )
        incomplete_dates = _find_incomplete_dates(facts)
        pending_contacts, dates = (
            new_contacts.unionByName(facts.contacts.read(incomplete_dates)),
            dates | incomplete_dates,
        )
        if not dates:
            return dates

        months = {day.replace(day=1) for day in dates}
        existing_days = facts.contact_months.read(months).selectExpr(
            *_PAIR_KEYS, "explode(days) AS last_seen"
        )
        if has_history:
            history_df = existing_days.union(_month_boundary_days(facts, but=months))
            affected_days, dates = store_and_collect_dates(
                store, _affected_days(pending_contacts, history_df)
            )
            unaffected_arrivals = facts.arrivals.read(dates).join(
                affected_days, _PAIR_DAY_KEYS, "left_anti"
            )
            arrivals_df = unaffected_arrivals.unionByName(
                _compute_affected_arrivals(
                    affected_days, facts.contacts.read(dates), new_contacts
                )
            )
            summary_updates = affected_days.filter("is_new")
        else:
            arrivals_df, summary_updates = (
                arrivals.arrivals_from_contacts(new_contacts),
                pending_contacts,
            )

        summary_df = contact_months(
            existing_days.union(summary_updates.select(existing_days.columns))
        )
        run_concurrently(
            load_df.sparkSession,
            arrivals=lambda: facts.arrivals.replace_dates(arrivals_df, dates),
            months=lambda: facts.contact_months.replace_dates(summary_df, months),
        )
        if after_rewrite:
            after_rewrite(dates)
        facts.contacts.append(new_contacts)
    return dates


def contact_months(contacts: DataFrame) -> DataFrame:
    """Collect daily last-seen timestamps, with their min and max, per vehicle, stop and month."""
    return (
        contacts.groupBy(*_PAIR_KEYS, to_date("last_seen").alias("date_key"))
        .agg(F.max("last_seen").alias("last_seen"))
        .groupBy(*_PAIR_KEYS, trunc("date_key", "month").alias("month"))
        .agg(
            F.min("last_seen").alias("opening"),
            F.max("last_seen").alias("closing"),
            collect_list("last_seen").alias("days"),
        )
    )


def _find_incomplete_dates(facts: Facts) -> set[date]:
    """Return contact dates with no arrival or summary partition, e.g. after a failed rewrite."""
    arrival_dates = facts.arrivals.dates()
    months = facts.contact_months.dates()
    contact_dates = facts.contacts.dates()
    return {
        day
        for day in contact_dates
        if day not in arrival_dates or day.replace(day=1) not in months
    }


def _month_boundary_days(facts: Facts, but: set[date]) -> DataFrame:
    """Return ``last_seen`` for each pair's first and last date in every month not in ``but``.

    In a month without new contacts, only these dates can directly precede or follow a new contact.
    """
    other_months = facts.contact_months.read(facts.contact_months.dates() - but)
    return other_months.selectExpr(
        *_PAIR_KEYS, "explode(array(opening, closing)) AS last_seen"
    )


def _affected_days(new_contacts: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the pairs and dates affected by new contacts, with the prior contact time ``before``.

    Dates that have a new contact are flagged ``is_new``; ``last_seen`` feeds the monthly summary.
    """
    pair_window = Window.partitionBy(*_PAIR_KEYS).orderBy("date_key")
    return (
        history_df.join(new_contacts, _PAIR_KEYS, "left_semi")
        .selectExpr(*_PAIR_KEYS, "last_seen", "false AS is_new")
        .union(new_contacts.selectExpr(*_PAIR_KEYS, "last_seen", "true AS is_new"))
        .groupBy(*_PAIR_KEYS, to_date("last_seen").alias("date_key"))
        .agg(F.max("last_seen").alias("last_seen"), bool_or("is_new").alias("is_new"))
        .withColumn("before", lag("last_seen").over(pair_window))
        .withColumn("follows_new", lag("is_new").over(pair_window))
        .filter("is_new OR follows_new")
        .select(*_PAIR_DAY_KEYS, "before", "last_seen", "is_new")
    )


def _compute_affected_arrivals(
    affected_days: DataFrame, existing_contacts: DataFrame, new_contacts: DataFrame
) -> DataFrame:
    """Recompute arrivals for the affected pairs and dates.

    The prior contact is represented by a placeholder row with a null trip, filtered out at the end.
    """
    prior_contacts = affected_days.filter("before IS NOT NULL").selectExpr(
        *_PAIR_DAY_KEYS, "before AS detected_at", "before AS last_seen"
    )
    # Every new contact falls on an affected day, so only existing contacts need the semi join.
    affected_contacts = existing_contacts.join(
        affected_days, _PAIR_DAY_KEYS, "left_semi"
    ).unionByName(new_contacts)
    daily_contacts = affected_contacts.unionByName(
        prior_contacts, allowMissingColumns=True
    ).withColumnRenamed("date_key", "day")
    arrivals_df = arrivals.arrivals_from_contacts(daily_contacts, by=["day"])
    return arrivals_df.filter("trip_id IS NOT NULL").drop("day")
