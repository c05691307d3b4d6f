"""Scheduling and orchestration of the data lake's batch jobs.

There is no long-running scheduler. Cron or a workflow tool can call ``run_due_jobs`` at any
frequency; the job log tracks what has run. After downtime, each job backfills all its missed slots
in one Spark run, not one run per slot.

Schedules use the service's local time zone. Everything else, including the job log, is in UTC.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from itertools import count, takewhile
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    SERVICE_END_HOUR,
    SERVICE_START_HOUR,
    in_operating_hours,
)
from kerbline.plans.gold import publish, silver_to_gold
from kerbline.plans.landing import land_vehicles, refresh_network
from kerbline.plans.silver import bronze_to_silver
from kerbline.sources.database import Database
from kerbline.sources.lake import Lake
from kerbline.transit.responses import NETWORK_FEEDS

_SERVICE_DAY = timedelta(hours=24 + SERVICE_END_HOUR - SERVICE_START_HOUR)
_NETWORK_FETCH_DURATION = timedelta(hours=1)


class Slot(NamedTuple):
    """A schedule interval's start and end, and the previous interval's start, all in UTC."""

    start: datetime
    end: datetime
    previous_start: datetime


@dataclass(frozen=True)
class Recurrence:
    """A schedule of slots at a fixed time every N days. A slot is due ``lasts`` after it starts."""

    at: time
    every_days: int
    lasts: timedelta = timedelta(0)

    def slots(self, start_date: date, now: datetime, zone: str = "UTC") -> list[Slot]:
        """Return the slots that have ended by ``now``.

        At DST transitions, an ambiguous local time resolves to its first occurrence, and a
        nonexistent one is shifted forward by the length of the gap.
        """
        first_start = datetime.combine(start_date, self.at, ZoneInfo(zone))
        period = timedelta(days=self.every_days)

        def build_slot(index: int) -> Slot:
            start = first_start + index * period
            local_times = start, start + self.lasts, start - period
            return Slot(
                *(local.astimezone(UTC).replace(tzinfo=None) for local in local_times)
            )

        return list(takewhile(lambda slot: slot.end <= now, map(build_slot, count())))


# Listed in dependency order.
JOB_SCHEDULES = {
    "network_refresh": Recurrence(
        time(1, 0), every_days=30, lasts=_NETWORK_FETCH_DURATION
    ),
    "vehicle_polling": Recurrence(
        time(SERVICE_START_HOUR), every_days=1, lasts=_SERVICE_DAY
    ),
    "silver": Recurrence(time(2, 2), every_days=1),
    "gold": Recurrence(time(2, 30), every_days=7),
}


def run_due_jobs(
    vehicle_polls: DataFrame,
    network_polls: DataFrame,
    lake: Lake,
    start_date: date,
    now: datetime,
    database: Database | None = None,
    zone: str = "UTC",
) -> dict[str, int]:
    """Run every job with slots between ``start_date`` and ``now`` not yet logged as ``served``.

    Gold is also published if ``database`` is given. A network refresh that finds no complete
    snapshot is logged as ``skipped`` and stays due. Returns the number of slots completed per job.
    """

    def run_network_refresh(_first_slot: Slot, last_slot: Slot) -> int | None:
        network = lake.bronze.network
        previous_version = lake.bronze.network.version()
        counts = refresh_network(
            network_polls.filter(f"polled_at <= {_to_timestamp_literal(now)}"),
            lake.bronze,
        )
        # The slot's refresh may already have been applied manually.
        refreshed_df = network.read().filter(
            f"ingest_ts >= {_to_timestamp_literal(last_slot.start)}"
        )
        if network.version() == previous_version and refreshed_df.isEmpty():
            return None
        return sum(counts[f"bronze_{feed}"] for feed in NETWORK_FEEDS)

    def run_vehicle_polling(first_slot: Slot, last_slot: Slot) -> int:
        polls = vehicle_polls.filter(
            f"polled_at BETWEEN {_to_timestamp_literal(first_slot.start)} AND {_to_timestamp_literal(last_slot.end)}"
        )
        in_service = in_operating_hours(f"convert_timezone('UTC', '{zone}', polled_at)")
        return land_vehicles(polls.filter(in_service), lake.bronze)["bronze_vehicles"]

    def run_silver(first_slot: Slot, last_slot: Slot) -> int:
        vehicles = lake.bronze.vehicles.read()
        network = lake.bronze.network.read()
        # Bronze is partitioned by UTC date. Across a DST change, slots can be two dates apart.
        lookback_days = max(
            (last_slot.start.date() - first_slot.previous_start.date()).days, 1
        )
        counts = bronze_to_silver(
            vehicles, network, lake.silver, last_slot.start.date(), lookback_days
        )
        return counts[lake.silver.speed.name]

    def run_gold(_first_slot: Slot, _last_slot: Slot) -> int:
        counts = silver_to_gold(lake.silver, lake.gold)
        if database:
            publish(lake.gold, database)
        return sum(counts.values())

    jobs: dict[str, Callable[[Slot, Slot], int | None]] = {
        "network_refresh": run_network_refresh,
        "vehicle_polling": run_vehicle_polling,
        "silver": run_silver,
        "gold": run_gold,
    }
    completed_df = lake.job_log.read().filter("outcome = 'served'")
    last_completed_by_job = dict(
        completed_df.groupBy("job").agg(F.max("due_at")).collect()
    )
    completed_counts = {}
    for name, recurrence in JOB_SCHEDULES.items():
        watermark = last_completed_by_job.get(name, datetime.min)
        due_slots = [
            slot
            for slot in recurrence.slots(start_date, now, zone)
            if slot.start > watermark
        ]
        # Defer these slots until a network exists, or the merged pings would never yield arrivals.
        if (
            not due_slots
            or name in ("silver", "gold")
            and lake.bronze.network.version() is None
        ):
            continue
        rows_written = jobs[name](due_slots[0], due_slots[-1])
        _log_run(lake, name, due_slots, now, rows_written)
        if rows_written is not None:
            completed_counts[name] = len(due_slots)
    return completed_counts


def _log_run(
    lake: Lake, job: str, due_slots: list[Slot], now: datetime, rows_written: int | None
) -> None:
    """Log one row per slot. The latest holds the row count; the rest are flagged ``caught_up``."""
    caught_up_sql = f"due_at < {_to_timestamp_literal(due_slots[-1].start)}"
    lake.job_log.append(
        lake.root.spark.range(1, numPartitions=1)
        .selectExpr(
            f"explode(array({', '.join(_to_timestamp_literal(slot.start) for slot in due_slots)})) AS due_at"
        )
        .selectExpr(
            f"'{job}' AS job",
            "due_at",
            f"{_to_timestamp_literal(now)} AS ran_at",
            f"{caught_up_sql} AS caught_up",
            f"IF({caught_up_sql}, NULL, {rows_written or 0}L) AS rows_written",
            "'skipped' AS outcome" if rows_written is None else "'served' AS outcome",
        )
    )


def _to_timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{timestamp}'"
