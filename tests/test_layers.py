"""Tests for idempotency, crash recovery and late-arriving pings in the silver and gold jobs."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from kerbline.plans import operation, silver
from kerbline.sources.inputs import read_input
from kerbline.transit import arrivals, speed
from kerbline.transit.speed import SERVICE_TZ
from tests.building import (
    to_feed_payload,
    at,
    make_df,
    landed,
    make_bronze_network,
    make_ping,
    make_refresh,
    trip_stops,
    write_inputs,
)
from tests.comparing import assert_same_rows
from tests.crashing import crash_on_write, list_data_files
from tests.scanning import scans_by_folder

EARLY_LOAD = [
    make_ping("2025-11-01 10:00", 500),
    make_ping("2025-11-02 23:40"),
    make_ping("2025-11-03 00:20"),
    make_ping("2025-11-05 09:00", 1000),
]
# A duplicate, a ping that merges two visits across midnight, and one preceding a stored arrival.
LATE_LOAD = [
    EARLY_LOAD[0],
    make_ping("2025-11-02 23:59"),
    make_ping("2025-11-04 07:00", 1000),
]


def test_nightly_runs_are_incremental_and_idempotent(spark, lake):
    rows = [
        make_ping("08:00"),
        make_ping("23:58"),
        make_ping("2025-11-04 00:05"),
        make_ping("2025-11-04 09:00", 500),
    ]
    rows.append(make_ping("08:00", received="2025-11-04 06:00"))
    vehicles_df = make_df(spark, "bronze_vehicles", map(landed, rows))
    network_df = make_df(spark, "bronze_reference", make_bronze_network())

    counts = silver.bronze_to_silver(
        vehicles_df, network_df, lake.silver, date(2025, 11, 4)
    )
    assert (
        counts["dim_stops"],
        counts["dim_stop_times"],
        counts["fact_vehicle_speed"],
    ) == (3, 7, 2)
    silver.bronze_to_silver(vehicles_df, network_df, lake.silver, date(2025, 11, 5))
    tables = (
        lake.silver.speed,
        lake.silver.facts.current().contacts,
        lake.silver.arrivals,
    )
    files_before = [list_data_files(table) for table in tables]
    silver.bronze_to_silver(vehicles_df, network_df, lake.silver, date(2025, 11, 4))

    assert [list_data_files(table) for table in tables] == files_before
    assert lake.silver.speed.read().count() == 4
    arrival_times = sorted(
        row.arrival_timestamp for row in lake.silver.arrivals.read().collect()
    )
    assert arrival_times == [at("08:00"), at("23:58"), at("2025-11-04 09:00")]


@pytest.mark.parametrize(
    "table, after",
    [
        ("fact_vehicle_speed", False),
        ("fact_stop_arrival", True),
        ("stop_contacts", True),
    ],
)
def test_retrying_interrupted_late_load_matches_full_rebuild(spark, lake, table, after):
    stops = trip_stops(spark)
    early_df, late_df = (
        make_df(spark, "vehicle_pings", rows) for rows in (EARLY_LOAD, LATE_LOAD)
    )
    facts = (lake.silver.speed, lake.silver.arrivals)
    silver.apply_load(early_df, stops, lake.silver, load_id=1)
    unaffected_files = [list_data_files(fact, "date_key=2025-11-01") for fact in facts]

    with crash_on_write(table, after):
        silver.apply_load(late_df, stops, lake.silver, load_id=2)
    silver.apply_load(late_df, stops, lake.silver, load_id=2)

    assert_same_rows(
        lake.silver.arrivals.read(),
        arrivals.stop_arrivals(early_df.union(late_df), stops),
    )
    assert lake.silver.speed.read().count() == 6
    assert [
        list_data_files(fact, "date_key=2025-11-01") for fact in facts
    ] == unaffected_files
    assert silver.apply_load(late_df, stops, lake.silver, load_id=2) == {}


def test_load_restores_partitions_lost_in_interrupted_overwrite(spark, lake):
    stops = trip_stops(spark)
    facts = lake.silver.facts.current()
    early_df, late_df = (
        make_df(spark, "vehicle_pings", rows) for rows in (EARLY_LOAD, LATE_LOAD)
    )
    silver.apply_load(early_df, stops, lake.silver, load_id=1)
    shutil.rmtree(Path(facts.arrivals.location.path, "date_key=2025-11-01"))
    shutil.rmtree(Path(facts.contact_months.location.path, "month=2025-11-01"))
    silver.apply_load(late_df, stops, lake.silver, load_id=2)
    assert_same_rows(
        facts.arrivals.read(), arrivals.stop_arrivals(early_df.union(late_df), stops)
    )


def test_load_with_malformed_pings_avoids_redundant_scans(spark, lake, tmp_path):
    # The malformed pings are synthetic.
    columns = ("id", "route_id", "trip_id", "latitude", "speed", "ping_time")
    malformed_pings = [
        make_ping("12:00", ping_time=""),
        *(make_ping("12:00", **{column: None}) for column in columns),
    ]
    input_dir = write_inputs(
        tmp_path, {"vehicle_pings": [*malformed_pings, *malformed_pings, *EARLY_LOAD]}
    )
    early_df = read_input(spark, input_dir, "vehicle_pings")
    late_df = make_df(spark, "vehicle_pings", malformed_pings + LATE_LOAD)
    stops = trip_stops(spark)

    with scans_by_folder() as load_scans:
        counts = silver.apply_load(early_df, stops, lake.silver, load_id=1)
    # Simulate a stream appending the late pings to the speed fact before their load is applied.
    with scans_by_folder() as append_scans:
        appended_count, dates = silver.append_new_pings(
            late_df, lake.silver.speed, load_id=0
        )
    silver.apply_load(late_df, stops, lake.silver, load_id=2)

    assert counts == {"fact_vehicle_speed": 10, "arrival_dates": 4}
    assert (appended_count, dates) == (
        2,
        {None, *(date(2025, 11, day) for day in (1, 2, 3, 4))},
    )
    expected_speed_df = speed.speed_fact(early_df.union(late_df))
    assert_same_rows(
        lake.silver.speed.read().select(expected_speed_df.columns), expected_speed_df
    )
    assert_same_rows(
        lake.silver.arrivals.read(),
        arrivals.stop_arrivals(early_df.union(late_df), stops),
    )
    assert load_scans[f"{input_dir}/vehicle_pings.parquet"] == 1
    assert list(append_scans.values()) == [1, 1]


def test_empty_initial_load_is_recorded_and_writes_no_rows(spark, lake):
    empty_df = make_df(spark, "vehicle_pings", [])
    stops = trip_stops(spark)
    counts = silver.apply_load(empty_df, stops, lake.silver, load_id=1)
    assert counts == {"fact_vehicle_speed": 0, "arrival_dates": 0}
    assert silver.apply_load(empty_df, stops, lake.silver, load_id=1) == {}
    assert silver.apply_load(empty_df, stops, lake.silver, load_id=2) == counts
    assert lake.silver.arrivals.read().isEmpty()


def test_scheduler_runs_each_slot_once_and_catches_up(spark, lake):
    times = ["03 08:00", "04 00:30", "04 03:00", "05 08:00", "09 08:00", "10 08:00"]
    pings = [make_ping(f"2025-11-{time}") for time in times]
    rows = [
        (n, 1, ping["ingest_ts"], 200, json.dumps([to_feed_payload(ping)]))
        for n, ping in enumerate(pings)
    ]
    polls_df = make_df(spark, "vehicle_polls", rows)
    delayed_network_df = make_df(spark, "reference_polls", make_refresh(1, "12:00"))

    def run_at(time: str) -> dict[str, int]:
        return operation.run_due_jobs(
            polls_df, delayed_network_df, lake, date(2025, 11, 3), at(time)
        )

    assert run_at("03:00") == {}
    run_counts = run_at("2025-11-04 02:02")
    assert run_counts == {
        "network_refresh": 1,
        "vehicle_polling": 1,
        "silver": 2,
        "gold": 1,
    }
    assert run_at("2025-11-04 12:00") == {}
    assert run_at("2025-11-10 03:00") == {"vehicle_polling": 6, "silver": 6, "gold": 1}
    days = sorted(
        row.arrival_date.day for row in lake.gold.arrivals_daily.read().collect()
    )
    assert days == [3, 4, 5, 9]
    assert lake.bronze.vehicles.read().count() == 4


def test_skipped_refresh_logs_zero_rows_and_is_retried(spark, lake):
    responses = make_refresh(1, "01:00") + make_refresh(2, "2025-12-03 01:00")[:3]
    responses += make_refresh(3, "2025-12-04 01:00")
    poll_dfs = make_df(spark, "vehicle_polls", []), make_df(
        spark, "reference_polls", responses
    )
    for now in ("2025-11-03 02:00", "2025-12-03 02:00", "2025-12-04 02:00"):
        operation.run_due_jobs(*poll_dfs, lake, date(2025, 11, 3), at(now))

    log_df = lake.job_log.read().filter("job = 'network_refresh'").orderBy("ran_at")
    log_rows = log_df.selectExpr("month(due_at)", "outcome", "rows_written").collect()
    assert log_rows == [(11, "served", 10), (12, "skipped", 0), (12, "served", 10)]
    assert lake.bronze.network.version() == 3


def test_scheduler_uses_local_time_and_skips_no_date_when_dst_ends(spark, lake):
    # Service starts at 03:00 UTC until 25 October, and at 04:00 UTC from the next day on.
    pings = [
        make_ping(f"2025-10-{time}")
        for time in ("24 03:30", "25 03:30", "26 03:30", "26 04:30")
    ]
    rows = [
        (n, 1, ping["ingest_ts"], 200, json.dumps([to_feed_payload(ping)]))
        for n, ping in enumerate(pings)
    ]
    polls_df = make_df(spark, "vehicle_polls", rows)
    network_df = make_df(spark, "reference_polls", make_refresh(1, "2025-10-24 00:00"))
    for now in ("2025-10-25 23:02", "2025-10-27 00:02"):
        operation.run_due_jobs(
            polls_df, network_df, lake, date(2025, 10, 24), at(now), zone=SERVICE_TZ
        )

    nightly_runs = (
        lake.job_log.read().filter("job = 'silver'").orderBy("due_at").collect()
    )
    assert [f"{row.due_at:%d %H:%M}" for row in nightly_runs[-2:]] == [
        "25 23:02",
        "27 00:02",
    ]
    stored_hours = sorted(
        f"{row.timestamp:%d %H}" for row in lake.silver.speed.read().collect()
    )
    assert stored_hours == ["24 03", "25 03", "26 04"]
