"""Tests for bronze ingestion and compaction. Malformed response bodies are synthetic."""

import json
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbline.plans import compaction, landing, validation
from kerbline.sources import saved_responses
from kerbline.sources.inputs import SCHEMAS
from kerbline.sources.tables import Table
from tests.building import STOPS, at, make_df, landed, make_ping, make_refresh
from tests.comparing import assert_same_rows
from tests.crashing import crash_on_write, list_data_files

POLLS = [
    (1, 1, at("23:59:50"), 200, '[{"id": 7, "extra": [1]}, null, {"id": "8"}]'),
    (2, 1, at("2025-11-04 00:00:15"), 200, '[{"id": 7}]'),
    (3, 1, at("2025-11-04 00:00:40"), 200, "[]"),
    (4, 1, at("2025-11-04 00:01:05"), 503, "[]"),
    (5, 1, at("2025-11-04 00:01:30"), None, None),
    (6, 1, at("2025-11-04 00:01:55"), 200, '[{"id": 7}, {"id"'),
]


@pytest.fixture
def fragments(spark):
    rows = [
        landed(make_ping(f"2025-11-0{day} 08:{minute:02}"))
        for day in (3, 4)
        for minute in range(9)
    ]
    return make_df(spark, "bronze_vehicles", rows)


@pytest.fixture
def fragmented(lake, fragments) -> Table:
    table = Table(
        lake.root / "fragmented", SCHEMAS["bronze_vehicles"], ("ingest_date",)
    )
    for _ in range(3):
        table.append(fragments)
    return table


def test_ingestion_appends_only_new_polls_and_records_rejections(spark, lake):
    landing.land_vehicles(
        make_df(spark, "vehicle_polls", POLLS[:1] + POLLS[3:4]), lake.bronze
    )
    counts = landing.land_vehicles(
        make_df(spark, "vehicle_polls", POLLS * 2), lake.bronze
    )

    assert counts == {"bronze_vehicles": 1, "rejected_polls": 2}
    bronze_rows = sorted(lake.bronze.vehicles.read().collect())
    assert [
        (*row[:2], json.loads(row.raw_json), row.vehicle_id) for row in bronze_rows
    ] == [
        (1, 1, {"id": 7, "extra": [1]}, 7),
        (1, 2, None, None),
        (1, 3, {"id": "8"}, None),
        (2, 1, {"id": 7}, 7),
    ]
    partitions = {file.parent.name for file in list_data_files(lake.bronze.vehicles)}
    assert partitions == {"ingest_date=2025-11-03", "ingest_date=2025-11-04"}
    rejected_rows = sorted(
        lake.bronze.rejected_polls.read().select("poll_id", "reason").collect()
    )
    assert rejected_rows == [(4, "http_error"), (5, "no_response"), (6, "not_an_array")]


def test_only_a_complete_refresh_replaces_the_network(spark, lake):
    def apply_refresh(polls: list[dict]) -> dict:
        return landing.refresh_network(
            make_df(spark, "reference_polls", polls), lake.bronze
        )

    def count_stops_by_refresh() -> list[tuple]:
        stops_df = lake.bronze.network.read().filter("feed = 'stops'")
        return stops_df.groupBy("refresh_id").count().collect()

    assert apply_refresh(make_refresh(1, "2025-09-01 01:00"))["bronze_stop_times"] == 7
    assert (
        apply_refresh(make_refresh(2, "2025-10-01 01:00", stops=STOPS[:2])[:3])[
            "skipped_refreshes"
        ]
        == 1
    )
    assert count_stops_by_refresh() == [(1, 3)]

    latest_refresh = make_refresh(3, "2025-11-01 01:00", stops=STOPS[:1])
    with crash_on_write("b", after=True):
        apply_refresh(latest_refresh)
    assert count_stops_by_refresh() == [(1, 3)]
    apply_refresh(latest_refresh)
    assert count_stops_by_refresh() == [(3, 1)]


def test_saved_response_files_are_read_as_polls(spark, tmp_path):
    response_bodies = {
        "vehicles/4/20251103T080000.json": '[\n{"id": 1}\n]',
        "vehicles/4/20251103T080025.503.json": "busy",
        "vehicles/4/20251103T080050.json.part": "[",
        "stops/2/20251101T010000.json": "[]",
    }
    for name, body in response_bodies.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(body)

    vehicle_polls = saved_responses.vehicle_polls(spark, str(tmp_path)).collect()
    assert len({poll.poll_id for poll in vehicle_polls}) == 2
    assert sorted(poll[1:] for poll in vehicle_polls) == [
        (4, at("08:00:00"), 200, '[\n{"id": 1}\n]'),
        (4, at("08:00:25"), 503, "busy"),
    ]
    network_polls = saved_responses.read_network_polls(spark, str(tmp_path)).collect()
    assert [poll[1:] for poll in network_polls] == [
        (2, "stops", at("2025-11-01 01:00"), 200, "[]")
    ]


def test_every_ping_is_either_accepted_or_quarantined(spark, lake):
    rows = [
        make_ping("08:00", trip_id=None, speed=None),
        make_ping("08:00", id=None, ping_time="n/a"),
        make_ping("08:00", ping_time="n/a"),
        make_ping("08:00", received="07:59"),
        *[make_ping("08:00", latitude=91.0)] * 2,
    ]
    bronze_rows = [*map(landed, rows), ("[]", at("08:00"), date(2025, 11, 3))]
    counts = validation.quarantine_pings(
        make_df(spark, "bronze_vehicles", bronze_rows), lake.silver
    )

    reason_counts = {
        "not_object": 1,
        "no_vehicle": 1,
        "bad_time": 1,
        "future_time": 1,
        "bad_position": 2,
    }
    assert counts == {"accepted": 1, **reason_counts}
    accepted_df = validation.read_accepted(lake.silver.checked_pings)
    assert_same_rows(accepted_df, make_df(spark, "vehicle_pings", rows[:1]))
    rejected_rows = validation.read_rejected(lake.silver.checked_pings).collect()
    assert sorted(row.raw_json for row in rejected_rows) == sorted(
        text for text, _, _ in bronze_rows[1:]
    )


def test_invalid_readings_are_quarantined_with_first_rejection_reason(spark, lake):
    rows = [make_ping("08:00", speed=speed) for speed in (0, 120, 120, 121, -1, None)]
    rows += [
        make_ping("08:00", id=None, speed=500),
        make_ping("08:00", ping_time="n/a", speed=600),
    ]
    validation.validate_readings(make_df(spark, "vehicle_pings", rows), lake.silver)

    table = lake.silver.checked_readings
    assert sorted(row.speed for row in validation.read_accepted(table).collect()) == [
        0,
        120,
    ]
    reasons = {500: "no_vehicle", 600: "bad_time"} | dict.fromkeys(
        (121, -1, None), "bad_speed"
    )
    assert (
        dict(validation.read_rejected(table).select("speed", "reason").collect())
        == reasons
    )


def test_compaction_merges_files_in_closed_partitions_and_preserves_rows(
    fragmented, fragments
):
    open_partition_files = list_data_files(fragmented, "ingest_date=2025-11-04")
    assert compaction.compact(fragmented, before=date(2025, 11, 4))["dates"] == 1

    assert len(list_data_files(fragmented, "ingest_date=2025-11-03")) == 1
    assert list_data_files(fragmented, "ingest_date=2025-11-04") == open_partition_files
    assert_same_rows(fragmented.read(), fragments.union(fragments).union(fragments))
    assert compaction.compact(fragmented, target_bytes=100)["dates"] == 0


def test_compaction_splits_large_partition_of_identical_rows_evenly(spark, lake):
    table = Table(lake.root / "copies", SCHEMAS["bronze_vehicles"], ("ingest_date",))
    duplicates_df = make_df(
        spark, "bronze_vehicles", [landed(make_ping("08:00"))] * 3000
    )
    table.write(duplicates_df.repartition(12), "append")
    total_bytes = sum(file.stat().st_size for file in list_data_files(table))

    compaction.compact(table, target_bytes=total_bytes // 3 + 1)
    row_counts = [pq.read_metadata(file).num_rows for file in list_data_files(table)]
    assert sum(row_counts) == 3000 and row_counts == [pytest.approx(1000, rel=0.2)] * 3


def test_compaction_restores_partition_lost_during_overwrite(fragmented, fragments):
    with crash_on_write(fragmented.name):
        compaction.compact(fragmented)
    # Simulate the worst-case crash: old files are deleted but new ones are not yet committed.
    shutil.rmtree(Path(fragmented.location.path, "ingest_date=2025-11-03"))

    assert compaction.compact(fragmented)["restored_rows"] == 27
    assert_same_rows(fragmented.read(), fragments.union(fragments).union(fragments))
