"""Tests for GTFS export and dimension schema inference. Unusual names and values are synthetic."""

import csv
from datetime import date
from pathlib import Path

import pytest

from kerbline.plans import gtfs, inference
from kerbline.sources.tables import VersionedTableGroup
from kerbline.transit import arrivals, tracks
from tests.building import STOPS, at, make_df, make_ping, trip_stops

SPECIAL_CHARS_NAME = ' Piața "Unirii", \\ nord '


def run_export(
    spark, exports: VersionedTableGroup, ping_rows: list[dict], stops: list[tuple]
) -> dict:
    pings_df = make_df(spark, "vehicle_pings", ping_rows)
    network_rows = {
        "stops": stops,
        "trips": [("A", 5), ("B", 404)],
        "routes": [(5, "5", SPECIAL_CHARS_NAME, 3)],
    }
    network_dfs = {
        name: make_df(spark, name, rows) for name, rows in network_rows.items()
    }
    runs_df = tracks.split_into_runs(tracks.track_points(pings_df))
    return gtfs.export(
        runs_df, arrivals.detections(pings_df, trip_stops(spark)), network_dfs, exports
    )


def test_exports_journeys_as_gtfs_trips_and_keeps_previous_version_on_failure(
    spark, lake
):
    exports = VersionedTableGroup(lake.root, gtfs.Feed)
    stops = [(1, SPECIAL_CHARS_NAME, *STOPS[0][2:]), STOPS[1]]
    loop_pings = [
        make_ping("23:50"),
        make_ping("23:51:30.9"),
        make_ping("23:59", 500),
        make_ping("2025-11-04 00:09:05"),
    ]
    other_pings = [
        make_ping(f"1{hour}:00", id=2, trip_id=trip_id)
        for hour, trip_id in enumerate("ABC")
    ]
    counts = run_export(spark, exports, loop_pings * 2 + other_pings, stops)
    with pytest.raises(RuntimeError, match="stop_times.stop_id"):
        run_export(spark, exports, loop_pings[:3], stops[:1])

    assert counts == dict.fromkeys(gtfs.OUTCOMES, 1)
    journey_key = "1-1", 5, date(2025, 11, 3)
    assert sorted(exports.current().timetable().collect()) == [
        (*journey_key, 1, 1, "23:50:00", "23:51:30"),
        (*journey_key, 2, 2, "23:59:00", "23:59:00"),
        (*journey_key, 3, 1, "24:09:05", "24:09:05"),
    ]
    part_files = Path(exports.current().location.path, "stops.txt").glob("*.csv")
    readers = (
        csv.DictReader(file.read_text(encoding="utf-8").splitlines())
        for file in part_files
    )
    assert {row["stop_name"] for reader in readers for row in reader} == {
        SPECIAL_CHARS_NAME,
        "Stop 2",
    }


def test_schema_inference_uses_common_type_for_each_field(spark, lake):
    json_texts = [
        '{"id": 1, "ID": 1.50, "a.`b": "x", "": true, "big": 1, "list": [1, {}],'
        ' "map": {"a":1,"b":2}}',
        '{"id": -0, "ID": "1.50", "none": null, "big": 9223372036854775808, "list": [1,{}]}',
        '{"map": { "b": 2, "a": 1 }, "list": null, "big": 1e0, "a.`b": "\\u0078"}',
        "{}",
        '{"cut": ',
    ]
    rows = [("stops", text, at("01:00"), date(2025, 11, 3)) for text in json_texts]
    bronze_df = make_df(spark, "bronze_reference", rows)
    counts = inference.build_inferred_dimensions(bronze_df, lake.silver)
    dimensions = inference.read_inferred_dimensions(lake.silver)

    assert (counts["dim_stops"], counts["dim_stops_rejected"], counts["dim_trips"]) == (
        4,
        1,
        0,
    )
    assert inference.profile_dimension(dimensions["trips"]).isEmpty()
    assert sorted(inference.profile_dimension(dimensions["stops"]).collect()) == [
        ("", "boolean", 4, 1, 1),
        ("ID", "string", 4, 2, 1),
        ("a.`b", "string", 4, 2, 1),
        ("big", "double", 4, 3, 2),
        ("id", "bigint", 4, 2, 2),
        ("list", "array", 4, 2, 1),
        ("map", "object", 4, 2, 1),
        ("none", "string", 4, 0, 0),
    ]
