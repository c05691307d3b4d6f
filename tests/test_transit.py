"""Test the arrival, speed and timetable rules on cases small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from kerbline.transit import arrivals, pings, places, speed, tracks
from tests.building import at, make_df, make_ping, trip_stops


def compute_stop_arrivals(spark, rows, **network_kwargs):
    return arrivals.stop_arrivals(
        make_df(spark, "vehicle_pings", rows), trip_stops(spark, **network_kwargs)
    )


@pytest.mark.parametrize(
    "rows, times",
    [
        pytest.param(
            [make_ping("08:00", 19.9), make_ping("09:00", 20.1)], ["08:00"], id="radius"
        ),
        pytest.param(
            [make_ping("08:00"), make_ping("08:25")], ["08:00"], id="exactly the gap"
        ),
        pytest.param(
            [make_ping("08:00"), make_ping("08:25:00.000001")],
            ["08:00", "08:25:00.000001"],
            id="just over the gap",
        ),
        pytest.param(
            [
                make_ping(f"{hour}:{minute}0")
                for hour in range(10, 14)
                for minute in (0, 2, 4)
            ],
            ["10:00"],
            id="lingering for hours",
        ),
        pytest.param(
            [make_ping("23:50"), make_ping("2025-11-04 00:05")],
            ["23:50"],
            id="over midnight",
        ),
        pytest.param(
            [make_ping("08:00"), make_ping("08:10", trip_id="B")],
            ["08:00"],
            id="change of trip",
        ),
        pytest.param(
            [make_ping("08:00"), make_ping("08:01", id=2)],
            ["08:00", "08:01"],
            id="two vehicles",
        ),
        pytest.param(
            [make_ping("08:00", trip_id="C"), make_ping("09:00", trip_id=None)],
            [],
            id="no call",
        ),
        pytest.param([make_ping("08:00")] * 50, ["08:00"], id="polled again"),
    ],
)
def test_arrival_detection_rules(spark, rows, times):
    actual = compute_stop_arrivals(spark, rows).collect()
    assert sorted(row.arrival_timestamp for row in actual) == [
        at(time) for time in times
    ]


def test_prev_arrival_is_last_detection_of_previous_visit(spark):
    actual_df = compute_stop_arrivals(
        spark, [make_ping("08:00"), make_ping("08:20"), make_ping("2025-11-09 10:00")]
    )
    assert sorted(actual_df.select("arrival_timestamp", "prev_arrival").collect()) == [
        (at("08:00"), None),
        (at("2025-11-09 10:00"), at("08:20")),
    ]


def test_loop_trip_yields_one_arrival_with_lowest_stop_sequence(spark):
    loop_stop_times = [("A", 1, 9), ("A", 2, 5), ("A", 1, 2)]
    actual_df = compute_stop_arrivals(
        spark, [make_ping("08:00")], stop_times=loop_stop_times
    )
    assert actual_df.select("stop_id", "stop_sequence").collect() == [(1, 2)]


@pytest.mark.parametrize(
    "track, missed",
    [
        pytest.param([0, 399, 699], [(2, "08:01:20", True)], id="between two reports"),
        pytest.param([299, 899], [(2, "08:00:20", False)], id="in a long step"),
        pytest.param([469, 529, 469, 529], [(2, "08:00:31", True)], id="to and fro"),
        pytest.param([470, 530, 470, 500], [], id="in a visit that has a detection"),
    ],
)
def test_interpolates_passing_time_for_undetected_stop(spark, track, missed):
    rows = [
        make_ping(f"08:0{minute}", metres - 0.1) for minute, metres in enumerate(track)
    ]
    pings_df = make_df(spark, "vehicle_pings", rows)
    stops_df = trip_stops(spark)
    points_df = tracks.track_points(pings_df)
    detections_df = arrivals.find_raw_detections(pings_df, stops_df)
    actual_df = places.find_missed_passings(points_df, detections_df, stops_df)
    expected = [(stop, at(time), is_certain) for stop, time, is_certain in missed]
    assert actual_df.select("stop_id", "passed_at", "is_certain").collect() == expected


def test_position_changes_drops_consecutive_duplicate_positions(spark):
    rows = [
        make_ping("08:59"),
        make_ping("09:00"),
        make_ping("09:01", 50),
        make_ping("12:00"),
        make_ping("15:00"),
    ]
    actual = pings.position_changes(make_df(spark, "vehicle_pings", rows)).collect()
    assert sorted(row.ping_time[11:16] for row in actual) == ["08:59", "09:01", "12:00"]


def test_hourly_speed_rounds_half_up_and_returns_null_on_overflow(spark):
    rows = [
        make_ping(f"08:{minute:02}", speed=int(minute == 0)) for minute in range(20)
    ]
    rows += [
        make_ping("09:00", speed=1023),
        make_ping("10:00", speed=None),
        make_ping("10:01", id=None),
    ]
    hourly_df = speed.hourly_speed(
        speed.speed_fact(make_df(spark, "vehicle_pings", rows))
    )
    assert sorted(hourly_df.select("hour", "avg_speed", "sample_count").collect()) == [
        (8, Decimal("0.1"), 20),
        (9, None, 1),
        (10, Decimal("20.0"), 1),
    ]
