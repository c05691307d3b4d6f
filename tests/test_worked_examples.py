"""Test each query on a small input against hand-calculated expected results.

Unless a case overrides them, the network comes from ``tests.building`` and pings are at stop 1.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest

from kerbline.queries.catalogue import QUERIES
from tests.building import STOP_TIMES, STOPS, at, make_ping, write_inputs
from tests.comparing import diff_tables

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = (
    date(2025, 11, n) for n in range(3, 9)
)


def make_distinct_vehicle_pings(
    *times: str, metres: float = 0, first: int = 1, **overrides
) -> list[dict]:
    """Build one ping per timestamp, with sequential vehicle IDs starting at ``first``."""
    return [
        make_ping(time, metres, id=vehicle_id, **overrides)
        for vehicle_id, time in enumerate(times, first)
    ]


def make_hourly_arrivals(arrivals_by_day: dict[date, int]) -> list[dict]:
    """Build the given number of arrival pings for each day, hourly from 10:00."""
    daily_counts = arrivals_by_day.items()
    return [
        make_ping(f"{day} {10 + hour}:00")
        for day, count in daily_counts
        for hour in range(count)
    ]


def make_stationary_pings(
    cell_lat: int, cell_lon: int, first: int, count: int = 3
) -> list[dict]:
    """Build pings for stationary vehicles at the centre of a grid cell (4,096 cells per degree)."""
    coordinates = {
        "latitude": (cell_lat + 0.5) / 4096,
        "longitude": (cell_lon + 0.5) / 4096,
    }
    return make_distinct_vehicle_pings(
        *["08:00"] * count, first=first, speed=0, **coordinates
    )


ARRIVAL_COUNTS_BY_DAY = {
    MONDAY: 4,
    TUESDAY: 4,
    WEDNESDAY: 3,
    THURSDAY: 4,
    FRIDAY: 6,
    SATURDAY: 1,
}

# Query name -> (input, expected rows). The input is a list of pings or a dict of tables.
CASES = {
    "arrival_sessions": (
        [
            make_ping("08:00", 10),
            make_ping("08:25", 4, trip_id="B"),
            make_ping("08:25", 7),
            make_ping("08:50:01", 3),
        ],
        [
            (1, 1, at("08:00"), at("08:25"), 3, 2, 1500, 4),
            (1, 1, at("08:50:01"), at("08:50:01"), 1, 1, 0, 3),
        ],
    ),
    # With a 30 m radius, the middle ping merges vehicle 1's two sessions.
    # Downsampling drops vehicle 2's second ping.
    "arrival_rule_comparison": (
        [
            make_ping("08:00"),
            make_ping("08:20", 25),
            make_ping("08:40"),
            make_ping("08:00", id=2),
            make_ping("09:00", id=2),
        ],
        [
            (20, False, 8, MONDAY, 4, 2, 1),
            (20, True, 8, MONDAY, 3, 2, 1),
            (30, False, 8, MONDAY, 3, 2, 1),
            (30, True, 8, MONDAY, 2, 2, 1),
        ],
    ),
    "arrival_trip_sequence": (
        make_distinct_vehicle_pings(
            "08:05:59", "08:05:59", "00:10", f"{SATURDAY} 09:00"
        ),
        [
            (8, 1, MONDAY, 1, 3, at("00:10"), 10, 0),
            (8, 1, MONDAY, 2, 1, at("08:05:59"), 485, 0),
            (8, 1, MONDAY, 3, 2, at("08:05:59"), 485, 0),
            (8, 1, SATURDAY, 1, 4, at(f"{SATURDAY} 09:00"), 540, 1),
        ],
    ),
    # Headways of 0, 10 and 20 minutes.
    "arrivals_headway": (
        make_distinct_vehicle_pings(
            "08:00", "08:00", "08:10", "08:30", f"{TUESDAY} 00:01"
        ),
        [(8, 1, MONDAY, 4, 10, 0, 20, 10, 500 / 60), (8, 1, TUESDAY, 1, *[None] * 5)],
    ),
    "arrivals_rollup": (
        {
            "vehicle_pings": [
                make_ping("08:00"),
                make_ping("09:00", 500, trip_id="B"),
                make_ping("10:00", route_id=9),
            ],
            "routes": [(8, "Eight", None, 3)],
            "trips": [("A", 8, 1)],
        },
        [
            ("network", None, None, None, None, 3, 1, 2, 1),
            ("type", 3, None, None, None, 2, 1, 2, 1),
            ("type", None, None, None, None, 1, 1, 1, 1),
            ("route", 3, 8, None, "Eight", 2, 1, 2, 1),
            ("route", None, 9, None, None, 1, 1, 1, 1),
            ("direction", 3, 8, 1, "Eight", 1, 1, 1, 1),
            ("direction", 3, 8, None, "Eight", 1, 1, 1, 1),
            ("direction", None, 9, 1, None, 1, 1, 1, 1),
        ],
    ),
    # The mean headway is 20 minutes at both stops; exactly 25% of it does not count as bunching.
    "vehicle_bunching": (
        make_distinct_vehicle_pings("08:00", "08:05", "08:40")
        + make_distinct_vehicle_pings("09:00", "09:04:59", "09:40", metres=500),
        [(2, "A", 2, at("09:04:59"), 1, 299, 1200)],
    ),
    # A simultaneous arrival does not count as a connection; one exactly 30 minutes later does.
    "transfer_waits": (
        make_distinct_vehicle_pings("08:00", "08:20", "09:00:01")
        + make_distinct_vehicle_pings("08:00", "08:30", first=4, route_id=9),
        [(1, 8, 9, 3, 2, 1200, 1800), (1, 9, 8, 2, 1, 1200, 1200)],
    ),
    # Vehicle 3 exceeds the maximum travel time by one second, and vehicle 4 skips a stop.
    "segment_travel_times": (
        make_distinct_vehicle_pings(*["08:00"] * 4)
        + make_distinct_vehicle_pings("08:01", "08:25", "08:25:01", metres=500)
        + [make_ping("08:05", 1000, id=4)],
        [(1, 2, 2, 780, 60, 1500)],
    ),
    # October has no data, so November's month-over-month metrics are null.
    "route_monthly_trend": (
        [
            make_ping("2025-08-31 08:00", speed=10),
            make_ping("2025-09-01 08:00", speed=20),
            make_ping("2025-09-01 09:00", speed=30),
            make_ping("08:00", speed=40),
        ],
        [
            (8, date(2025, 8, 1), 1, 10, 1, 1, 1, None, None),
            (8, date(2025, 9, 1), 2, 25, 2, 1, 2, 2.5, 2),
            (8, date(2025, 11, 1), 1, 40, 1, 1, 1, None, None),
        ],
    ),
    # Wednesday is exactly 25% below the baseline of four arrivals, so it is not an outlier.
    "outlier_service_days": (
        make_hourly_arrivals(ARRIVAL_COUNTS_BY_DAY),
        [
            (8, MONDAY, 0, 4, at(f"{MONDAY} 10:00"), 4, False),
            (8, TUESDAY, 0, 4, at(f"{TUESDAY} 10:00"), 4, False),
            (8, WEDNESDAY, 0, 3, at(f"{WEDNESDAY} 10:00"), 4, False),
            (8, THURSDAY, 0, 4, at(f"{THURSDAY} 10:00"), 4, False),
            (8, FRIDAY, 0, 6, at(f"{FRIDAY} 10:00"), 4, True),
            (8, SATURDAY, 1, 1, at(f"{SATURDAY} 10:00"), 1, False),
        ],
    ),
    "schedule_without_outlier_days": (
        make_hourly_arrivals(ARRIVAL_COUNTS_BY_DAY),
        [
            (8, 1, "Stop 1", n, 0, f"{9 + n}:00", count, 0)
            for n, count in enumerate((4, 4, 4, 3), 1)
        ]
        + [(8, 1, "Stop 1", 1, 1, "10:00", 1, None)],
    ),
    # Standard deviations of exactly 10 minutes, 11 minutes, and null (a single sample).
    "schedule_reliability": (
        [make_ping(f"2025-11-0{3 + day} 08:{10 * day:02}") for day in range(3)]
        + [make_ping(f"2025-11-0{3 + day} 10:{11 * day:02}") for day in range(3)]
        + [make_ping("12:00")],
        [
            (8, 1, "Stop 1", 1, 0, "08:10", 3, 10, True, 1 / 3),
            (8, 1, "Stop 1", 2, 0, "10:11", 3, 11, False, 1 / 3),
            (8, 1, "Stop 1", 3, 0, "12:00", 1, None, False, 1 / 3),
        ],
    ),
    # The scheduled times are 08:10 and 08:30, so 08:20 is equally close to both.
    "schedule_deviation": (
        make_distinct_vehicle_pings("08:00", "08:30", f"{TUESDAY} 08:20:59"),
        [
            (1, 8, 1, at("08:00"), "08:10", -10),
            (2, 8, 1, at("08:30"), "08:30", 0),
            (3, 8, 1, at(f"{TUESDAY} 08:20:59"), "08:10", 10),
        ],
    ),
    "trip_runs": (
        [
            make_ping("08:50"),
            make_ping("09:15", route_id=9),
            make_ping("09:40:01"),
            make_ping("09:41", trip_id="B"),
        ],
        [
            (1, 1, "A", 8, at("08:50"), at("09:15"), 2, 1500),
            (1, 2, "A", 8, at("09:40:01"), at("09:40:01"), 1, 0),
            (1, 3, "B", 8, at("09:41"), at("09:41"), 1, 0),
        ],
    ),
    # End times are inclusive, so Monday's run overlaps Tuesday's first run at 00:10.
    "peak_fleet": (
        [
            make_ping("23:50"),
            *make_distinct_vehicle_pings(*[f"{TUESDAY} 00:10"] * 2),
            make_ping(f"{TUESDAY} 08:00", id=2),
        ],
        [
            (8, MONDAY, 1, 1, 1, at("23:50")),
            (8, TUESDAY, 2, 1, 2, at(f"{TUESDAY} 00:10")),
        ],
    ),
    # An interval of exactly five minutes across midnight counts; a longer one and a GPS jump do not.
    "vehicle_daily_distance": (
        [
            make_ping("23:58"),
            make_ping(f"{TUESDAY} 00:03", 1500),
            make_ping(f"{TUESDAY} 00:08:01", 1600, route_id=9),
            make_ping(f"{TUESDAY} 00:09", 9000),
        ],
        [
            (1, MONDAY, 1, 0, 1, at("23:58"), at("23:58"), 0, 0),
            (
                1,
                TUESDAY,
                3,
                1,
                2,
                at(f"{TUESDAY} 00:03"),
                at(f"{TUESDAY} 00:09"),
                1.5,
                1 / 12,
            ),
        ],
    ),
    "stop_detection_coverage": (
        [
            make_ping("08:00"),
            make_ping("08:01"),
            make_ping("08:05", 500),
            make_ping("10:00"),
        ],
        [("A", 1, 1, 2, 2, 1), ("A", 2, 2, 2, 1, 0.5), ("A", 3, 3, 2, 0, 0)]
        + [("B", stop, stop, 0, 0, None) for stop in (1, 2, 3)]
        + [("C", 3, 1, 0, 0, None)],
    ),
    # Two diagonally adjacent dense cells form one cluster. A sparse cell does not connect
    # clusters, and pings near a listed stop are excluded.
    "unlisted_halts": (
        make_stationary_pings(100, 101, first=1)
        + make_stationary_pings(101, 100, first=4)
        + make_stationary_pings(102, 100, first=7, count=2)
        + make_stationary_pings(103, 100, first=9)
        + make_distinct_vehicle_pings(*["09:00"] * 3, metres=49, speed=0),
        [
            (100, 101, 2, 6, 6, 101 / 4096, 101 / 4096),
            (103, 100, 1, 3, 3, 103.5 / 4096, 100.5 / 4096),
        ],
    ),
    # The local 03:00 hour occurs twice when daylight saving time ends.
    "speed_hourly_local_time": (
        [
            make_ping("2025-10-26 00:30"),
            make_ping("2025-10-26 01:30"),
            make_ping("2025-10-26 22:00"),
        ],
        [
            (8, at("2025-10-26 00:00"), date(2025, 10, 26), 3, 180, 1, Decimal(20), 1),
            (8, at("2025-10-26 01:00"), date(2025, 10, 26), 3, 120, 1, Decimal(20), 1),
            (8, at("2025-10-26 22:00"), date(2025, 10, 27), 0, 120, 0, Decimal(20), 1),
        ],
    ),
    "route_congestion_profile": (
        [
            make_ping("08:00", speed=0),
            make_ping(f"{TUESDAY} 08:00", speed=20),
            make_ping("07:00", speed=10),
            make_ping("07:01", speed=121),
            make_ping(f"{SATURDAY} 08:00", speed=50),
        ],
        [
            (8, 0, 7, 1, 1, 10, 0, 0.5, 1),
            (8, 0, 8, 2, 2, 10, 0.5, 0.5, 2),
            (8, 1, 8, 1, 1, 50, 0, 2.5, 1),
        ],
    ),
    "congestion_grid": (
        [
            make_ping("08:00", speed=0),
            make_ping("08:59", speed=30, id=2, route_id=None),
            make_ping("08:01", speed=0, latitude=-0.001, longitude=0.001),
        ],
        [(12032, 7372, 8, 2, 2, 1, 15, 30, 0.5), (-1, 0, 8, 1, 1, 1, 0, None, 1)],
    ),
    # An interval of exactly one minute does not count as a gap.
    "polling_gaps": (
        {
            "vehicle_polls": [
                (1, 1, at("08:00"), 200, "[]"),
                (2, 1, at("08:01"), 200, "[]"),
                *[(3, 1, at("08:01:30"), 503, "[]")] * 2,
                (4, 1, at("08:02:00.5"), 200, "[1]"),
                (5, 2, at("09:00"), 200, "[]"),
            ]
        },
        [(1, at("08:01"), at("08:02:00.5"), 60.5, 1)],
    ),
    # Ingestion delays of exactly 30 minutes, one second less, and minus one minute,
    # plus a duplicate received on Tuesday.
    "ingest_lateness": (
        [
            make_ping("08:00", received="08:30"),
            make_ping("08:00:01", received="08:30"),
            make_ping(f"{TUESDAY} 00:00", received="23:59"),
            make_ping("08:00", ping_time="n/a"),
            make_ping("08:00", received=f"{TUESDAY} 08:00"),
        ],
        [(MONDAY, 4, 4, 0, 1, 1, 1, 1, 1799), (TUESDAY, 1, 0, 1, 0, 0, 0, 0, None)],
    ),
    "reference_integrity": (
        {
            "vehicle_pings": [make_ping("08:00", route_id=9)] * 2
            + [make_ping("08:00", trip_id="Z")],
            "routes": [(8,)],
            "trips": [("A", 8), ("B", 7)],
            "stop_times": [("A", 1, 1), ("C", 5, 1)],
            "stops": [STOPS[0], (2, "Nowhere", 0.0, 0.0)],
        },
        [
            ("ping_unknown_route", "9", 2),
            ("ping_route_mismatch", "A", 2),
            ("ping_unknown_trip", "Z", 1),
            ("ping_trip_without_stops", "Z", 1),
            ("call_unknown_stop", "5", 1),
            ("call_unknown_trip", "C", 1),
            ("trip_unknown_route", "7", 1),
            ("stop_bad_position", "2", 1),
            ("stop_unused", "2", 1),
        ],
    ),
    "data_quality_daily": (
        [
            *[make_ping("08:00")] * 2,
            make_ping("08:00", 250, id=2),
            make_ping("08:00", id=3, trip_id=None),
            make_ping(f"{TUESDAY} 08:00", id=None),
        ],
        [(MONDAY, 2, 2, 1, 1, 0.5), (TUESDAY, 1, 0, 0, 0, None)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future for each selected case's result, keyed by query name.

    Small queries spend most of their time waiting, so they are run concurrently.
    """

    def write_case_inputs(name: str) -> str:
        inputs = CASES[name][0]
        tables = inputs if isinstance(inputs, dict) else {"vehicle_pings": inputs}
        network = {"stops": STOPS, "stop_times": STOP_TIMES}
        return write_inputs(tmp_path_factory.mktemp("case"), network | tables)

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    items = (item for item in request.session.items if item.path == request.path)
    query_names = [item.callspec.params["name"] for item in items]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(run_query, name, write_case_inputs(name))
            for name in query_names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    actual = results[name].result()
    expected_rows = [
        dict(zip(actual.column_names, row, strict=True)) for row in CASES[name][1]
    ]
    assert not diff_tables(actual, pa.Table.from_pylist(expected_rows, actual.schema))
