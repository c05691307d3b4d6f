"""A small synthetic transit dataset with a high rate of edge cases and invalid records.

Timestamps use coarse increments, so ties and gaps of exactly 5, 25 and 30 minutes are common. One
trip runs at the North Pole and one crosses the date line. Some JSON is deliberately malformed.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tests.building import (
    LONGITUDE,
    to_feed_payload,
    at,
    make_bronze_network,
    latitude_at,
    make_ping,
    make_refresh,
)

STOPS = [
    (1, "Gara", latitude_at(0), LONGITUDE),
    (2, "Piața", latitude_at(31), LONGITUDE),
    (3, "Piața", latitude_at(127), LONGITUDE + 0.0001),
    (4, None, latitude_at(410), LONGITUDE + 0.002),
    (5, "", latitude_at(410), LONGITUDE + 0.002),
    (6, "PIAȚA " + "lungă " * 200, latitude_at(1300), LONGITUDE - 0.004),
    (2**40, "Capăt 🚎", latitude_at(1900), LONGITUDE),
    (10, "Pole", 89.99995, 10.0),
    (11, "Beyond the pole", 89.9994, -171.0),
    (12, "West of the line", -16.5, 179.99995),
    (13, "East of the line", -16.5, -179.9994),
    (20, "No fix", 0.0, 0.0),
    (21, "Out of range", 91.0, 181.0),
    (22, "No position", None, LONGITUDE),
    (-23, "Unused", latitude_at(215), LONGITUDE),
]
CALLS = {
    "1_0": [1, 2, 3, 4, 6, 2**40],
    "1_1": [2**40, 6, 5, 3, 2, 1],
    "2_0": [1, 3, 20, 4, 5, 99, 6],
    "3_0": [1, 3, 6, 4, 1],
    "4_0": [10, 11],
    "5_0": [12, 13],
    "": [3],
    "6_0": [21, 22],
}
STOP_TIMES = [
    (trip, stop, 10 * min(position, 4))
    for trip, stops in CALLS.items()
    for position, stop in enumerate(stops)
] + [("1_0", 2, 10)]
TRIPS = [
    ("1_0", 1, 0, "Capăt"),
    ("1_1", 1, 1, None),
    ("2_0", 2, None, ""),
    ("4_0", 44, 0, "N"),
]
ROUTES = [(1, "1", "Gara - Capăt", 11), (2, None, None, 3), (3, "1", "Inel", None)]

_DAYS = ["10-24", "10-25", "10-26", "10-27", "10-28", "10-29", "10-30", "10-31"]
_DAYS += ["11-01", "11-03", "11-04", "11-05", "11-10", "11-11"]
_VEHICLES = [1, 1, 1, 2, 3, 4, 2**50]
_STEPS = [0, 25, 25, 60, 60, 60, 300, 300, 300.000001, 1500, 1500.000001]
_DELAYS = [0, 30, 30, 30, 600, 600, 600, 1799.999999, 1800, 86400, 9 * 86400, -1]
_OFFSETS_M = [0, 0, 3, 9, 12, 19.9, 20.1, 29, 55, 55, 170, 730]
_INVALID_OVERRIDES = [
    {"id": None},
    {"route_id": None},
    {"route_id": 77},
    {"trip_id": None},
    {"trip_id": None, "route_id": None},
    {"trip_id": "1_1"},
    {"trip_id": " 1_0"},
    {"speed": None},
    {"speed": -1},
    {"speed": 121},
    {"speed": 1023, "route_id": 88},
    {"latitude": None},
    {"latitude": math.nan},
    {"latitude": 0.0, "longitude": 0.0},
    {"latitude": -0.0, "longitude": 0.0},
    {"latitude": 91.0, "longitude": 181.0},
    {"latitude": -40.0, "longitude": -150.0},
    {"ping_time": None},
    {"ping_time": "n/a"},
    {"ping_time": " 2025-11-03T08:00:00Z"},
    {"ping_time": "2025-02-30T08:00:00"},
    {"ping_time": "2025-11-03T24:00:00"},
    {"ping_time": "1970-01-01T00:00:00Z"},
    {"ping_time": "1969-12-31T23:59:59.5Z"},
    {"ping_time": "2036-02-07 06:28:16"},
    {"ping_time": "0001-01-01T00:00:00Z"},
    {"ping_time": "1582-10-04T12:00:00Z"},
    {"ping_time": "9999-12-30T23:59:59Z"},
]
_EDGE_CASE_ELEMENTS = [
    "null",
    "17",
    '"text with \\"quotes\\""',
    "[1,2]",
    "{}",
    '{"id":"5","trip_id":7,"speed":12.5,"latitude":"47.0","longitude":28}',
    '{"ID":1,"position":{"id":3,"latitude":1.5},"trip_id":true,"doors":[true,null]}',
    '{"id":9,"speed":3000000000,"trip_id":"1_0","timestamp":"2025-11-04 08:00:00"}',
]
_MALFORMED_JSON = [
    "",
    " ",
    '{"id": 1, "trip_id": "1_',
    '{"id": 1} x',
    "<html>",
    "{'id': 1}",
]


def tables() -> dict[str, list]:
    rng = random.Random(7)
    pings = _generate_pings(rng)
    json_safe_pings = [
        row
        for row in pings
        if row["latitude"] is None or not math.isnan(row["latitude"])
    ]
    feed_rows = {"stop_times": STOP_TIMES, "trips": TRIPS, "routes": ROUTES}
    renamed_stops = [
        (1, "Autogara", latitude_at(0), LONGITUDE),
        (3, None, latitude_at(120), LONGITUDE),
    ]
    return {
        "vehicle_pings": pings,
        "bronze_vehicles": _generate_bronze_vehicles(json_safe_pings, rng),
        "vehicle_polls": _generate_vehicle_polls(json_safe_pings, rng),
        "stops": [*STOPS, (24, "Not a number", math.nan, LONGITUDE)],
        **feed_rows,
        "bronze_reference": make_bronze_network(
            stops=STOPS + STOPS[:2] + renamed_stops, **feed_rows
        )
        + [
            (feed, payload, at("01:00"), at("01:00").date())
            for feed in ("stops", "stop_times", "agency")
            for payload in [
                *_EDGE_CASE_ELEMENTS,
                *_MALFORMED_JSON,
                '{"trip_id": "3_0", "stop_id": 2}',
            ]
        ],
        "reference_polls": _generate_reference_polls(feed_rows, renamed_stops),
        "api_requests": _generate_requests(),
    }


def _generate_pings(rng: random.Random) -> list[dict]:
    stop_coords = {stop: (lat, lon) for stop, _, lat, lon in STOPS if lat is not None}
    rows = []
    for day in _DAYS:
        for vehicle in _VEHICLES:
            event_time = at(
                f"2025-{day} {rng.choice(['00:50', '05:55', '08:00', '08:00', '23:45'])}"
            )
            for trip in ["1_0", *rng.choices(list(CALLS), k=2)]:
                for stop in CALLS[trip]:
                    lat, lon = stop_coords.get(stop, stop_coords[1])
                    for _ in range(rng.choice([1, 1, 2, 3])):
                        event_time += timedelta(seconds=rng.choice(_STEPS))
                        report = {
                            "id": vehicle,
                            "route_id": int(trip[:1] or 1),
                            "trip_id": trip,
                            "latitude": lat
                            - (latitude_at(rng.choice(_OFFSETS_M)) - 47),
                            "longitude": lon,
                            "speed": rng.choice([0, 0, 0, 7, 18, 25, 41, 120]),
                        }
                        rows += _generate_deliveries(report, event_time, rng)
    return sorted(rows, key=lambda row: row["ingest_ts"])


def _generate_deliveries(
    report: dict, event_time: datetime, rng: random.Random
) -> list[dict]:
    """Generate one or more deliveries of a report; duplicates are not always identical."""
    rows = []
    for _ in range(rng.choice([1, 1, 2, 3])):
        ingest_ts = event_time + timedelta(seconds=rng.choice(_DELAYS))
        format_override = {"ping_time": str(event_time)} if rng.random() < 0.1 else {}
        invalid_override = rng.choice(_INVALID_OVERRIDES) if rng.random() < 0.15 else {}
        rows.append(
            make_ping(
                str(event_time),
                received=str(ingest_ts),
                **(report | format_override | invalid_override),
            )
        )
    return rows


def _generate_bronze_vehicles(pings: list[dict], rng: random.Random) -> list[tuple]:
    def make_payload(row: dict) -> str:
        if rng.random() < 0.05:
            return rng.choice(_EDGE_CASE_ELEMENTS + _MALFORMED_JSON)
        fields = list(to_feed_payload(row).items()) + [("seats", 12)] * (
            row["ingest_ts"].month == 11
        )
        return json.dumps(
            dict(rng.sample(fields, len(fields))), indent=rng.choice([None, 1])
        )

    return [(make_payload(row), row["ingest_ts"], row["ingest_date"]) for row in pings]


def _generate_vehicle_polls(pings: list[dict], rng: random.Random) -> list[tuple]:
    elements = [
        json.dumps(to_feed_payload(row)) for row in pings[:600]
    ] + 5 * _EDGE_CASE_ELEMENTS
    polls = []
    for run_id, start in enumerate(
        ["11-02 23:30", "11-03 05:50", "11-03 06:10", "11-04 12:00"]
    ):
        polled_at = at(f"2025-{start}")
        for _ in range(120):
            polled_at += timedelta(
                seconds=rng.choice([0, 25, 25, 25, 25, 60, 60.000001, 400])
            )
            status = 200
            body = f"[{', '.join(rng.choices(elements, k=rng.randrange(5)))}]"
            if rng.random() < 0.15:
                failures = [
                    (500, body),
                    (None, None),
                    (200, None),
                    (200, body[:-1]),
                    (200, "{}"),
                ]
                status, body = rng.choice([*failures, (200, body + "]")])
            polls += [(len(polls), run_id, polled_at, status, body)] * rng.choice(
                [1, 1, 1, 2]
            )
    return polls


def _generate_reference_polls(
    feed_rows: dict, renamed_stops: list[tuple]
) -> list[dict]:
    stop_snapshots = [
        STOPS,
        STOPS[1:],
        STOPS[3:],
        STOPS + renamed_stops,
        STOPS[:-2] + renamed_stops,
        STOPS[:1],
    ]
    refreshes = [
        make_refresh(
            refresh_id, f"2025-{refresh_id + 5:02}-02 01:00", stops=stops, **feed_rows
        )
        for refresh_id, stops in enumerate(stop_snapshots, start=1)
    ]
    refreshes[2][1]["http_status"] = 503
    refreshes[5][3]["body"] = "[{"
    first_attempt = refreshes[4][0] | {"poll_id": 5, "body": "[]"}
    unknown_feed = refreshes[5][0] | {"poll_id": 6, "feed": "agency"}
    return [poll for polls in refreshes for poll in polls] + [
        first_attempt,
        unknown_feed,
    ]


def _generate_requests() -> list[tuple]:
    date_bounds = [
        None,
        "",
        "2025-10-26",
        "2025-11-03",
        "2025-02-30",
        "2025-11-3",
        " 2025-10-26",
    ]
    requests = [
        ("infer_schedule", route, weekend, "bad", None)
        for route in (1, 2, 404)
        for weekend in (True, False, False, None)
    ] + [
        (endpoint, route, None, start_date, end_date)
        for endpoint, route in (
            ("arrivals", 1),
            ("speed", 1),
            ("speed", 88),
            ("other", 1),
        )
        for start_date in date_bounds
        for end_date in date_bounds
    ]
    return [
        (request_id, at("12:00"), *request)
        for request_id, request in enumerate(requests)
    ]
