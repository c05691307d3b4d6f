"""Tests comparing sketch-based estimates with exact results."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from kerbline.queries import arrivals
from kerbline.transit import service
from tests.comparing import expected_rows


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_headway_percentile_rank_error_is_within_one_percent(spark, data_dir):
    headways = defaultdict(list)
    for row in expected_rows("headways", data_dir).to_pylist():
        if row["route_id"] is not None and row["headway"] is not None:
            headways[row["route_id"], int(row["date_key"].weekday() > 4)].append(
                row["headway"]
            )

    actual_rows = arrivals.approx_headway_percentiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual_rows) == sorted(
        (*k, len(v)) for k, v in headways.items()
    )
    for route_id, is_weekend, count, *estimates in actual_rows:
        values = headways[route_id, is_weekend]
        for quantile, estimate in zip((0.5, 0.9, 0.95), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.01) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.01) * count
            )


def test_approx_distinct_vehicles_per_stop_and_period_are_within_tolerance(
    spark, data_dir
):
    visits = defaultdict(list)
    for row in expected_rows("fact_stop_arrival", data_dir).to_pylist():
        day = row["date_key"]
        for period in (
            ("week", day - timedelta(day.weekday())),
            ("month", day.replace(day=1)),
        ):
            visits[row["stop_id"], *period].append((day, row["vehicle_id"]))

    actual_rows = arrivals.approx_vehicles_per_stop(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual_rows) == sorted(visits)
    for row in actual_rows:
        days, vehicle_ids = zip(*visits[row[:3]])
        assert (row.arrivals, row.service_days) == (len(days), len(set(days)))
        assert row.vehicles_estimate == pytest.approx(
            len(set(vehicle_ids)), rel=0.05, abs=1
        )


def test_high_cardinality_sketches_stay_small_and_merge_idempotently(spark):
    fleet_size = 200_000
    visits_df = spark.range(2 * fleet_size).selectExpr(
        "1L AS stop_id",
        f"id % {fleet_size} AS vehicle_id",
        "DATE '2025-11-03' + int(id % 7) date_key",
    )
    summaries_df = service.stop_day_summaries(visits_df)
    assert all(len(row.vehicles) < 17_000 for row in summaries_df.collect())
    period_rows = service.vehicles_per_period(
        summaries_df.union(summaries_df)
    ).collect()
    assert {row.period_start for row in period_rows} == {
        date(2025, 11, 1),
        date(2025, 11, 3),
    }
    assert [row.vehicles_estimate for row in period_rows] == [
        pytest.approx(fleet_size, rel=0.03)
    ] * 2
