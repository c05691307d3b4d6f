"""Tests for models on held-out days and synthetic service data with known ground truth."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, hour

from kerbline.functions.geo import METRES_PER_DEGREE, VEHICLE
from kerbline.models import shapes, trip_recognition
from kerbline.models.scores import load_scores
from kerbline.queries.dataset import Dataset
from kerbline.sources.scratch import materialize
from kerbline.transit import network, tracks
from tests.building import (
    LONGITUDE,
    STOP_TIMES,
    STOPS,
    at,
    make_df,
    latitude_at,
    make_ping,
)
from tests.comparing import assert_same_rows

ROUTE_HOUR_SCHEMA = "route_id BIGINT, date_key DATE, hour INT, avg_speed DOUBLE, standstill_share DOUBLE"
HOP_SCHEMA = (
    "vehicle_id BIGINT, trip_id STRING, from_stop_id BIGINT, to_stop_id BIGINT,"
    " started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, micros BIGINT"
)
METRES_PER_DEGREE_EAST = METRES_PER_DEGREE * math.cos(math.radians(47))


def make_journey(start: str, trip_id: str | None, northings: range) -> list[dict]:
    times = (at(start) + timedelta(seconds=25 * step) for step in range(len(northings)))
    return [
        make_ping(str(time), northing, trip_id=trip_id)
        for time, northing in zip(times, northings)
    ]


def error_against_baseline(backtest_df: DataFrame, target: str) -> float:
    model_mae, baseline_mae = (
        f"avg(abs({prefix}_{target} - actual_{target}))"
        for prefix in ("predicted", "baseline")
    )
    return backtest_df.selectExpr(f"{model_mae} / {baseline_mae}").first()[0]


def test_missing_trip_is_inferred_from_direction_of_travel(spark, lake):
    northbound = range(0, 1000, 100)
    southbound = range(1000, 0, -100)
    rows = make_journey("08:00", "A", northbound) + make_journey(
        "09:00", "B", southbound
    )
    rows += make_journey("10:00", None, southbound) + make_journey(
        "11:00", "", northbound
    )
    rows.append(make_ping("12:00", trip_id=None, route_id=404))
    rows += [make_ping(f"03:0{minute}", 50_000, trip_id=None) for minute in range(3)]
    model = trip_recognition.TripModel(lake.root)
    predictions_df = trip_recognition.suggest_missing_trips(
        make_df(spark, "vehicle_pings", rows), model
    )
    hourly_counts_df = predictions_df.groupBy(
        hour("timestamp"), "predicted_trip_id"
    ).count()
    assert sorted(hourly_counts_df.collect()) == [
        (3, None, 3),
        (10, "B", 10),
        (11, "A", 10),
        (12, None, 1),
    ]
    assert predictions_df.filter(
        "isnull(certainty) <> isnull(predicted_trip_id)"
    ).isEmpty()


def test_trip_predictions_are_evaluated_on_held_out_labels(spark, lake, medium_dir):
    model = trip_recognition.TripModel(lake.root)
    trip_recognition.suggest_missing_trips(
        Dataset(spark, medium_dir)["vehicle_pings"], model
    )
    scores = load_scores(model.location)
    assert scores["accuracy"] > 0.9 and scores["answered"] > 0.8


def test_predictions_are_invariant_to_30_minute_shift(spark, lake, small_dir):
    points_df = materialize(
        Dataset(spark, small_dir).track_points().filter("route_id IS NOT NULL")
    )
    model = trip_recognition.TripModel(lake.root)
    model.fit(points_df)

    def shift_timestamps(df: DataFrame, minutes: int) -> DataFrame:
        return df.withColumn(
            "timestamp", expr(f"timestamp + INTERVAL {minutes} MINUTES")
        )

    assert_same_rows(
        shift_timestamps(model.predict(shift_timestamps(points_df, 30)), -30),
        model.predict(points_df),
    )


def test_subset_predictions_match_filtered_full_predictions(spark, lake):
    rng = random.Random(5)
    rows = [
        make_ping(
            str(at("08:00") + timedelta(minutes=minute)),
            rng.uniform(0, 900),
            trip_id=trip_id,
        )
        for minute, trip_id in zip(
            rng.sample(range(2000), 500), rng.choices("AB", k=500)
        )
    ]
    points_df = materialize(tracks.track_points(make_df(spark, "vehicle_pings", rows)))
    model = trip_recognition.TripModel(lake.root)
    subset_filter = F.minute("timestamp") % 13 == 0
    model.fit(points_df)
    assert_same_rows(
        model.predict(points_df, only=subset_filter),
        model.predict(points_df).filter(subset_filter),
    )


def test_inferred_shape_follows_curve_between_stops(spark):
    def compute_street_easting(northing: float) -> float:
        return 90 * math.sin(math.pi * northing / 500)

    rng, rows = random.Random(12), []
    for second in range(3000):
        northing = rng.uniform(0, 1000)
        easting = compute_street_easting(northing) + rng.gauss(
            0, 8 if second % 10 else 300
        )
        longitude = LONGITUDE + easting / METRES_PER_DEGREE_EAST
        rows.append(
            make_ping(
                str(at("08:00") + timedelta(seconds=second)),
                northing,
                longitude=longitude,
            )
        )
    outlier_stop = (4, "Misplaced", latitude_at(9000), LONGITUDE)

    shape_df = shapes.infer_shapes(
        tracks.track_points(make_df(spark, "vehicle_pings", rows)),
        make_df(spark, "stop_times", [*STOP_TIMES, ("A", 4, 2)]),
        make_df(spark, "stops", [*STOPS, outlier_stop]),
    )
    vertices = sorted(shape_df.collect())
    northings = [(vertex.latitude - 47) * METRES_PER_DEGREE for vertex in vertices]
    eastings = [
        (vertex.longitude - LONGITUDE) * METRES_PER_DEGREE_EAST for vertex in vertices
    ]
    assert [vertex.stop_id for vertex in vertices if vertex.stop_id] == [1, 2, 3]
    assert len(vertices) > 20 and northings == sorted(northings)
    assert eastings == pytest.approx(
        [compute_street_easting(northing) for northing in northings], abs=8
    )
    assert vertices[-1].distance_m == pytest.approx(1076, rel=0.02)
