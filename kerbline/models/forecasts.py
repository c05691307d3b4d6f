"""Forecasts of route speed and travel time to the next stop, backtested on held-out days."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, floor, hour, lit, log2, to_date

from kerbline.functions import geo
from kerbline.functions.clock import is_weekend
from kerbline.models.effects import EffectsModel
from kerbline.models.scores import record_scores
from kerbline.sources.files import Location
from kerbline.sources.scratch import materialize, scratch_tables
from kerbline.transit.network import LEG_END, LEG_START, filter_locatable_stops
from kerbline.transit.speed import MAX_KMH
from kerbline.transit.travel import MAX_HOP_SECONDS, SEGMENT_KEY


class SpeedModel:
    """Predicts mean speed per route-hour from time-of-day, route and route-by-time effects."""

    def __init__(self, location: Location):
        terms = [
            ["is_weekend", "hour"],
            ["route_id"],
            ["route_id", "is_weekend", "hour"],
        ]
        self.location = location
        self._effects = EffectsModel(location, terms)

    def fit(self, route_hours: DataFrame) -> None:
        self._effects.fit(
            self._features(route_hours).withColumnRenamed("avg_speed", "label")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_speed`` to rows with a ``route_id``, ``date_key`` and ``hour``."""
        prediction = _clamp("estimate", 0, MAX_KMH)
        estimates = self._effects.with_estimate(self._features(df))
        return estimates.selectExpr(*df.columns, f"{prediction} AS predicted_speed")

    @staticmethod
    def _features(df: DataFrame) -> DataFrame:
        return df.withColumn("is_weekend", is_weekend("date_key"))


class HopTimeModel:
    """Predicts travel time to the next stop from distance, time of day and segment history.

    Durations are log-transformed because congestion is multiplicative, and so that a few long
    waits do not inflate the typical time.
    """

    def __init__(self, location: Location, stops: DataFrame):
        terms = [
            ["length_class"],
            ["is_weekend", "hour"],
            SEGMENT_KEY,
            ["trip_id", "hour"],
        ]
        self.location = location
        self._effects = EffectsModel(location, terms)
        self._positions = filter_locatable_stops(stops).select("stop_id", *geo.STOP)

    def fit(self, hops: DataFrame) -> None:
        self._effects.fit(
            self._features(hops).withColumn("label", expr("ln(micros / 1e6)"))
        )

    def predict(self, departures: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to rows with a trip, both stops and ``started_at``."""
        prediction = _clamp("exp(estimate)", 1, MAX_HOP_SECONDS)
        estimates = self._effects.with_estimate(self._features(departures))
        return estimates.selectExpr(
            *departures.columns, f"{prediction} AS predicted_seconds"
        )

    def _features(self, hops: DataFrame) -> DataFrame:
        # Log-scale distance buckets, each about 20% longer than the previous one.
        length_class = floor(4 * log2(1 + geo.distance_m(LEG_START, LEG_END)))
        return (
            hops.join(
                self._positions.toDF("from_stop_id", *LEG_START), "from_stop_id", "left"
            )
            .join(self._positions.toDF("to_stop_id", *LEG_END), "to_stop_id", "left")
            .withColumns(
                {
                    "length_class": length_class,
                    "is_weekend": is_weekend("date(started_at)"),
                    "hour": hour("started_at"),
                }
            )
        )


def backtest_speed(
    route_hours: DataFrame, model: SpeedModel, test_from: date
) -> DataFrame:
    """Train before ``test_from``; return the test route-hours with baseline and predicted speed."""
    with scratch_tables(route_hours.sparkSession) as store:
        route_hours = store(
            route_hours.select("route_id", "date_key", "hour", "avg_speed")
        )
        train_df = route_hours.filter(col("date_key") < test_from)
        model.fit(train_df)
        baseline = train_df.agg(avg("avg_speed")).first()[0]
        test_df = (
            route_hours.filter(col("date_key") >= test_from)
            .withColumnRenamed("avg_speed", "actual_speed")
            .withColumn("baseline_speed", lit(baseline).cast("double"))
        )
        return _save_and_score(model.predict(test_df), model.location, "speed")


def backtest_hop_times(
    hops: DataFrame, model: HopTimeModel, test_from: date
) -> DataFrame:
    """Train on hops ending before ``test_from`` and predict those starting on or after it."""
    with scratch_tables(hops.sparkSession) as store:
        hops = store(hops)
        train_df = hops.filter(to_date("ended_at") < test_from)
        model.fit(train_df)
        baseline = train_df.agg(expr("avg(micros) / 1e6")).first()[0]
        predictions = model.predict(
            hops.filter(to_date("started_at") >= test_from)
        ).select(
            "vehicle_id",
            *SEGMENT_KEY,
            "started_at",
            expr("micros / 1e6 AS actual_seconds"),
            lit(baseline).cast("double").alias("baseline_seconds"),
            "predicted_seconds",
        )
        return _save_and_score(predictions, model.location, "seconds")


def _save_and_score(
    predictions: DataFrame, model_location: Location, target: str
) -> DataFrame:
    """Materialize the predictions and record the mean absolute error of the model and baseline."""
    predictions = materialize(predictions)
    record_scores(
        predictions,
        model_location,
        model_error=f"avg(abs(predicted_{target} - actual_{target}))",
        baseline_error=f"avg(abs(baseline_{target} - actual_{target}))",
    )
    return predictions


def _clamp(value: str, lower: float, upper: float) -> str:
    return f"IF({value} IS NULL, NULL, least(greatest({value}, {lower}D), {upper}D))"
