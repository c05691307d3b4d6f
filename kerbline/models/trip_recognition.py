"""Predict a vehicle's trip from its route, position and heading."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    lit,
    to_date,
    unix_micros,
    when,
)

from kerbline.functions import geo
from kerbline.functions.clock import to_utc_instant
from kerbline.functions.columns import exprs
from kerbline.models.scores import record_scores
from kerbline.operators.sequences import first_per_key, with_margins
from kerbline.sources.files import Location
from kerbline.sources.scratch import materialize, scratch_tables
from kerbline.sources.tables import Table
from kerbline.transit.pings import get_position_fixes
from kerbline.transit.tracks import POINT_KEY, REPORT_ORDER

# The ``situation`` feature hashes a grid cell and a heading. These resolutions correspond to a
# street, a district and the whole route. Level 0 uses the route alone, without a heading.
_CELLS_PER_DEGREE = {3: 512, 2: 128, 1: 0}
_STREET_CELL = (
    "floor(latitude * 512) AS cell_lat",
    "floor(longitude * 512) AS cell_lon",
)
_HOLDOUT_ONE_IN = 10
_HEADINGS = 8
# Movement below this threshold (about 30 m) is treated as GPS noise from a stationary vehicle.
_STATIONARY_DEGREES = 0.0003
_VOTING_NEIGHBOURS = 3
# Points separated by a longer gap do not affect each other's heading or trip.
_MAX_GAP = timedelta(minutes=10)
_MAX_GAP_MICROS = _MAX_GAP // timedelta(microseconds=1)


class TripModel:
    """Trip classifier storing the most frequent trip and its confidence per route and feature hash.

    Each point takes the most confident prediction among its known feature hashes. A weighted vote
    over neighbouring points then smooths the result, preserving the trip across stationary periods.
    """

    def __init__(self, location: Location):
        self.location = location
        self.verdicts = Table(
            location / "verdicts",
            "route_id BIGINT, situation BIGINT, likely_trip STRING, certainty DOUBLE",
        )
        self.streets = Table(
            location / "streets",
            "cell_lat BIGINT, cell_lon BIGINT, predicted_trip_id STRING",
        )

    def fit(self, points: DataFrame) -> None:
        """Fit and save the model using track points labelled with a route and a trip."""
        with scratch_tables(points.sparkSession) as store:
            counts = store(
                _with_headings(points, reach=timedelta(0))
                .filter("NOT is_margin")
                .groupBy("route_id", "trip_id", "heading", *exprs(*_STREET_CELL))
                .count()
            )
            self._store_verdicts(counts)
            self._store_streets(counts)

    def _store_verdicts(self, counts: DataFrame) -> None:
        # Confidence is the top trip's margin over all others combined, shrunk for small samples.
        margin = "greatest(2 * max(count) - sum(count), 1e-3)"
        # A street cell nests within one cell at every level, so its corner represents its points.
        corner = "cell_lat / 512 AS latitude", "cell_lon / 512 AS longitude"
        self.verdicts.overwrite(
            counts.selectExpr("*", *corner)
            .withColumn("situation", explode(array(*_feature_hashes())))
            .groupBy("route_id", "situation", "trip_id")
            .agg(F.sum("count").alias("count"))
            .groupBy("route_id", "situation")
            .agg(
                expr("max(struct(count, trip_id)).trip_id AS likely_trip"),
                expr(f"{margin} / (sum(count) + 2) AS certainty"),
            )
        )

    def _store_streets(self, counts: DataFrame) -> None:
        cells = counts.selectExpr(
            "cell_lat", "cell_lon", "trip_id AS predicted_trip_id"
        ).distinct()
        for axis in ("cell_lat", "cell_lon"):
            cells = cells.withColumn(
                axis, expr(f"explode(sequence({axis} - 1, {axis} + 1))")
            )
        self.streets.overwrite(cells.distinct())

    def predict(self, points: DataFrame, only: Column | None = None) -> DataFrame:
        """Add ``predicted_trip_id`` and its ``certainty`` (0 to 1), both null for unknown routes.

        Any existing ``trip_id`` is ignored. If ``only`` is given, only matching points are
        returned, but the other points still contribute to their headings and votes.
        """
        scored = _with_headings(points, _MAX_GAP)
        model_df = self.verdicts.read()
        scored = scored.withColumn("is_asked", ~col("is_margin"))
        if only is not None:
            scored = _select_voting_points(
                scored.withColumn("is_asked", col("is_asked") & only)
            )
        features = {
            f"verdict_{level}": hashed for level, hashed in enumerate(_feature_hashes())
        }
        for prediction_col, feature_hash in features.items():
            lookup = model_df.selectExpr(
                "route_id",
                "situation",
                f"struct(certainty, likely_trip) AS {prediction_col}",
            )
            scored = scored.withColumn("situation", feature_hash)
            scored = scored.join(lookup, ["route_id", "situation"], "left")

        vote = f"struct(micros AS time, greatest({', '.join(features)}) AS verdict)"
        is_valid_vote = (
            f"vote.verdict IS NOT NULL AND abs(vote.time - micros) <= {_MAX_GAP_MICROS}"
        )
        vote_window = _track_window().rowsBetween(
            -_VOTING_NEIGHBOURS, _VOTING_NEIGHBOURS
        )
        weight = (
            "aggregate(votes, 0D, (total, vote) ->"
            " total + IF(vote.likely_trip = trip, vote.certainty, 0))"
        )
        top_prediction = (
            "array_max(transform(array_distinct(votes.likely_trip),"
            f" trip -> struct({weight} / size(votes) AS certainty, trip AS predicted_trip_id)))"
        )
        return (
            scored.withColumn("votes", expr(f"collect_list({vote})").over(vote_window))
            .filter("is_asked")
            .withColumn(
                "votes", expr(f"filter(votes, vote -> {is_valid_vote}).verdict")
            )
            .selectExpr(*points.columns, f"{top_prediction} AS winner")
            .selectExpr(*points.columns, "winner.predicted_trip_id", "winner.certainty")
        )

    def suggest(self, points: DataFrame, only: Column | None = None) -> DataFrame:
        """Like ``predict``, but null if the trip has no training data in or next to the cell."""
        predictions = self.predict(points, only).selectExpr("*", *_STREET_CELL)
        covered_cells = self.streets.read().withColumn("is_driven", lit(True))
        return predictions.join(covered_cells, self.streets.columns, "left").selectExpr(
            *points.columns,
            "IF(is_driven, predicted_trip_id, NULL) AS predicted_trip_id",
            "IF(is_driven, certainty, NULL) AS certainty",
        )


def backtest(points: DataFrame, model: TripModel, test_from: date) -> DataFrame:
    """Train before ``test_from``; return the test points with their actual and predicted trips."""
    with scratch_tables(points.sparkSession) as store:
        points = store(points.filter("route_id IS NOT NULL").drop("speed"))
        model.fit(points.filter(to_date("timestamp") < test_from))
        test_df = points.filter(to_date("timestamp") >= test_from)
        model_input = test_df.withColumnRenamed("trip_id", "actual_trip_id")
        predictions = materialize(
            model.predict(model_input).drop(*geo.VEHICLE, "certainty")
        )
    accuracy = "avg(int(predicted_trip_id <=> actual_trip_id))"
    record_scores(predictions, model.location, accuracy=accuracy)
    return predictions


def suggest_missing_trips(pings: DataFrame, model: TripModel) -> DataFrame:
    """Train on positions labelled with a trip, and suggest trips for those with only a route.

    The model is first evaluated on a 10% holdout of vehicle-days by comparing its suggestions with
    the reported trips. It is then refitted on all labelled positions.
    """
    with scratch_tables(pings.sparkSession) as store:
        fixes = get_position_fixes(pings.filter("route_id IS NOT NULL"))
        normalised = fixes.withColumn("trip_id", expr("nullif(trip_id, '')"))
        points = store(first_per_key(normalised, POINT_KEY, REPORT_ORDER))
        labelled = points.filter("trip_id IS NOT NULL")

        is_holdout = expr(
            f"pmod(xxhash64(vehicle_id, date(timestamp)), {_HOLDOUT_ONE_IN}) = 0"
        )
        model.fit(labelled.filter(~is_holdout))
        record_scores(
            model.suggest(points.filter(is_holdout)).filter("trip_id IS NOT NULL"),
            model.location,
            answered="avg(int(predicted_trip_id IS NOT NULL))",
            accuracy="avg(int(predicted_trip_id = trip_id))",
        )

        model.fit(labelled)
        columns = "vehicle_id", "timestamp", "route_id", *geo.VEHICLE
        suggestions = model.suggest(points, only=isnull("trip_id"))
        return materialize(
            suggestions.select(*columns, "predicted_trip_id", "certainty")
        )


def _track_window() -> WindowSpec:
    return Window.partitionBy("slice", "vehicle_id", "route_id").orderBy("micros")


def _select_voting_points(points: DataFrame) -> DataFrame:
    """Filter to the points flagged ``is_asked`` and the neighbours in their voting windows."""
    offsets = range(-_VOTING_NEIGHBOURS, _VOTING_NEIGHBOURS + 1)
    neighbour_flags = (
        lead("is_asked", offset).over(_track_window()) for offset in offsets
    )
    return points.withColumn("can_vote", greatest(*neighbour_flags)).filter("can_vote")


def _with_headings(points: DataFrame, reach: timedelta) -> DataFrame:
    """Add each point's ``heading`` (-1 when stationary) and its epoch time as ``micros``.

    Tracks are split into overlapping slices. Headings are valid up to ``reach`` into the overlap.
    """

    def get_adjacent_coord(axis: str, offset: int) -> Column:
        time, coord = (
            lead(name, offset).over(_track_window()) for name in ("micros", axis)
        )
        within_max_gap = F.abs(time - col("micros")) <= _MAX_GAP_MICROS
        return when(within_max_gap, coord).otherwise(col(axis))

    def compute_delta(axis: str) -> Column:
        return get_adjacent_coord(axis, 1) - get_adjacent_coord(axis, -1)

    heading = (
        f"IF(hypot(north, east) < {_STATIONARY_DEGREES}, -1,"
        f" pmod(int(rint(atan2(north, east) / (2 * pi()) * {_HEADINGS})), {_HEADINGS})) AS heading"
    )
    return (
        with_margins(points, ["vehicle_id", "route_id"], "timestamp", reach + _MAX_GAP)
        .withColumn("micros", unix_micros(to_utc_instant("timestamp")))
        .withColumns(
            {
                "north": compute_delta("latitude"),
                "east": compute_delta("longitude") * expr("cos(radians(latitude))"),
            }
        )
        .selectExpr("*", heading)
    )


def _feature_hashes() -> list[Column]:
    """Return a hash of the grid cell and heading for each resolution level."""
    hashes = (
        f"xxhash64({level}, floor(latitude * {cells}), floor(longitude * {cells}), heading)"
        for level, cells in _CELLS_PER_DEGREE.items()
    )
    return exprs(*hashes, "0L")
