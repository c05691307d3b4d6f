"""Transit network transformations: trip stop sequences, legs and stop version history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    max_by,
    row_number,
    struct,
)

from kerbline.functions import geo
from kerbline.operators.sequences import first_per_key

LEG_START = geo.Position("from_lat", "from_lon")
LEG_END = geo.Position("to_lat", "to_lon")

_STOP_ATTRIBUTES = ("stop_name", "stop_lat", "stop_lon")


def _trip_window():
    return Window.partitionBy("trip_id").orderBy("stop_sequence", "stop_id")


def deduplicate_stop_times(stop_times: DataFrame) -> DataFrame:
    """Return one row per trip and stop, with the lowest ``stop_sequence`` and a ``listings`` count.

    Circular trips and duplicate rows would otherwise fan out joins with pings.
    """
    return stop_times.groupBy("trip_id", "stop_id").agg(
        F.min("stop_sequence").alias("stop_sequence"),
        count("*").alias("listings"),
    )


def filter_locatable_stops(stops: DataFrame) -> DataFrame:
    """Return the stops with valid coordinates."""
    return stops.filter(geo.is_valid(geo.STOP))


def trip_stops(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each trip's locatable stops with their sequence, name and coordinates."""
    return (
        deduplicate_stop_times(stop_times)
        .drop("listings")
        .join(filter_locatable_stops(stops), "stop_id")
    )


def stop_names(stops: DataFrame) -> DataFrame:
    """Return one name per stop, taking the minimum if the feed has duplicates."""
    return stops.groupBy("stop_id").agg(F.min("stop_name").alias("stop_name"))


def consecutive_stops(stop_times: DataFrame) -> DataFrame:
    """Pair each ``to_stop_id`` of a trip with the previous ``from_stop_id``, null for the first."""
    return deduplicate_stop_times(stop_times).select(
        "trip_id",
        row_number().over(_trip_window()).alias("place"),
        lag("stop_id").over(_trip_window()).alias("from_stop_id"),
        expr("stop_id AS to_stop_id"),
    )


def build_legs(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Build line segments between each trip's consecutive locatable stops, numbered by ``leg``.

    The last stop gets a zero-length leg, so a single-stop trip still has a geometry.
    """
    located_stop_times = stop_times.distinct().join(
        filter_locatable_stops(stops), "stop_id"
    )
    return located_stop_times.select(
        "trip_id",
        row_number().over(_trip_window()).alias("leg"),
        "stop_id",
        *(col(axis).alias(name) for axis, name in zip(geo.STOP, LEG_START)),
        *(
            coalesce(lead(axis).over(_trip_window()), axis).alias(name)
            for axis, name in zip(geo.STOP, LEG_END)
        ),
    )


def extend_stop_history(
    history: DataFrame, snapshots: DataFrame, snapshot_stops: DataFrame
) -> DataFrame:
    """Merge new snapshots of the stops feed into the SCD Type 2 stop history in a single pass.

    ``snapshots`` has one row per monthly refresh, with its ``refresh_id`` and ``polled_at``.
    ``snapshot_stops`` holds the stop records for each ``refresh_id``.
    """
    # Edition 0 is a baseline snapshot representing the current versions in the stored history.
    baseline_snapshot = history.sparkSession.range(1).select(
        expr("bigint(NULL) AS refresh_id")
    )
    # This unpartitioned window runs in a single task, but only covers twelve rows per year.
    refresh_window = Window.orderBy("refresh_id")
    timeline = snapshots.unionByName(
        baseline_snapshot, allowMissingColumns=True
    ).withColumns(
        {
            "edition": row_number().over(refresh_window) - 1,
            "superseded_at": lead("polled_at").over(refresh_window),
        }
    )
    stop_records = (
        first_per_key(
            snapshot_stops.filter("stop_id IS NOT NULL"),
            ["refresh_id", "stop_id"],
            _STOP_ATTRIBUTES,
        )
        .unionByName(history.filter("ended_by IS NULL"), allowMissingColumns=True)
        .withColumnRenamed("refresh_id", "listed_in")
        .join(timeline, expr("listed_in <=> refresh_id"))
    )

    stop_window = Window.partitionBy("stop_id").orderBy("edition")
    attributes_sql = ", ".join(_STOP_ATTRIBUTES)
    expected_state = expr(
        f"lag(struct(edition + 1 AS edition, {attributes_sql}))"
    ).over(stop_window)
    is_new_version = ~expected_state.eqNullSafe(struct("edition", *_STOP_ATTRIBUTES))
    versions = (
        stop_records.withColumns(
            {
                "opens_version": is_new_version,
                "listed_next": lead("edition").over(stop_window) == expr("edition + 1"),
            }
        )
        .withColumn("nth", count_if("opens_version").over(stop_window))
        .groupBy("stop_id", "nth", *_STOP_ATTRIBUTES)
        .agg(
            expr("min_by(coalesce(valid_from, polled_at), edition) AS valid_from"),
            max_by("superseded_at", "edition").alias("valid_to"),
            max_by("listed_next", "edition").alias("listed_next"),
        )
    )

    closed_versions = history.filter("ended_by IS NOT NULL")
    closed_counts = closed_versions.groupBy("stop_id").agg(
        F.max("version").alias("ended_versions")
    )
    return closed_versions.unionByName(
        versions.join(closed_counts, "stop_id", "left").selectExpr(
            "stop_id",
            "int(coalesce(ended_versions, 0) + nth) AS version",
            *_STOP_ATTRIBUTES,
            "valid_from",
            "valid_to",
            "CASE WHEN listed_next THEN 'changed' WHEN valid_to IS NOT NULL THEN 'removed' END"
            " AS ended_by",
        )
    )
