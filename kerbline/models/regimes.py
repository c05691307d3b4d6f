"""Traffic regimes: k-means over the mean speed and standstill share of route-hours.

Lloyd's algorithm is initialised from speed quantile buckets rather than random points. The result
is therefore deterministic regardless of partitioning, and never worse than the initial buckets.
Each iteration is a single aggregation that returns one row per regime.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, count, expr, inline, lit, struct

from kerbline.sources.files import Location
from kerbline.sources.tables import Table

Point = tuple[float, float]

_FEATURES = ("avg_speed", "standstill_share")


class RegimeModel:
    """K-means model storing feature scales and cluster centres, numbered from 1, slowest first."""

    def __init__(self, location: Location):
        self.centres = Table(
            location,
            "regime INT, avg_speed DOUBLE, standstill_share DOUBLE,"
            " speed_scale DOUBLE, standstill_scale DOUBLE",
        )

    def fit(self, route_hours: DataFrame, k: int = 3, tolerance: float = 0.005) -> None:
        """Fit and save centres, iterating until at most a ``tolerance`` fraction is reassigned."""
        quantiles = ", ".join(f"{i / k}D" for i in range(1, k))
        *stddevs, splits = route_hours.selectExpr(
            *(
                f"IF(min({name}) = max({name}), 0, stddev_pop({name}))"
                for name in _FEATURES
            ),
            f"percentile_approx(avg_speed, array({quantiles}))",
        ).first()
        scales = tuple(1 / stddev if stddev else 0.0 for stddev in stddevs)
        bucket = expr(
            " + ".join(f"int(avg_speed > {split}D)" for split in splits or [0])
        )
        centres = _lloyd(route_hours, bucket, scales, k, tolerance) if splits else []

        rows = [
            struct(*map(lit, (n, *centre, *scales)))
            for n, centre in enumerate(centres, 1)
        ]
        centre_array = array(*rows).cast(f"ARRAY<STRUCT<{self.centres.schema}>>")
        single_row_df = route_hours.sparkSession.range(1, numPartitions=1)
        self.centres.overwrite(single_row_df.select(inline(centre_array)))

    def with_regime(self, route_hours: DataFrame) -> DataFrame:
        """Label each row with the ``regime`` of the nearest saved cluster centre."""
        centre_rows = sorted(self.centres.read().collect())
        if not centre_rows:
            return route_hours.selectExpr("*", "int(NULL) AS regime")
        centres = [(row.avg_speed, row.standstill_share) for row in centre_rows]
        scales = (centre_rows[0].speed_scale, centre_rows[0].standstill_scale)
        return route_hours.withColumn(
            "regime", _nearest_centre(centres, scales)["cluster"] + 1
        )


def _lloyd(
    df: DataFrame, assignment: Column, scales: Point, k: int, tolerance: float
) -> list[Point]:
    """Run Lloyd's algorithm to convergence and return centres ordered by cluster mean speed."""
    previous: list[Point] = []
    centres = [
        cluster.mean
        for cluster in _summarise_clusters(df, assignment, assignment, lit(0.0))
    ]
    while True:
        nearest = _nearest_centre(centres, scales)
        clusters = _summarise_clusters(
            df, nearest["cluster"], assignment, nearest["distance"]
        )
        n_reassigned = sum(c.moved for c in clusters)
        n_rows = sum(c.size for c in clusters)
        if previous and n_reassigned <= tolerance * n_rows:
            return previous

        assignment, previous = nearest["cluster"], [
            centres[c.cluster] for c in sorted(clusters)
        ]
        centres = [c.mean for c in clusters]
        seed_candidates = [c.farthest for c in clusters if c.is_divisible]
        if len(centres) < k and seed_candidates:
            # Reseed an empty cluster at the point farthest from its assigned centre.
            centres.append(max(seed_candidates)[1:])
            previous = []


def _summarise_clusters(
    df: DataFrame, assignment: Column, prev_assignment: Column, distance: Column
) -> list[Row]:
    features = ", ".join(_FEATURES)
    summaries = (
        df.withColumns(
            {"cluster": assignment, "before": prev_assignment, "distance": distance}
        )
        .groupBy("cluster")
        .agg(
            expr("struct(avg(avg_speed), avg(standstill_share)) AS mean"),
            count("*").alias("size"),
            expr("count_if(cluster <> before) AS moved"),
            expr(f"min(struct({features})) <> max(struct({features})) AS is_divisible"),
            expr(f"max(struct(distance, {features})) AS farthest"),
        )
        .selectExpr("mean", "* EXCEPT (mean)")
    )
    return sorted(summaries.collect(), key=lambda summary: summary.cluster)


def _nearest_centre(centres: Sequence[Point], scales: Point) -> Column:
    """Return a struct of the nearest centre's squared ``distance`` and ``cluster`` index."""

    def squared_distance(centre: Point) -> str:
        dims = zip(_FEATURES, centre, scales)
        return " + ".join(
            f"pow(({name} - {coord}D) * {scale}D, 2)" for name, coord, scale in dims
        )

    candidates = (
        f"struct({squared_distance(centre)} AS distance, {index} AS cluster)"
        for index, centre in enumerate(centres)
    )
    return expr(f"array_min(array({', '.join(candidates)}))")
