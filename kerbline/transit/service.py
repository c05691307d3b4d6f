"""Service volume and regularity metrics derived from the arrival fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnull,
    lag,
    median,
    stddev_samp,
    try_divide,
    when,
)

from kerbline.functions.clock import (
    is_weekend,
    micros_between,
    seconds_between,
    time_bucket,
)
from kerbline.functions.columns import exprs
from kerbline.operators.sequences import with_previous

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def daily_arrivals(arrivals: DataFrame) -> DataFrame:
    """Compute arrival and vehicle counts and first and last arrivals per stop, route and date."""
    return arrivals.groupBy(
        "stop_id", "route_id", expr("date_key AS arrival_date")
    ).agg(
        count("*").alias("actual_arrivals"),
        count_distinct("vehicle_id").alias("vehicles_serving"),
        F.min("arrival_timestamp").alias("first_arrival"),
        F.max("arrival_timestamp").alias("last_arrival"),
    )


def count_route_arrivals(arrivals: DataFrame) -> DataFrame:
    """Count ``arrivals`` per stop and route across all dates."""
    return arrivals.groupBy("stop_id", "route_id").agg(count("*").alias("arrivals"))


def _with_previous_arrival(arrivals: DataFrame, group_col: str) -> DataFrame:
    """Pair each arrival with the ``previous`` one for the same ``group_col``, stop and date."""
    keys = [group_col, "stop_id", "date_key"]
    arrival_cols = ["arrival_timestamp", "vehicle_id"]
    projected = arrivals.selectExpr(*keys, *arrival_cols)
    return with_previous(
        projected, keys, "arrival_timestamp", carry=arrival_cols, ties=["vehicle_id"]
    )


def _with_headway(arrivals: DataFrame) -> DataFrame:
    headway_minutes = (
        micros_between("previous.arrival_timestamp", "arrival_timestamp") / 60e6
    )
    return _with_previous_arrival(arrivals, "route_id").withColumn(
        "headway", headway_minutes
    )


def headway_statistics(arrivals: DataFrame) -> DataFrame:
    """Compute headway statistics and expected wait in minutes per route, stop and date.

    The expected wait assumes that passengers arrive at random times.
    """
    return (
        _with_headway(arrivals)
        .groupBy("route_id", "stop_id", "date_key")
        .agg(
            count("*").alias("arrivals"),
            avg("headway").alias("avg_headway_minutes"),
            F.min("headway").alias("min_headway_minutes"),
            F.max("headway").alias("max_headway_minutes"),
            stddev_samp("headway").alias("stddev_headway_minutes"),
            expr(
                "try_divide(sum(headway * headway), 2 * sum(headway)) AS expected_wait_minutes"
            ),
        )
    )


def headway_percentiles(arrivals: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate headway percentiles per route and day type, within ``1 / accuracy`` rank error."""
    percentiles_sql = (
        f"percentile_approx(headway, array(0.5, 0.9, 0.95), {accuracy}) AS minutes"
    )
    return (
        _with_headway(arrivals.filter("route_id IS NOT NULL"))
        .filter("previous IS NOT NULL")
        .groupBy("route_id", is_weekend("date_key").alias("is_weekend"))
        .agg(count("*").alias("headways"), expr(percentiles_sql))
        .selectExpr(
            "route_id",
            "is_weekend",
            "headways",
            "minutes[0] AS p50_minutes",
            "minutes[1] AS p90_minutes",
            "minutes[2] AS p95_minutes",
        )
    )


def detect_bunching(arrivals: DataFrame) -> DataFrame:
    """Find arrivals that follow another vehicle on their trip by under 25% of the mean headway."""
    keys = ["trip_id", "stop_id", "date_key"]
    # A day's headways sum to the span from first to last arrival, so the mean needs no sort.
    daily_spans = arrivals.groupBy(*keys).agg(
        micros_between("min(arrival_timestamp)", "max(arrival_timestamp)").alias(
            "span_micros"
        ),
        expr("count(*) - 1 AS headways"),
    )
    return (
        _with_previous_arrival(arrivals, "trip_id")
        .filter("previous.vehicle_id <> vehicle_id")
        .withColumn(
            "micros", micros_between("previous.arrival_timestamp", "arrival_timestamp")
        )
        .join(daily_spans, keys)
        .filter("4 * CAST(micros AS DECIMAL(18)) * headways < span_micros")
        .selectExpr(
            "vehicle_id",
            "trip_id",
            "stop_id",
            "arrival_timestamp",
            "previous.vehicle_id AS leader_id",
            "micros / 1e6 AS headway_seconds",
            "span_micros / 1e6 / headways AS mean_headway_seconds",
        )
    )


def transfer_waits(arrivals: DataFrame, max_wait_minutes: int = 30) -> DataFrame:
    """Compute wait times for the next connection per stop and ordered pair of routes.

    This is an as-of join that avoids a pairwise self-join of arrivals. Each arrival produces one
    probe row per other route serving the stop around that time, and a window over that route's
    time bucket finds the next departure.
    """
    max_wait_seconds = 60 * max_wait_minutes
    arrival_counts = (
        arrivals.filter("route_id IS NOT NULL")
        .groupBy("stop_id", "route_id", expr("arrival_timestamp AS moment"))
        .agg(count("*").alias("arriving"))
        .withColumn("slice", time_bucket("moment", max_wait_seconds))
    )
    bucket_keys = ["stop_id", "slice"]
    # A departure can match arrivals in its own time bucket or the previous one.
    departures = arrival_counts.selectExpr(
        "stop_id",
        "explode(array(slice, slice - 1)) AS slice",
        "route_id AS to_route_id",
        "moment",
    )
    probes = (
        arrival_counts.withColumnRenamed("route_id", "from_route_id")
        .join(departures.drop("moment").distinct(), bucket_keys)
        .filter("from_route_id <> to_route_id")
    )
    # Probe rows sort first on timestamp ties, so they do not match a simultaneous departure.
    departure_window = (
        Window.partitionBy(*bucket_keys, "to_route_id")
        .orderBy(desc("moment"), isnull("from_route_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_departure = expr("min(IF(from_route_id IS NULL, moment, NULL))").over(
        departure_window
    )
    waits = (
        probes.unionByName(departures, allowMissingColumns=True)
        .withColumn("departure", next_departure)
        .withColumn("wait", seconds_between("moment", "departure"))
        .filter(f"from_route_id IS NOT NULL AND wait <= {max_wait_seconds}")
        .groupBy("stop_id", "from_route_id", "to_route_id")
        .agg(
            F.sum("arriving").alias("connections"),
            expr("sum(arriving * wait) / sum(arriving) AS avg_wait_seconds"),
            F.max("wait").alias("max_wait_seconds"),
        )
    )
    totals = arrival_counts.groupBy("stop_id", expr("route_id AS from_route_id")).agg(
        F.sum("arriving").alias("from_arrivals")
    )
    return waits.join(totals, ["stop_id", "from_route_id"]).select(
        "stop_id", "from_route_id", "to_route_id", "from_arrivals", *waits.columns[3:]
    )


def rollup(arrivals: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Roll up arrivals and exact distinct counts by network, vehicle type, route and direction.

    Vehicles, stops and dates are deduplicated per route and trip first, because the rollup
    expands its input for every level and distinct count.
    """
    trip_keys = ["route_id", "trip_id"]
    distinct_cols = ["vehicle_id", "stop_id", "date_key"]
    grouping_sets = [[*trip_keys, name] for name in distinct_cols]
    distinct_values = arrivals.groupingSets(
        grouping_sets, *trip_keys, *distinct_cols
    ).agg(expr("IF(grouping(date_key) = 0, count(*), 0) AS arrivals"))
    level_sql = "elt(bit_count(grouping_id()) + 1, 'direction', 'route', 'type', 'network') AS level"
    totals = (
        distinct_values.join(trips.select("trip_id", "direction_id"), "trip_id", "left")
        .join(routes, "route_id", "left")
        .rollup("route_type", "route_id", "direction_id")
        .agg(
            expr(level_sql),
            expr(
                "IF(grouping(route_id) = 0, max(route_short_name), NULL) AS route_short_name"
            ),
            F.sum("arrivals").alias("arrivals"),
            count_distinct("vehicle_id").alias("vehicles"),
            count_distinct("stop_id").alias("stops_reached"),
            count_distinct("date_key").alias("service_days"),
        )
    )
    return totals.selectExpr("level", "* EXCEPT (level)")


def monthly_trend(readings: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compute monthly speed and arrivals per route, with ratios to the previous calendar month."""
    route_month = exprs("route_id", "trunc(date_key, 'month') AS month_start")
    monthly_speeds = readings.groupBy(route_month).agg(
        count("*").alias("readings"),
        avg("speed").alias("avg_speed"),
    )
    monthly_arrivals = arrivals.groupBy(route_month).agg(
        count("*").alias("arrivals"),
        count_distinct("date_key").alias("service_days"),
    )
    route_window = Window.partitionBy("route_id").orderBy("month_start")
    is_consecutive = expr("lag(add_months(month_start, 1))").over(route_window) == col(
        "month_start"
    )

    def month_over_month_ratio(col_name: str):
        return when(
            is_consecutive, try_divide(col_name, lag(col_name).over(route_window))
        )

    return (
        monthly_speeds.filter("route_id IS NOT NULL")
        .join(monthly_arrivals, ["route_id", "month_start"], "left")
        .fillna(0, ["arrivals", "service_days"])
        .withColumn("arrivals_per_day", try_divide("arrivals", "service_days"))
        .withColumns(
            {
                "speed_ratio": month_over_month_ratio("avg_speed"),
                "service_ratio": month_over_month_ratio("arrivals_per_day"),
            }
        )
    )


def service_days(arrivals: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Count daily arrivals per route and flag outliers against its weekday or weekend median."""
    daily_counts = (
        arrivals.filter("route_id IS NOT NULL")
        .groupBy("route_id", "date_key", is_weekend("date_key").alias("is_weekend"))
        .agg(
            count("*").alias("arrivals"),
            F.min("arrival_timestamp").alias("first_arrival"),
        )
    )
    day_type_window = Window.partitionBy("route_id", "is_weekend")
    return daily_counts.withColumn(
        "usual_arrivals", median("arrivals").over(day_type_window)
    ).selectExpr(
        "*",
        f"abs(arrivals - usual_arrivals) > {tolerance}D * usual_arrivals AS is_outlier",
    )


def filter_normal_days(arrivals: DataFrame) -> DataFrame:
    """Return arrivals on days that ``service_days`` does not flag as outliers for their route."""
    normal_days = service_days(arrivals).filter("NOT is_outlier")
    return arrivals.join(normal_days, ["route_id", "date_key"], "left_semi")


def stop_day_summaries(arrivals: DataFrame) -> DataFrame:
    """Compute the arrival count and a HyperLogLog sketch of vehicle IDs per stop and date."""
    return arrivals.groupBy("stop_id", "date_key").agg(
        count("*").alias("arrivals"),
        expr(f"hll_sketch_agg(vehicle_id, {_HLL_LG_CONFIG_K}) AS vehicles"),
    )


def vehicles_per_period(summaries: DataFrame) -> DataFrame:
    """Estimate weekly and monthly distinct vehicles per stop by merging the daily sketches."""
    return (
        summaries.withColumn("period", expr("explode(array('week', 'month'))"))
        .groupBy("stop_id", "period", expr("trunc(date_key, period) AS period_start"))
        .agg(
            F.sum("arrivals").alias("arrivals"),
            count("*").alias("service_days"),
            expr("hll_sketch_estimate(hll_union_agg(vehicles)) AS vehicles_estimate"),
        )
    )
