"""Test the physical plan properties that keep queries fast on large tables."""

import re
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id

from kerbline.queries.catalogue import QUERIES
from kerbline.sources import scratch
from kerbline.sources.files import Location
from kerbline.sources.tables import store_and_collect_dates
from kerbline.transit import arrivals, parsing, speed, tracks
from kerbline.transit.pings import with_moved
from tests.building import at, make_df, trip_stops
from tests.comparing import assert_same_rows, get_query_plan
from tests.scanning import scans_by_folder

SINGLE_PLAN_QUERIES = [
    "agg_speed_hourly",
    "arrival_rule_comparison",
    "arrivals_rollup",
    "bronze_parse_full",
    "inferred_schedule",
    "nearest_trip_stop",
    "off_duty_nearest_stop",
    "off_route_pings",
    "pdf_links",
    "schedule_deviation",
    "schedule_trimmed",
    "transfer_waits",
    "vehicle_tracks",
]


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_python_operators_cross_joins_or_single_partition(
    spark, small_dir, name
):
    plan = get_query_plan(QUERIES[name](spark, small_dir))
    assert not re.search(
        "Python|Pandas|ExistingRDD|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name", ["fact_stop_arrival", "nearest_trip_stop", "off_route_pings"]
)
def test_small_network_tables_are_broadcast(spark, small_dir, name):
    plan = get_query_plan(QUERIES[name](spark, small_dir))
    assert not re.search("SortMergeJoin|ShuffledHashJoin", plan)
    assert not re.search(r"BroadcastExchange\nInput .*latitude", plan)
    assert "ingest_ts" not in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(trip_id\)", plan)


def test_skewed_vehicle_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # One vehicle parked at the first stop for ten days. A third of the rows duplicate one ping.
    time_expr = (
        "TIMESTAMP_NTZ '2025-11-03' + IF(id % 3 = 0, 0, id) * INTERVAL 10 SECONDS"
    )
    pings_df = session.range(86_400).selectExpr(
        *(
            "1L AS id",
            "8L AS route_id",
            "'A' AS trip_id",
            "47D AS latitude",
            "28.8D AS longitude",
        ),
        *("0 AS speed", f"string({time_expr}) AS ping_time"),
    )

    steps_df = tracks.with_steps(tracks.track_points(pings_df))
    partition_sizes = [
        row["count"] for row in steps_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5
    assert (
        arrivals.contacts(
            arrivals.find_raw_detections(pings_df, trip_stops(session))
        ).count()
        < 600
    )


def test_vehicle_with_stuck_clock_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    time_expr = (
        "CASE id WHEN 0 THEN '07:59:00' WHEN 5999 THEN '09:00:00' ELSE '08:00:00' END"
    )
    pings_df = session.range(6000).selectExpr(
        *("1L AS id", "8L AS route_id", "'A' AS trip_id", "47D AS latitude"),
        *("id DIV 3 / 1e4 AS longitude", "int(id % 3) AS speed"),
        f"'2025-11-03 ' || {time_expr} AS ping_time",
    )

    split_df = with_moved(pings_df, crowded_hour=1000)
    partition_sizes = [
        row["count"] for row in split_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 3000
    assert_same_rows(split_df, with_moved(pings_df))


def test_filter_on_parsed_fields_does_not_reparse_json(spark, small_dir):
    parsed_df = QUERIES["bronze_parse_full"](spark, small_dir)
    filtered_df = parsed_df.where("trip_id IS NOT NULL AND speed > 0")
    assert get_query_plan(filtered_df).count("from_json") == get_query_plan(
        parsed_df
    ).count("from_json")


def test_nightly_job_prunes_bronze_partitions_by_date(spark, lake):
    table = lake.bronze.vehicles
    table.append(
        make_df(
            spark, table.schema, [(1, 1, "{}", None, at("08:00"), date(2025, 11, 3))]
        )
    )
    plan = get_query_plan(
        parsing.parse_pings(
            parsing.filter_ingest_window(table.read(), date(2025, 11, 4))
        )
    )
    assert re.search(r"PartitionFilters: .*ingest_date\S* >= 2025-11-03", plan)


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with scratch.scratch_tables(spark) as store:
        (file,) = store(spark.range(1, numPartitions=1)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file
    assert not Location(spark, file).exists()


@pytest.mark.parametrize(
    "days", [[], [None, "0001-01-01", "1582-10-10", "9999-12-31"] * 2]
)
def test_store_and_collect_dates_does_not_scan_stored_rows(spark, days):
    df = make_df(spark, "day STRING", [(day,) for day in days]).selectExpr(
        "date(day) AS date_key"
    )
    with scratch.scratch_tables(spark) as store:
        with scans_by_folder() as scans:
            stored_df, dates = store_and_collect_dates(store, df)
        assert not scans and stored_df.count() == len(days)
    assert dates == {day and date.fromisoformat(day) for day in days}


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session, "rows")
