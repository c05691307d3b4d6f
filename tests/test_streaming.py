"""Test the streaming jobs with varying micro-batch boundaries, restarts and crashes."""

from itertools import pairwise

import pytest
from pyspark.sql.functions import col, concat, expr

from kerbline.plans.arrival_merge import contact_months
from kerbline.session import temporary_settings
from kerbline.streaming import appending, buffering, upkeep
from kerbline.streaming.feeds import FileFeed
from kerbline.streaming.runner import Runner
from kerbline.transit import arrivals, service
from kerbline.transit.pings import PING_COLUMNS
from tests.building import at, make_df, landed, make_ping, trip_stops
from tests.comparing import assert_same_rows
from tests.crashing import crash_on_write
from tests.scanning import scans_by_folder


@pytest.fixture
def runner(lake):
    runner = Runner(lake.checkpoints)
    yield runner
    runner.stop()


def make_inbox(lake, table: str = "vehicle_pings") -> FileFeed:
    return FileFeed(lake.root / "inbox", table)


def test_bursty_backlog_is_read_in_bounded_ordered_batches(spark, lake, runner):
    rows = [
        make_ping("08:00", id=n, received=f"09:{max(n % 60, 40)}") for n in range(1200)
    ]
    inbox = FileFeed(lake.root / "inbox", "vehicle_pings", batch_bytes=1)
    batches = []
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        inbox.deliver(make_df(spark, "vehicle_pings", rows))

    def record_batch(batch_df, _batch_id) -> None:
        batches.append(sorted(row.ingest_ts for row in batch_df.collect()))

    runner.for_each_batch("noting", inbox.stream(), record_batch)
    runner.wait()
    assert sum(batches, []) == sorted(row["ingest_ts"] for row in rows)
    assert max(map(len, batches)) < 300


def make_simultaneous_pings(spark, count: int):
    """Build pings that share a timestamp and differ only in ``id``."""
    return spark.range(count).crossJoin(
        make_df(spark, "vehicle_pings", [make_ping("08:00")]).drop("id")
    )


def test_default_batch_size_is_a_few_megabytes_per_core(spark, lake, runner):
    cores = spark.sparkContext.defaultParallelism
    inbox = make_inbox(lake)
    # Each synthetic trip id is 1 KB of incompressible data.
    trip_id_expr = concat(
        *(expr(f"sha2(string(id * 8 + {part}), 512)") for part in range(8))
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        inbox.deliver(
            make_simultaneous_pings(spark, 10_000 * cores).withColumn(
                "trip_id", trip_id_expr
            )
        )
    appending.append_clean_pings(inbox.stream(), lake.live, runner)
    runner.wait()

    rows_per_load = dict(
        lake.live.clean_pings.read().groupBy("load_id").count().collect()
    )
    assert sum(rows_per_load.values()) == 10_000 * cores
    assert max(rows_per_load.values()) < 9_000 * cores


def test_hour_written_by_single_task_is_split_into_batches_and_counted_once(
    spark, lake, runner
):
    inbox = FileFeed(lake.root / "inbox", "vehicle_pings", batch_bytes=1)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        inbox.deliver(
            make_simultaneous_pings(spark, 250_000).withColumn("id", col("id") % 1000)
        )
    inbox.close()
    appending.append_hourly_speed(inbox.stream(), lake.live, runner)
    (query,) = runner.queries
    runner.wait()

    assert sum(batch.numInputRows > 1000 for batch in query.recentProgress) == 2
    hourly_df = lake.live.speed_hourly.read().select(
        "hour", "avg_speed", "sample_count"
    )
    assert hourly_df.collect() == [(8, 20, 1000)]


def test_late_poll_is_ingested_exactly_once(spark, lake, runner):
    inbox = FileFeed(lake.root / "inbox", "vehicle_polls", batch_bytes=1)
    for poll_ids in ([1, 3], [2, 1], [2, 3]):
        polls = [(poll_id, 1, at(f"08:0{poll_id}"), 200, "[1]") for poll_id in poll_ids]
        inbox.deliver(make_df(spark, "vehicle_polls", polls))
    inbox.close()
    buffering.land_buffered_polls(
        inbox.stream(), lake.bronze, runner, polls_per_flush=2
    )
    runner.wait()
    assert sorted(row.poll_id for row in lake.bronze.vehicles.read().collect()) == [
        1,
        2,
        3,
    ]


def test_results_are_emitted_when_final_despite_clock_skew(spark, lake, runner):
    inbox = make_inbox(lake)

    def process_pings(*rows: dict) -> None:
        inbox.deliver(make_df(spark, "vehicle_pings", rows))
        appending.append_clean_pings(inbox.stream(), lake.live, runner)
        appending.append_arrivals(inbox.stream(), trip_stops(spark), lake.live, runner)
        appending.append_silence_alerts(inbox.stream(), lake.live, runner)
        runner.wait()

    process_pings(make_ping("08:10"), make_ping("2036-01-01 00:00", received="08:11"))
    assert lake.live.arrivals.read().isEmpty()
    process_pings(
        make_ping("08:06", received="08:35"), make_ping("08:10", received="08:35")
    )
    process_pings(make_ping("10:00", 250, id=2))

    assert [row.arrival_timestamp for row in lake.live.arrivals.read().collect()] == [
        at("08:06")
    ]
    assert lake.live.silence_alerts.read().collect() == [
        (1, at("08:10"), at("08:15"), "A")
    ]
    assert lake.live.clean_pings.read().count() == 3
    assert [row.ping_time[:4] for row in lake.live.untimely_pings.read().collect()] == [
        "2036"
    ]


def test_cleaning_scans_feed_once_per_sink_and_keeps_incomplete_pings(
    spark, lake, runner
):
    inbox = FileFeed(lake.root / "inbox", "vehicle_pings", batch_bytes=1)
    # The malformed pings are synthetic test data.
    incomplete = [
        make_ping("08:00", **{name: None})
        for name in ("id", "route_id", "latitude", "speed")
    ]
    untimely = [
        make_ping("08:00", ping_time=None),
        make_ping("2036-01-01 00:00", received="08:01"),
    ] * 2
    on_time = make_ping("08:29:59.999999", received="08:29:59.999999")
    near_cutoff = [
        row | {"ingest_ts": on_time["ingest_ts"]}
        for row in (*incomplete, make_ping("08:00"))
    ]
    off_duty = make_ping("08:00", received="08:29:59.999999", trip_id=None)
    deliveries = (
        [*incomplete, *incomplete, *untimely, on_time],
        [off_duty],
        near_cutoff,
        [make_ping("10:00")],
    )
    for rows in deliveries:
        inbox.deliver(make_df(spark, "vehicle_pings", rows))
    appending.append_clean_pings(inbox.stream(), lake.live, runner)
    queries = list(runner.queries)
    runner.wait()

    clean_df = make_df(
        spark, "vehicle_pings", [on_time, *near_cutoff, make_ping("10:00")]
    )
    quarantined_df = make_df(spark, "vehicle_pings", untimely)
    assert_same_rows(
        lake.live.clean_pings.read().drop("load_id"), clean_df.select(*PING_COLUMNS)
    )
    assert_same_rows(
        lake.live.untimely_pings.read().select(quarantined_df.columns), quarantined_df
    )
    batches = [batch for query in queries for batch in query.recentProgress]
    assert (
        sum(state.numRowsRemoved for batch in batches for state in batch.stateOperators)
        == 6
    )
    assert (
        0
        < sum(batch.numInputRows for batch in batches)
        <= 2 * sum(map(len, deliveries))
    )


def test_buffered_polls_survive_crash_and_flush_on_close(spark, lake, runner):
    inbox = make_inbox(lake, "vehicle_polls")
    polls = [
        (poll_id, 1, at(f"08:0{poll_id}"), 200, '[{"id": 1}, 2]')
        for poll_id in range(8)
    ]

    def process_available() -> list[tuple]:
        buffering.land_buffered_polls(
            inbox.stream(), lake.bronze, runner, polls_per_flush=3
        )
        runner.wait()
        return sorted(lake.bronze.flushes.read().select("flush_no", "polls").collect())

    inbox.deliver(make_df(spark, "vehicle_polls", polls[:4]))
    assert process_available() == [(1, 3)]
    inbox.deliver(make_df(spark, "vehicle_polls", polls[2:]))
    with crash_on_write("vehicles", after=True):
        process_available()
    inbox.close()

    assert process_available() == [(1, 3), (2, 3), (3, 2)]
    ingest_counts_df = lake.bronze.vehicles.read().groupBy("ingest_ts").count()
    assert sorted(ingest_counts_df.collect()) == [
        (at("08:02"), 6),
        (at("08:05"), 6),
        (at("08:07"), 4),
    ]


def test_speed_fact_stores_each_ping_exactly_once_after_crash(spark, lake, runner):
    inbox = make_inbox(lake, "bronze_vehicles")

    def process_available() -> None:
        upkeep.maintain_speed_fact(inbox.stream(), lake.silver, runner)
        runner.wait()

    # The truncated JSON is synthetic test data.
    truncated_row = ('{"id": 1', at("08:01"), at("08:01").date())
    null_time_row = landed(make_ping("08:00", ping_time=None))
    inbox.deliver(
        make_df(
            spark,
            "bronze_vehicles",
            [landed(make_ping("08:00")), null_time_row, truncated_row],
        )
    )
    with crash_on_write("fact_vehicle_speed", after=True):
        process_available()
    late_pings = [
        make_ping("08:00", received="2025-11-09 08:00"),
        make_ping("1970-01-01 00:00", received="09:00"),
    ]
    inbox.deliver(
        make_df(spark, "bronze_vehicles", [*map(landed, late_pings), null_time_row])
    )
    process_available()

    assert lake.silver.speed.read().count() == 3
    assert [row.raw_json for row in lake.silver.malformed_pings.read().collect()] == [
        truncated_row[0]
    ]


def test_late_ping_can_retract_daily_arrivals(spark, lake, runner):
    inbox = make_inbox(lake)
    stops_df = trip_stops(spark)

    def process_available() -> list[int]:
        upkeep.maintain_daily_arrivals(
            inbox.stream(), stops_df, lake.silver, lake.gold, runner
        )
        runner.wait()
        return sorted(
            row.arrival_date.day for row in lake.gold.arrivals_daily.read().collect()
        )

    inbox.deliver(
        make_df(
            spark, "vehicle_pings", [make_ping("23:40"), make_ping("2025-11-04 00:20")]
        )
    )
    assert process_available() == [3, 4]
    inbox.deliver(
        make_df(
            spark, "vehicle_pings", [make_ping("23:59", received="2025-11-08 12:00")]
        )
    )
    with crash_on_write("agg_arrivals_daily"):
        process_available()
    assert process_available() == [3]


def test_batch_with_incomplete_pings_merges_with_bounded_contact_scans(
    spark, lake, runner
):
    inbox = make_inbox(lake)
    stops_df = trip_stops(spark)
    facts = lake.silver.facts.current()
    # The malformed pings are synthetic test data.
    incomplete = [
        make_ping("12:00", **{name: None})
        for name in ("id", "route_id", "trip_id", "ping_time")
    ]
    initial_pings = [
        *incomplete,
        make_ping("08:00"),
        make_ping("2025-11-05 08:00"),
        make_ping("2025-12-01 00:10"),
    ]
    late_pings = [
        *incomplete,
        *incomplete,
        make_ping("07:50"),
        make_ping("2025-11-30 23:55"),
        make_ping("09:00", ping_time=""),
    ]
    for rows in (initial_pings, late_pings):
        inbox.deliver(make_df(spark, "vehicle_pings", rows))
        with scans_by_folder() as scans:
            upkeep.maintain_daily_arrivals(
                inbox.stream(), stops_df, lake.silver, lake.gold, runner
            )
            runner.wait()

    expected_df = arrivals.stop_arrivals(
        make_df(spark, "vehicle_pings", initial_pings + late_pings), stops_df
    )
    daily_df = service.daily_arrivals(expected_df)
    assert_same_rows(facts.arrivals.read(), expected_df)
    assert_same_rows(lake.gold.arrivals_daily.read().select(daily_df.columns), daily_df)
    summary_exprs = (
        "vehicle_id",
        "stop_id",
        "month",
        "opening",
        "closing",
        "sort_array(days)",
    )
    assert_same_rows(
        facts.contact_months.read().selectExpr(*summary_exprs),
        contact_months(facts.contacts.read()).selectExpr(*summary_exprs),
    )
    assert (
        0 < sum(n for folder, n in scans.items() if "kerbline-scratch" in folder) <= 10
    )


def test_stale_ping_does_not_overwrite_latest_position(spark, lake):
    inbox = make_inbox(lake)
    runner = Runner(lake.checkpoints, interval="0 seconds")
    deliveries = [
        [make_ping("09:00"), make_ping("09:00", id=2)],
        [make_ping("08:00", received="10:00"), make_ping("09:30", id=2, trip_id=None)],
        [make_ping("2036-01-01 00:00", received="10:05")],
    ]
    upkeep.maintain_latest_positions(inbox.stream(), lake.gold, runner)
    try:
        for rows in deliveries:
            inbox.deliver(make_df(spark, "vehicle_pings", rows))
            runner.queries[0].processAllAvailable()
    finally:
        runner.stop()

    positions_df = lake.gold.latest_positions.read().select(
        "vehicle_id", "timestamp", "in_service"
    )
    assert sorted(positions_df.collect()) == [
        (1, at("09:00"), True),
        (2, at("09:30"), False),
    ]


def test_runner_restores_session_config(spark, lake):
    original_conf = spark.conf.getAll
    inbox = make_inbox(lake)
    inbox.deliver(make_df(spark, "vehicle_pings", [make_ping("08:00")]))
    runner = Runner(lake.checkpoints, state_partitions=3)
    appending.append_silence_alerts(inbox.stream(), lake.live, runner)
    (query,) = runner.queries
    runner.wait()

    (state,) = query.lastProgress.stateOperators
    assert state.numShufflePartitions == 3 and "rocksdbPutCount" in state.customMetrics
    assert spark.conf.getAll == original_conf
