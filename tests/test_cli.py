"""End-to-end CLI tests, from saved responses to the results of the three lookup commands."""

import json
import uuid
from operator import attrgetter
from pathlib import Path

import pytest

from kerbline import cli
from kerbline.plans import silver
from kerbline.streaming.feeds import FileFeed
from tests.building import (
    to_feed_payload,
    at,
    make_df,
    make_bronze_network,
    make_network_feeds,
    make_ping,
)


@pytest.fixture
def kerbline(spark, capsys, tmp_path):
    """Return a CLI runner that expands ``@`` to ``tmp_path`` and parses stdout as JSON."""

    def run(command: str) -> object:
        cli.main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return json.loads(capsys.readouterr().out or "null")

    return run


@pytest.fixture
def responses(tmp_path) -> Path:
    payloads = {
        f"{feed}/1/20251101T010000": feed_records
        for feed, feed_records in make_network_feeds().items()
    }
    payloads["vehicles/1/20251103T080010"] = [
        to_feed_payload(make_ping("08:00", speed=10))
    ]
    payloads["vehicles/1/20251103T084010"] = [
        to_feed_payload(make_ping("08:40", speed=15))
    ]
    for name, records in payloads.items():
        file = tmp_path / "responses" / f"{name}.json"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(json.dumps(records))
    return tmp_path / "responses"


@pytest.fixture
def database(monkeypatch) -> None:
    monkeypatch.setenv(
        "KERBLINE_DB_URL", f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    )


def test_streams_from_saved_responses_through_bronze_to_arrivals(
    kerbline, responses, lake
):
    for stage in ("network", "silver"):
        kerbline(
            f"run --name first --stage {stage} --responses @/responses --lake @/lake"
        )
    kerbline("stream land --responses @/responses --lake @/lake")
    assert lake.bronze.vehicles.read().isEmpty()

    between_stops_payload = [to_feed_payload(make_ping("10:00", 250))]
    (responses / "vehicles/1/20251103T084035.end.json").write_text("end")
    (responses / "vehicles/2").mkdir()
    (responses / "vehicles/2/20251103T100010.json").write_text(
        json.dumps(between_stops_payload)
    )
    kerbline("stream land --responses @/responses --lake @/lake")
    assert lake.bronze.flushes.read().select("run_id", "polls").collect() == [(1, 2)]

    (responses / "vehicles/2/20251103T100035.end.json").write_text("end")
    kerbline("stream land --responses @/responses --lake @/lake")
    kerbline("stream arrivals --lake @/lake")
    # The 08:00 ping was flushed 40 minutes later, too late for the live table.
    assert [row.arrival_timestamp for row in lake.live.arrivals.read().collect()] == [
        at("08:40")
    ]


@pytest.mark.parametrize(
    "job, table",
    [
        ("clean-pings", "live.clean_pings"),
        ("hourly-speed", "live.speed_hourly"),
        ("silence-alerts", "live.silence_alerts"),
        ("daily-arrivals", "gold.arrivals_daily"),
        ("latest-positions", "gold.latest_positions"),
    ],
)
def test_each_stream_populates_its_table_from_closed_inbox(
    kerbline, spark, lake, job, table
):
    silver.build_dimensions(
        make_df(spark, "bronze_reference", make_bronze_network()), lake.silver
    )
    inbox = FileFeed(lake.root / "inbox", "vehicle_pings")
    inbox.deliver(make_df(spark, "vehicle_pings", [make_ping("08:00")]))
    kerbline("close-feed --inbox @/lake/inbox")
    kerbline(f"stream {job} --inbox @/lake/inbox --lake @/lake")
    assert attrgetter(table)(lake).read().count() == 1


def test_compaction_does_not_duplicate_quarantined_rows(kerbline, responses, lake):
    late_payload = to_feed_payload(make_ping("06:00"))
    for minute in ("00", "01"):
        (responses / f"vehicles/1/20251103T09{minute}00.json").write_text(
            json.dumps([late_payload, 7])
        )
        kerbline("land --responses @/responses --lake @/lake")

    def run_streams_and_count_quarantined() -> list[int]:
        kerbline("stream speed-fact --lake @/lake")
        kerbline("stream clean-pings --lake @/lake")
        tables = lake.silver.malformed_pings, lake.live.untimely_pings
        return [table.read().count() for table in tables]

    assert run_streams_and_count_quarantined() == [2, 2]
    assert kerbline("compact --before 2025-11-04 --lake @/lake")["dates"] == 1
    assert run_streams_and_count_quarantined() == [2, 2]


def test_operate_runs_scheduled_jobs_and_publishes(kerbline, responses, database):
    period_args = "--since 2025-11-03 --now 2025-11-05"
    run_counts = kerbline(f"operate {period_args} --responses @/responses --lake @")
    assert run_counts == {
        "network_refresh": 1,
        "vehicle_polling": 1,
        "silver": 2,
        "gold": 1,
    }
    assert kerbline("timetable 8 --database --lake @") == {"Stop 1": ["08:00", "08:40"]}


def test_harvest_reports_stored_file_count(kerbline, lake, small_dir):
    counts = kerbline(f"harvest --input {small_dir} --lake @/lake")
    assert counts["timetable_files"] == lake.bronze.timetable_files.read().count() > 0


def test_gtfs_export_reports_output_directory(kerbline, small_dir):
    agency_args = "--agency Trams --agency-url https://example.org"
    result = kerbline(f"export-gtfs --input {small_dir} --output @/gtfs {agency_args}")
    (part_file,) = Path(result["folder"], "agency.txt").glob("*.csv")
    assert (
        result["exported"] > 0
        and "1,Trams,https://example.org,Etc/UTC" in part_file.read_text()
    )


def test_query_writes_requested_output_format(kerbline, spark, small_dir, tmp_path):
    kerbline(
        f"query stop_times_dedup --input {small_dir} --output @/calls --format csv"
    )
    output_df = spark.read.csv(str(tmp_path / "calls"), header=True)
    assert output_df.columns == ["trip_id", "stop_id", "stop_sequence", "listings"]


@pytest.mark.parametrize("command", ["silver --rebuild", "gold", "publish", "speed 8"])
def test_invalid_lake_path_fails_instead_of_reading_empty_table(kerbline, command):
    with pytest.raises(SystemExit, match="no table|no network"):
        kerbline(f"{command} --lake @/mistyped")
