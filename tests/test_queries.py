"""Test queries against their reference SQL on typical and edge-case data, and check empty inputs."""

import json
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from kerbline.queries import sql
from kerbline.queries.catalogue import QUERIES
from tests.comparing import diff_tables, expected_rows

QUERIES_WITH_SQL = sorted(QUERIES.keys() & sql.names())
# Results must not depend on the session time zone, ANSI mode or broadcast joins.
SPARK_CONF_BY_DATASET = {
    "awkward_dir": {"spark.sql.session.timeZone": "America/St_Johns"},
    "small_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.ansi.enabled": "false",
    },
    "empty_dir": {},
}
# These queries store JSON elements verbatim, whereas DuckDB reserializes them.
RAW_JSON_QUERIES = ("land_vehicle_polls", "refresh_reference_feeds")


def normalize_raw_json(table: pa.Table) -> pa.Table:
    normalized = [
        json.dumps(json.loads(text)) for text in table["raw_json"].to_pylist()
    ]
    return table.set_column(
        table.column_names.index("raw_json"), "raw_json", [normalized]
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a result future per selected test. Small queries are latency-bound, so they run concurrently."""

    def run_query(name: str, data_dir: str, spark_conf: dict[str, str]):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        return QUERIES[name](session, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query,
            case["name"],
            request.getfixturevalue(case["tables"]),
            SPARK_CONF_BY_DATASET[case["tables"]],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_query_matches_reference_sql(request, results, name, tables):
    expected = expected_rows(name, request.getfixturevalue(tables))
    assert expected.num_rows or tables != "awkward_dir"
    actual = results[name, tables].result()
    if name in RAW_JSON_QUERIES:
        actual = normalize_raw_json(actual)
        expected = normalize_raw_json(expected)
    assert not diff_tables(actual, expected)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_returns_no_rows_for_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0
