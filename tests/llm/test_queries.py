"""Tests that queries match their reference SQL and handle empty tables."""

import duckdb
import pytest

from kerbline.llm import queries, sql
from kerbline.llm.__main__ import main
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import DOCUMENT_SCHEMA


@pytest.fixture(scope="module")
def no_corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no_corpus")
    vector_schema = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
    for name, schema in {
        "documents": DOCUMENT_SCHEMA,
        "embeddings": vector_schema,
        "pages": "pages",
    }.items():
        make_df(spark, schema, []).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "name, table", [("jaccard_groups", "documents"), ("url_verdicts", "pages")]
)
def test_query_matches_reference_sql(spark, medium_dir, name, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql.load_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, medium_dir), expected)


@pytest.mark.parametrize("query", queries.QUERIES.values())
def test_empty_input_returns_no_rows_and_preserves_session_config(
    spark, no_corpus, query
):
    original_conf = spark.conf.getAll
    assert query(spark, no_corpus).collect() == []
    assert spark.conf.getAll == original_conf


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["quality_report", small_dir, f"{tmp_path}/report"])
    written_df = spark.read.parquet(f"{tmp_path}/report")
    assert_same_rows(written_df, queries.quality_report(spark, small_dir))
