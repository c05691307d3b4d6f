"""Tests for source mixing: water-filling budget allocation and repeat-count sampling."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from kerbline.llm import queries
from kerbline.llm.mixing import Mixture, named_weights, repeating_weights, word_count
from kerbline.session import temporary_settings
from tests.building import make_df
from tests.comparing import get_query_plan
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    read_rows,
    with_conflicting_columns,
    split_words,
)


def totals_by_source(plan) -> dict:
    totals = plan.groupBy("source", "target").agg(expr("sum(size * repeats)"))
    return {
        source: (target, sampled_size)
        for source, target, sampled_size in totals.collect()
    }


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # With a 1,500-word budget, "B" is capped immediately; "é" and null after one redistribution.
    doc_counts = {"B": 2, "a": 48, "é": 20, None: 30}
    rows = [
        (n, "w " * 10, source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    plan = queries.MIXTURE.plan(make_df(spark, DOCUMENT_SCHEMA, rows), word_count())
    assert totals_by_source(plan) == {
        "B": (40, 40),
        "é": (400, 400),
        None: (600, 600),
        "a": (460, 460),
    }


def test_oversized_budget_fills_only_sources_with_positive_weight(spark):
    rows = [
        (1, "a b c", "wanted"),
        (2, "d e", "unwanted"),
        (3, None, "empty"),
        (4, " ", "empty"),
    ]
    mixture = Mixture(named_weights({"unwanted": 0}, others=1), budget=9, max_epochs=3)
    plan = mixture.plan(make_df(spark, DOCUMENT_SCHEMA, rows), word_count())
    assert totals_by_source(plan) == {
        "wanted": (9, 9),
        "unwanted": (0, 0),
        "empty": (0, 0),
    }


def test_large_source_meets_target_regardless_of_partitioning(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'hot' AS source", "1 + id % 97 AS words"
    )

    def get_repeats(df, seed: int = 0) -> dict[int, int]:
        plan = Mixture(repeating_weights([1]), budget=1.37, seed=seed).plan(
            df, col("words")
        )
        ((target, sampled_size),) = totals_by_source(plan).values()
        assert sampled_size == pytest.approx(target, abs=49)
        return dict(plan.select("doc_id", "repeats").collect())

    baseline = get_repeats(docs)
    assert Counter(baseline.values())[2] == pytest.approx(0.37 * 20_000, rel=0.03)
    assert baseline == get_repeats(docs.repartition(3)) != get_repeats(docs, seed=1)


def test_null_id_rows_meet_target_within_tolerance(spark):
    docs = spark.range(5000).selectExpr(
        "bigint(NULL) AS doc_id", "'a' AS source", "id % 97 AS n"
    )
    mixed = Mixture(repeating_weights([1]), budget=1.4).apply(docs, col("n"))
    sampled_size, input_size = (df.agg(F.sum("n")).first()[0] for df in (mixed, docs))
    assert sampled_size == pytest.approx(1.4 * input_size, rel=0.01)


def test_skewed_source_is_spread_across_tasks_without_broadcast(spark, no_broadcasts):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'hot', string(id)) source"
    )
    mixture = Mixture(named_weights({"hot": 6000}, others=1), budget=1.25)
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        mixed = mixture.apply(docs, lit(10)).withColumn("task", spark_partition_id())
        rows_per_task = Counter(
            row.task for row in mixed.collect() if row.source == "hot"
        )
    assert rows_per_task.total() == 6000 and max(rows_per_task.values()) < 2000


def test_apply_repeats_rows_as_planned_without_python_udfs(spark):
    rows = [(n, "w " * (n % 7), f"s{n % 4}") for n in range(60)]
    rows += [(None, "x y", None), (None, "z", None), (5, None, "s1"), rows[1], rows[1]]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    mixed = queries.MIXTURE.apply(docs, word_count())
    planned = Counter()
    for row in queries.MIXTURE.plan(docs, word_count()).collect():
        planned[row.doc_id, row.size] += row.repeats

    assert mixed.dtypes == docs.dtypes
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed.collect())
        == planned
    )
    assert not re.search(
        "Python|Pandas|MapInArrow|Cartesian|NestedLoop", get_query_plan(mixed)
    )


def test_source_mixing_query_meets_targets_within_tolerance(spark, medium_dir):
    sizes = {
        row["doc_id"]: len(split_words(row["text"])) for row in read_rows(medium_dir)
    }
    rows = queries.source_mixing(spark, medium_dir).collect()
    totals = defaultdict(int)
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size)
        totals[row.source, row.target] += row.taken

    assert {row.doc_id: row.size for row in rows} == sizes
    assert sum(target for _, target in totals) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    assert all(
        words == pytest.approx(target, rel=0.01)
        for (_, target), words in totals.items()
    )
