"""Tests for shard lookup table balance and stability, and for writing shards to disk."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from kerbline.llm.sharding import ShardTable
from tests.building import make_df
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns


def test_slot_assignment_is_balanced_and_independent_of_shard_order():
    owners = ShardTable(range(10), slots=1009).owners
    assert sorted(Counter(owners).values()) == [100] + [101] * 9
    assert ShardTable([*range(9, -1, -1), 3], slots=1009).owners == owners


@pytest.mark.parametrize(
    "shards, slots", [([], 7), ([1], 9), ([1], 1), (range(8), 7), ([1], 2**31 - 1)]
)
def test_rejects_invalid_table_config(shards, slots):
    with pytest.raises(ValueError):
        ShardTable(shards, slots)


def test_removing_a_shard_moves_few_documents_from_other_shards(spark):
    docs = spark.range(50_000).toDF("doc_id")
    moves = ShardTable(range(20)).moves(docs, ShardTable(range(1, 20)))
    from_removed, from_others = moves.selectExpr(
        "count_if(from_shard = 0)", "count_if(from_shard > 0)"
    ).first()
    assert from_removed == pytest.approx(2500, rel=0.1) and from_others < 500


def test_shard_assignment_avoids_shuffle_and_ignores_integer_key_width(spark):
    table = ShardTable(range(4), slots=101)
    docs = spark.range(200).toDF("doc_id")
    assert "hashpartitioning" not in get_query_plan(table.place(docs))
    assert (
        table.place(docs).collect()
        == table.place(docs.selectExpr("int(doc_id)")).collect()
    )


def test_written_shards_contain_all_rows(spark, tmp_path):
    rows = [(n, generate_text(n, 5), "web") for n in range(100)] + [
        (None, None, None),
        (1, "", None),
    ] * 2
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows)).withColumn(
        "shard", lit("old")
    )
    table = ShardTable(range(4), slots=401)
    written_df = table.write(docs, str(tmp_path / "shards"))

    assert_same_rows(written_df, table.place(docs))
    assert (
        written_df.count() == len(rows)
        and len(list(tmp_path.glob("shards/shard=*"))) == 4
    )
