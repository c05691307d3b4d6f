"""End-to-end tests for the corpus pipeline. The access token in the corpus is fake."""

from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from kerbline.llm.byte_bpe import ByteBpe
from kerbline.llm.queries import RANK_FILE
from tests.building import make_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)


def test_every_stage_is_applied_and_preserves_schema(spark, tmp_path, monkeypatch):
    text_a, text_b, text_c, text_d = (generate_text(seed, 100) for seed in range(4))
    rows = [
        (1, text_a, "a"),
        (2, mutate_text(text_a, 0, 1), "a"),
        (3, text_a, "b"),
        (4, "too short", "a"),
        (5, None, None),
        (6, f"{text_b}:token=Zk3Vb8Qw1", "a"),
        (7, text_c, None),
        (None, text_d, None),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    docs = docs.withColumn("n_chars", length("text"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    def with_schema_check(stage):
        def run(spark, input_df, sf_dir):
            assert input_df.dtypes == docs.dtypes
            return stage(spark, input_df, sf_dir)

        return run

    stages = [
        (name, with_schema_check(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    decoded = ByteBpe.from_file(RANK_FILE).decode(
        corpus_pipeline.run(spark, str(tmp_path))
    )

    # Source "a" is sampled twice and the null source once.
    assert Counter(
        (row.doc_id, bytes(row.decoded).decode()) for row in decoded.collect()
    ) == {
        (1, text_a): 2,
        (6, f"{text_b}:[ASSIGN]"): 2,
        (7, text_c): 1,
        (None, text_d): 1,
    }


def test_returns_no_tokens_when_all_documents_are_filtered_out(spark, tmp_path):
    make_df(spark, DOCUMENT_SCHEMA, [(1, "", None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
