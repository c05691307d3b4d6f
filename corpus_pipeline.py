"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve their input
columns. See each operator for how it handles nulls and duplicates.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from kerbline.llm.byte_bpe import ByteBpe
from kerbline.llm.jaccard_join import JaccardJoin
from kerbline.llm.mixing import word_count
from kerbline.llm.quality import QualityRules
from kerbline.llm.queries import MIXTURE, RANK_FILE, read_documents
from kerbline.llm.secret_scan import SecretScan
from kerbline.llm.shipping import ship_library
from kerbline.session import build_session
from kerbline.sources.scratch import materialize, scratch_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, empty, too short, repetitive or incompressible."""
    ship_library(spark)
    return QualityRules().keep(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping rows with each group's lowest id and rows with a null id."""
    ship_library(spark)
    return JaccardJoin().deduplicate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders. All rows are kept; rows without secrets are unchanged."""
    ship_library(spark)
    return SecretScan().redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Duplicated rows keep their id."""
    return MIXTURE.apply(docs, word_count())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids``. Null text yields no tokens."""
    ship_library(spark)
    tokens = ByteBpe.from_file(RANK_FILE).encode(docs)
    return tokens.selectExpr("doc_id", "bigint(size(ids)) AS n_tokens", "ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet."""
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as store:
        for _, stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(description=run.__doc__)
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
