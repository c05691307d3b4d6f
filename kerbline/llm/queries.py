"""Queries that run each corpus operator with production settings on a full table in ``data_dir``.

Where an operator returns texts or token ids, the query reports their sizes and SHA-256 digests.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, size

from kerbline.llm import spans
from kerbline.llm.byte_bpe import ByteBpe
from kerbline.llm.jaccard_join import JaccardJoin
from kerbline.llm.mixing import Mixture, repeating_weights, word_count
from kerbline.llm.nn_descent import NeighbourDescent
from kerbline.llm.pii import patterns
from kerbline.llm.pii.tagger import Tagger
from kerbline.llm.quality import QualityRules
from kerbline.llm.secret_scan import BASE_PATTERNS, SecretScan
from kerbline.llm.sharding import ShardTable
from kerbline.llm.shipping import ship_library
from kerbline.llm.suffix_dedup import remove_duplicate_substrings
from kerbline.llm.url_filter import classify_urls, rule_table
from kerbline.operators.joins import stored_bytes
from kerbline.sources.scratch import new_scratch_path

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
MIXTURE = Mixture(repeating_weights([3, 1, 2]), budget=1.5, max_epochs=2)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = 64

_MIN_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Ship the library to the executors and read an input table."""
    ship_library(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning small inputs that would otherwise leave cores idle."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = stored_bytes(docs) < cores * _MIN_BYTES_PER_CORE
    return docs.repartition(cores, "doc_id") if is_small else docs


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that also occur earlier."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, with counts of live secrets and copied examples."""
    secrets = col("secrets")
    base_spans = F.filter(secrets, lambda secret: secret.kind.isin(*BASE_PATTERNS))

    def count_by_verdict(verdict: str) -> Column:
        matches = F.filter(secrets, lambda secret: secret.verdict == verdict)
        return size(matches).cast("long").alias(f"n_{verdict}")

    findings = SecretScan().findings(read_documents(spark, data_dir))
    summary = _span_summary(secrets, base_spans, BASE_PATTERNS)
    return findings.select(
        "doc_id", *summary, count_by_verdict("live"), count_by_verdict("example")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII per document with patterns and a conditional random field fit on the corpus."""
    docs = read_documents(spark, data_dir)
    base_spans = F.filter("spans", lambda span: span.matched)
    findings = Tagger.self_taught(docs).findings(docs)
    return findings.select(
        "doc_id", *_span_summary(col("spans"), base_spans, patterns.KINDS)
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate group, along with the audited recall."""
    graph = NeighbourDescent(threshold=0.93).search(
        read_table(spark, data_dir, "embeddings")
    )
    recall = F.round(lit(graph.recall).cast("double"), 6)
    return graph.groups().withColumn("audited_recall", recall)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return JaccardJoin().groups(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching URL rule for each page, and whether it allows or blocks the page."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), rule_table(spark, URL_RULES)
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = MIXTURE.plan(read_documents(spark, data_dir), word_count())
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "repeats",
        "source",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokens = ByteBpe.from_file(RANK_FILE).round_trip(read_documents(spark, data_dir))
    return tokens.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules."""
    return QualityRules().report(read_documents(spark, data_dir))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards, then read back each document's shard and size."""
    docs = read_documents(spark, data_dir)
    sharded = ShardTable(range(SHARDS)).write(
        docs, new_scratch_path(spark, "shards").path
    )
    return sharded.selectExpr(
        "doc_id", "shard", "coalesce(octet_length(text), 0L) AS n_bytes"
    )


QUERIES = {
    query.__name__: query
    for query in (
        suffix_dedup,
        secret_scan,
        personal_data,
        embedding_dedup,
        jaccard_groups,
        url_verdicts,
        source_mixing,
        bpe_round_trip,
        quality_report,
        shard_placement,
    )
}


def _span_summary(
    found: Column, base_spans: Column, kinds: Iterable[str]
) -> list[Column]:
    return [
        *(spans.count_spans(base_spans, kind) for kind in kinds),
        sha2(spans.format_spans(base_spans), 256).alias("base_sha256"),
        spans.format_spans(found).alias("spans"),
    ]
