"""Tests for word-based quality rules and compression-ratio bands. Junk text is synthetic."""

import base64
import random
import re
import textwrap
from collections import Counter

import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import queries
from kerbline.llm.quality import QualityRules
from tests.building import make_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)


def compute_reference_metrics(text: str) -> list:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:n] for n, line in enumerate(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    ]


def make_base64_noise(n_bytes: int) -> str:
    return textwrap.fill(
        base64.b64encode(random.Random(0).randbytes(n_bytes)).decode(), 60
    )


def make_repetitive_listing(n_lines: int) -> str:
    """Build highly repetitive text that contains no repeated word trigram."""
    return "\n".join(
        f"row-number-of-the-table-{n} value-in-the-cell-{n}" for n in range(n_lines)
    )


@settings(deadline=None)
@given(st.text("aé😀#  \n\n\r\x0b\x1c\xa0", max_size=200))
def test_metrics_match_reference_implementation(text):
    report = QualityRules().judge(text.encode(), zstandard.ZstdCompressor())
    assert list(report.values())[:6] == compute_reference_metrics(text)


def test_reports_expected_rejection_reasons(spark):
    cases = {
        None: "few_words",
        "": "few_words",
        generate_text(1, 49): "few_words",
        generate_text(1, 50): None,
        f"{generate_text(2, 25)} {generate_text(3, 50)} {generate_text(2, 25)}": None,
        f"{generate_text(2, 25)} {generate_text(3, 49)} {generate_text(2, 25)}": "repeated_words",
        make_repetitive_listing(200): "repetitive",
        make_base64_noise(6000): "incompressible",
        make_base64_noise(6000) + "\n" + make_repetitive_listing(200): "odd_chunks",
        generate_text(4, 150_000): None,
        generate_text(5, 9000) + "\n" + make_repetitive_listing(100): None,
    }
    report = sorted(QualityRules().report(documents(spark, cases)).collect())
    assert [(row.reason, row.kept) for row in report] == [
        (r, r is None) for r in cases.values()
    ]


def test_filter_leaves_passing_rows_unchanged(spark):
    good_text = generate_text(1, 80)
    rows = [(1, good_text), (1, good_text), (None, good_text), (2, None)]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    assert QualityRules().keep(docs).collect() == docs.collect()[:3]


def test_invalid_utf8_byte_counts_as_one_character(spark):
    docs = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF2062') AS text")
    assert QualityRules().report(docs).select("n_words", "word_chars").collect() == [
        (2, 3)
    ]


def test_compression_bands_accept_all_documents_labelled_good(spark, large_dir):
    good_ids = {
        row["doc_id"] for row in read_rows(large_dir, "labels") if row["quality"]
    }
    report = (
        queries.quality_report(spark, large_dir).filter("NOT base_failed").collect()
    )
    assert {row.kept for row in report if row.doc_id in good_ids} == {True}


def test_fitted_bands_reject_held_out_junk_missed_by_word_rules(spark, large_dir):
    docs, labels = (
        spark.read.parquet(f"{large_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    labelled = docs.join(labels, "doc_id")
    rules = QualityRules().fitted_to(labelled.filter("quality = 1 AND doc_id % 2 = 0"))

    report = rules.report(labelled.filter("doc_id % 2 = 1")).filter("NOT base_failed")
    outcomes = report.join(labels, "doc_id").selectExpr("quality", "int(kept) AS kept")
    pass_rates = dict(outcomes.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.6

    # These are far longer than any training text, so only chunk checks detect out-of-domain prose.
    held_out = sorted(
        labelled.filter("quality = 1 AND doc_id % 4 = 1 AND lang = 'en'").collect()
    )
    long_docs = documents(
        spark, ["\n".join(row.text for row in held_out), generate_text(4, 150_000)]
    )
    reasons = [row.reason for row in sorted(rules.report(long_docs).collect())]
    assert reasons == [None, "odd_chunks"]


def test_fitting_on_degenerate_corpus_leaves_bands_unchanged(spark):
    for texts in (
        [],
        [None, "", "too short", generate_text(1, 500), *[generate_text(2, 80)] * 50],
    ):
        assert QualityRules().fitted_to(documents(spark, texts)) == QualityRules()
