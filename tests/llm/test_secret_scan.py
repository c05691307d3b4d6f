"""Tests for secret scanning and redaction. All credentials are fake."""

import hashlib
import random
import re

from pyspark.sql.functions import lit

from kerbline.llm import queries
from kerbline.llm.secret_scan import SecretScan, looks_generated
from tests.building import make_df
from tests.comparing import get_query_plan
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)

COPIED_SECRET = "q7Zt2Lw9Xb4Nc8Vd1Rf5Hg3Kj6M"
LEAKED_SECRET = "p0Ys8Ue3Ia6Od2Tk9Wn4Bm7Cx1Q"
FORKED_SECRET = "h4Jk9Lm2Np7Qr1St"
KEYWORDS = "password|passwd|secret|token|api_?key"
REFERENCE_PATTERNS = [
    ("assign", rf"""(?ai)(?:{KEYWORDS})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def find_reference_spans(text: str | None) -> list[str]:
    matches = sorted(
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, pattern, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [span for _, _, span in matches]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "Token",
        "API_KEY",
        "apikey",
        "ſecret",
        "passwd",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "😀",
        "\n",
    ]
    parts += [
        "AKIA",
        "A1B2C3D4",
        "A1B2C3D4E5F6G7H8",
        "0123456789ab",
        "abcde",
        "=x",
        "secret=",
    ]
    texts = [None, "", *("".join(rng.choices(parts, k=60)) for _ in range(400))]
    texts += [
        "apikey=abcdef0123456789abcdef01",
        generate_text(0, 200_000) + " token=abc123",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    rows = sorted(queries.secret_scan(spark, str(tmp_path)).collect())
    for text, row in zip(texts, rows, strict=True):
        spans = find_reference_spans(text)
        assert row[1:4] == tuple(
            sum(s.startswith(k) for s in spans) for k, _, _ in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans
    assert all(sum(column) > 20 for column in zip(*(row[1:4] for row in rows)))


def test_ownership_distinguishes_copied_examples_from_live_credentials(
    spark, no_broadcasts
):
    rows = [
        (n, f"token={COPIED_SECRET} or {COPIED_SECRET}", f"owner {n}") for n in range(3)
    ]
    rows += [(10 + n, f"use {LEAKED_SECRET} here", "owner 0") for n in range(2)]
    rows += [
        (20 + n, f"secret: {FORKED_SECRET}", f"owner {max(n - 7, 0)}")
        for n in range(10)
    ]
    rows += [(30, "password = changeme", None)] * 2 + [(None, None, None)]

    findings = SecretScan().findings(make_df(spark, DOCUMENT_SCHEMA, rows)).collect()
    secrets_by_doc = {
        row.doc_id: [(s.kind, s.verdict, s.owners, s.repositories) for s in row.secrets]
        for row in findings
    }
    assert len(findings) == len(rows)
    assert secrets_by_doc[0] == [("assign", "example", 3, 3)]
    assert secrets_by_doc[10] == [("opaque", "live", 1, 2)]
    assert secrets_by_doc[29] == [("assign", "live", 3, 10)]
    assert secrets_by_doc[30] == [("assign", "weak", 1, 1)]
    assert secrets_by_doc[None] == []


def test_identifiers_and_placeholders_do_not_look_generated():
    assert looks_generated(LEAKED_SECRET)
    non_secrets = (
        "AbstractSingletonProxyFactory2",
        "release-2024-11-03-final",
        "x7Kq9EXAMPLE3b1Zp8",
    )
    assert not any(map(looks_generated, non_secrets))


def test_redaction_changes_only_the_secrets(spark):
    text = f"é token={'5e' * 20}, db://me:{FORKED_SECRET}@host"
    rows = [
        (1, text, "a"),
        (1, text, "a"),
        (1, "clean", "a"),
        (None, text, None),
        (2, None, "a"),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows)).withColumn(
        "n_chars", lit(-1)
    )
    redacted = SecretScan().redact(docs)

    masked = "é [ASSIGN], db://me:[URL_PASSWORD]@host"
    assert redacted.dtypes == docs.dtypes
    assert redacted.orderBy("doc_id", "text").select(
        "text", "n_chars", "found"
    ).collect() == [
        (masked, len(masked), "extra"),
        ("clean", -1, "extra"),
        *[(masked, len(masked), "extra")] * 2,
        (None, -1, "extra"),
    ]


def test_redaction_skips_shuffle_for_texts_without_candidates(spark, no_broadcasts):
    redacted = SecretScan().redact(
        documents(spark, ["clean", f"use {LEAKED_SECRET} here", None])
    )
    bypass_plan, join_plan = get_query_plan(redacted, "simple").split("SortMergeJoin")
    assert (
        "Union" in bypass_plan
        and "Exchange" not in bypass_plan
        and "Exchange" in join_plan
    )
    assert [row.text for row in sorted(redacted.collect())] == [
        "clean",
        "use [OPAQUE] here",
        None,
    ]
