"""Credential detection that uses ownership statistics to separate leaks from examples.

A value shared by many owners comes from documentation or a test suite. A random-looking value
confined to one owner is likely to be live, however many repositories contain it. Candidate values
are hashed in the task that finds them, and only their digests leave that task.
"""

import hashlib
import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    expr,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbline.llm.batches import stored_steps, valid_utf8_text
from kerbline.llm.spans import with_masked_text
from kerbline.operators.joins import fits_broadcast, skew_safe_lookup
from kerbline.sources.scratch import materialize

# Patterns whose matches are always reported, each with the minimum length of its capture group.
BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Looser patterns, whose matches are reported only if corpus statistics classify them as live.
WIDER_PATTERNS = {
    "url_password": (r"://[^\s:/@]*:([^\s/@]+)@", 8),
    "bearer": (r"(?:Bearer|Basic) +([A-Za-z0-9+/_.=-]+)", 16),
    "opaque": (r"([A-Za-z0-9+_-]{24,}={0,2})", 24),
}
# Substrings that mark a value as an obvious placeholder.
PLACEHOLDER_MARKERS = (
    "example",
    "sample",
    "changeme",
    "dummy",
    "your",
    "xxxx",
    "123456",
    "abcdef",
)

_PATTERNS = BASE_PATTERNS | WIDER_PATTERNS
_CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "precedence": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "digest": pa.binary(),
        "plausible": pa.bool_(),
    }
)
_CANDIDATES_SCHEMA = (
    "ARRAY<STRUCT<start: INT, precedence: INT, end: INT, kind: STRING, digest: BINARY,"
    " plausible: BOOLEAN>>"
)


@dataclass(frozen=True)
class SecretScan:
    """Scans documents for secrets, using the columns named by ``owner`` and ``repository``.

    A candidate is an ``example`` if it has at least ``example_owners`` owners and each accounts for
    less than ``dominant_share`` of its repositories. Otherwise it is ``live`` if it looks generated
    and ``weak`` if not. All null owners count as one owner, and an owner's null repositories count
    as one repository. Duplicate rows do not increase the repository count.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    dominant_share: float = 0.8

    def findings(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``secrets`` for every row, even if its id is null or duplicated.

        Secrets are sorted by start, then kind precedence. Each has ``kind``, ``start``, ``end``,
        ``verdict``, and the counts of ``owners`` and ``repositories`` that share its value.
        """
        doc_keys, secrets = self._scanned(docs)
        join_condition = expr("doc_id <=> found.doc_id AND text_hash = found.text_hash")
        joined = doc_keys.join(
            secrets.selectExpr("struct(*) AS found"), join_condition, "left"
        )
        return joined.selectExpr(
            "doc_id", "coalesce(found.secrets, array()) AS secrets"
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return all rows of ``docs``, replacing each reported secret with a tag such as ``[HEX]``.

        If the findings are too large to broadcast, only texts that match a pattern are shuffled.
        """
        temp_name = f"found_{uuid.uuid4().hex}"
        finding = col(temp_name)
        secrets = self._scanned(docs)[1].select(struct("*").alias(temp_name))
        join_condition = col("doc_id").eqNullSafe(finding.doc_id) & (
            xxhash64("text") == finding.text_hash
        )

        def mask_secrets(df: DataFrame, lookup: DataFrame) -> DataFrame:
            return with_masked_text(
                df.join(lookup, join_condition, "left"), finding.secrets
            ).drop(temp_name)

        if fits_broadcast(secrets):
            return mask_secrets(docs, broadcast(secrets))
        has_match = arrow_udf(_match_any_pattern, "BOOLEAN")(valid_utf8_text())
        return docs.filter(~has_match).union(
            mask_secrets(docs.filter(has_match), secrets)
        )

    def _scanned(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return every row's id and text hash, and the reported secrets grouped by those keys."""
        with stored_steps(docs.sparkSession) as materializer:
            scanned = materialize(
                docs.select(
                    "doc_id",
                    xxhash64("text").alias("text_hash"),
                    col(self.owner).alias("owner"),
                    col(self.repository).alias("repository"),
                    arrow_udf(_find_batch_candidates, _CANDIDATES_SCHEMA)(
                        valid_utf8_text()
                    ).alias("candidates"),
                )
            )
            candidates = scanned.selectExpr("*", "inline(candidates)").drop(
                "candidates"
            )
            classified = skew_safe_lookup(
                candidates, materializer(self._ownership(candidates)), ["digest"]
            )
            fields = "start, precedence, end, kind, verdict, owners, repositories"
            secrets = (
                classified.filter(
                    f"precedence < {len(BASE_PATTERNS)} OR verdict = 'live'"
                )
                .selectExpr("doc_id", "text_hash", f"struct({fields}) AS secret")
                .groupBy("doc_id", "text_hash")
                .agg(array_sort(collect_set("secret")).alias("secrets"))
                .withColumn("secrets", transform("secrets", _without_precedence))
            )
            return scanned.select("doc_id", "text_hash"), materialize(secrets)

    def _ownership(self, candidates: DataFrame) -> DataFrame:
        """Classify each digest, aggregating by repository and then by owner to avoid hot keys."""
        owner_counts = (
            candidates.select("digest", "plausible", "owner", "repository")
            .distinct()
            .groupBy("digest", "plausible", "owner")
            .agg(F.count("*").alias("held"))
        )
        digest_stats = owner_counts.groupBy("digest", "plausible").agg(
            F.count("*").alias("owners"),
            F.sum("held").alias("repositories"),
            F.max("held").alias("most_held"),
        )
        is_example = (col("owners") >= self.example_owners) & (
            col("most_held") < self.dominant_share * col("repositories")
        )
        verdict = (
            when(is_example, "example").when(col("plausible"), "live").otherwise("weak")
        )
        return digest_stats.select(
            "digest", "owners", "repositories", verdict.alias("verdict")
        )


def _without_precedence(secret: Column) -> Column:
    return secret.dropFields("precedence")


def looks_generated(value: str) -> bool:
    """Return whether entropy and letter-digit transitions suggest a random string, not a name."""
    if any(marker in value.lower() for marker in PLACEHOLDER_MARKERS):
        return False
    frequencies = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in frequencies)
    transitions = len(re.findall(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])", value))
    return entropy >= min(3, math.log2(len(value)) - 0.6) and transitions >= max(
        2, len(value) / 12
    )


def _match_any_pattern(texts: pa.Array) -> pa.Array:
    """Flag texts that match any pattern, as a linear-time prefilter for the full scan."""
    return pc.match_substring_regex(
        texts, "|".join(pattern for pattern, _ in _PATTERNS.values())
    )


def _find_batch_candidates(texts: pa.Array) -> pa.Array:
    candidates: list[list[dict]] = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(_match_any_pattern(texts)).to_pylist():
        candidates[row] = list(_find_candidates(texts[row].as_py()))
    return pa.array(candidates, pa.list_(_CANDIDATE_TYPE))


def _find_candidates(text: str) -> Iterator[dict]:
    """Yield base pattern matches, then plausible wider matches that overlap no earlier match."""
    covered = bytearray(len(text))
    for precedence, (kind, (pattern, min_length)) in enumerate(_PATTERNS.items()):
        for match in re.finditer(pattern, text, re.ASCII):
            value = match[1]
            if len(value) < min_length:
                continue
            start, end = match.span(0 if kind in BASE_PATTERNS else 1)
            is_plausible = looks_generated(value)
            if kind in BASE_PATTERNS or is_plausible and 1 not in covered[start:end]:
                covered[start:end] = b"\x01" * (end - start)
                yield {
                    "start": start,
                    "precedence": precedence,
                    "end": end,
                    "kind": kind,
                    "digest": hashlib.blake2b(value.encode(), digest_size=16).digest(),
                    "plausible": is_plausible,
                }
