"""Train the skip-chain CRF and use it to tag PII in documents.

Patterns find e-mail and IP addresses, card numbers and international phone numbers. The CRF adds
PII that requires context: names, local phone numbers, and repeat mentions of either or of a card.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length, xxhash64

from kerbline.llm.batches import chunk_ranges, sample_by_hash, valid_utf8_text
from kerbline.llm.pii import patterns, teaching
from kerbline.llm.pii.crf import RandomField
from kerbline.llm.pii.tokens import LABELS, tokenise
from kerbline.llm.spans import Span, with_masked_text

_SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, matched: BOOLEAN>>"
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "matched": pa.bool_()}
)
_SLICE_BYTES = 1 << 19
# Size range, in bytes, of the texts that receive synthetic mentions when the corpus is unlabelled.
_BASE_TEXT_BYTES = (300, 3000)


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger that adds spans whose label probability is at least ``confidence``.

    Rows are tagged independently, so ids may be null or duplicated. A text without tokens has no
    spans.
    """

    field: RandomField
    confidence: float = 0.8

    @staticmethod
    def fit(examples: Sequence[tuple[str, Sequence[Span]]]) -> "Tagger":
        """Train on fully annotated texts. Every span kind must be in ``LABELS``."""
        texts = [text for text, _ in examples]
        tokens = tokenise(texts, patterns.find_matches(pa.array(texts, pa.string())))
        labels = tokens.labels_of([spans for _, spans in examples])
        return Tagger(RandomField.fit(tokens.graph, labels, len(LABELS)))

    @staticmethod
    def from_labels(labelled_docs: DataFrame, max_documents: int = 2000) -> "Tagger":
        """Train on at most ``max_documents`` rows of ``text`` and ``spans``, sampled by hash."""
        sample = sample_by_hash(
            labelled_docs.select(valid_utf8_text(), "spans"),
            max_documents,
            xxhash64("text"),
        )
        spans = (
            [Span(*(span[name] for name in Span._fields)) for span in doc_spans or ()]
            for doc_spans in sample["spans"].to_pylist()
        )
        return Tagger.fit(list(zip(sample["text"].to_pylist(), spans)))

    @staticmethod
    def self_taught(
        docs: DataFrame, max_documents: int = 600, seed: int = 0
    ) -> "Tagger":
        """Train on at most ``max_documents`` hash-sampled texts, labelled by ``teaching``."""
        eligible_docs = docs.filter(
            octet_length("text").between(*_BASE_TEXT_BYTES)
        ).select(valid_utf8_text())
        base_texts = sample_by_hash(eligible_docs, max_documents, xxhash64("text"))[
            "text"
        ].to_pylist()
        rng = random.Random(seed)
        base_texts += (
            teaching.generate_filler_text(rng)
            for _ in range(max_documents - len(base_texts))
        )
        return Tagger.fit(teaching.generate_training_examples(base_texts, seed))

    def findings(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``spans``, sorted by kind (as in ``LABELS``) then start.

        A span is ``matched`` if a pattern found it. CRF-predicted spans never overlap other spans.
        """
        return docs.select("doc_id", self._spans().alias("spans"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return all ``docs`` with each span replaced by a placeholder such as ``[EMAIL]``."""
        return with_masked_text(docs, self._spans())

    def added(
        self, texts: Sequence[str], matches: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        """Return the spans the CRF predicts in each text in addition to the pattern ``matches``."""
        tokens = tokenise(texts, matches)
        marginals = self.field.marginals(tokens.graph)
        is_accepted = (marginals.max(axis=0) >= self.confidence) & (
            tokens.labels_of(matches) == 0
        )
        return tokens.spans_of(np.where(is_accepted, marginals.argmax(axis=0), 0))

    def _spans(self) -> Column:
        @arrow_udf(_SPANS_SCHEMA)
        def tag(texts: pa.Array) -> pa.Array:
            matches = patterns.find_matches(texts)
            predictions = []
            for start, end in chunk_ranges(
                pc.binary_length(texts).to_numpy(), _SLICE_BYTES
            ):
                predictions += self.added(
                    texts[start:end].to_pylist(), matches[start:end]
                )
            return pa.array(
                list(map(_sort_spans, matches, predictions)), pa.list_(_SPAN_TYPE)
            )

        return tag(valid_utf8_text())


def _sort_spans(matches: list[Span], predictions: list[Span]) -> list[tuple]:
    spans = [(*span, True) for span in matches] + [
        (*span, False) for span in predictions
    ]
    return sorted(spans, key=lambda span: (LABELS.index(span[0]), span[1]))
