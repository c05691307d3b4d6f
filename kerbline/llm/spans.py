"""Labelled text spans. Offsets are in code points, and the end is exclusive."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    concat_ws,
    size,
    transform,
    when,
)

from kerbline.llm.batches import valid_utf8_text


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(entries, ",")


def count_spans(spans: Column, kind: str) -> Column:
    return (
        size(F.filter(spans, lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def mask_spans(text: str, spans: Iterable[Mapping]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans merge under the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def with_masked_text(docs: DataFrame, spans: Column) -> DataFrame:
    """Mask ``spans`` in the ``text`` column, and update ``n_chars`` if that column exists.

    Rows without spans are unchanged, and their text is not sent to the Python worker.
    """

    @arrow_udf("string")
    def mask(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [text and mask_spans(text, row_spans) for text, row_spans in pairs],
            pa.string(),
        )

    masked_text = mask(when(array_size(spans) > 0, valid_utf8_text()), spans)
    columns = {"text": coalesce(masked_text, "text")}
    if "n_chars" in docs.columns:
        length = F.length(masked_text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = coalesce(length, "n_chars")
    return docs.withColumns(columns)
