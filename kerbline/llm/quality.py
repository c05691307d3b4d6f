"""Quality filters for training documents that are too short, too repetitive or too random.

The compression ratio of prose depends mostly on its length. Text far below the expected band is
repetitive, and text above it is encoded data or noise.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, expr, floor, length
from pyspark.sql.pandas.types import from_arrow_type

from kerbline.llm.batches import text_bytes


class CompressionBand(NamedTuple):
    """The accepted compression ratio range (compressed / original) for a text of ``n_bytes``."""

    n_bytes: int
    low: float
    high: float


# Calibrated for zstandard level 3. The lower bounds allow for source code and the upper bounds for
# Chinese; random Base64 has a ratio of 0.76 or more.
PROSE_BANDS = (
    CompressionBand(128, 0.40, 1.10),
    CompressionBand(256, 0.35, 0.98),
    CompressionBand(512, 0.30, 0.86),
    CompressionBand(1024, 0.25, 0.78),
    CompressionBand(2048, 0.21, 0.73),
    CompressionBand(8192, 0.16, 0.69),
    CompressionBand(65536, 0.12, 0.66),
)
SYMBOLS = b"#*$%&|<>"

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_METRICS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "reason": pa.string(),
        "compression_ratio": pa.float64(),
        "odd_chunk_share": pa.float64(),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Checks documents against word rules, then against compression bands.

    A document fails the word rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. It fails the compression check if its
    ratio is outside the band for its length (interpolated from ``bands``), or if the fraction of
    ``chunk_bytes``-sized chunks outside their band exceeds ``max_odd_chunks``. The chunk check
    catches documents in which repetition and noise cancel out. The last chunk is aligned to the end
    of the text, so all chunks have the same length.

    Rows are evaluated independently, so ids may be null or duplicated. An empty text has no ratio
    and fails.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Sequence[CompressionBand] = PROSE_BANDS
    chunk_bytes: int = 2048
    max_odd_chunks: float = 0.34
    level: int = 3

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, quality metrics, ``kept`` flag and rejection ``reason``."""
        return docs.select("doc_id", self._judged().alias("report")).select(
            "doc_id", "report.*"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that pass all quality checks."""
        return docs.where(self._judged().kept)

    def fitted_to(
        self, trusted_docs: DataFrame, n_stddevs: float = 4.0, min_documents: int = 30
    ) -> "QualityRules":
        """Return these rules with narrower bands, fitted on all of ``trusted_docs``.

        Documents are bucketed by log2 of their length. A bucket gets a band of ``n_stddevs``
        standard deviations around its mean ratio if at least ``min_documents`` in it pass the word
        rules and their ratios vary. Lengths outside the fitted range keep their existing bands, so
        an empty corpus leaves the rules unchanged.
        """
        metrics = trusted_docs.select(
            length(text_bytes()).alias("n_bytes"), self._judged()
        )
        bucket_stats = (
            metrics.toDF("n_bytes", "report")
            .selectExpr("log2(n_bytes) AS length", "report.compression_ratio AS ratio")
            .where("NOT report.base_failed")
            .groupBy(floor("length"))
            .agg(
                expr("int(pow(2, avg(length))) AS n_bytes"),
                avg("ratio").alias("mean"),
                # Residual standard deviation after removing the linear trend within the bucket.
                expr(
                    "stddev(ratio) * sqrt(abs(1 - nvl(regr_r2(ratio, length), 0))) AS spread"
                ),
                F.count("*").alias("documents"),
            )
            .where((col("documents") >= min_documents) & (col("spread") > 0))
            .select("n_bytes", "mean", col("spread") * n_stddevs)
        )
        # Texts are smaller than 2 ** 31 bytes, so this collects at most 31 rows.
        fitted = sorted(
            CompressionBand(n, mean - margin, mean + margin)
            for n, mean, margin in bucket_stats.collect()
        )
        if not fitted:
            return self
        min_bytes = fitted[0].n_bytes // 2
        max_bytes = fitted[-1].n_bytes * 2
        edge_bands = [
            CompressionBand(n_bytes, *self._band(n_bytes))
            for n_bytes in (min_bytes, max_bytes)
        ]
        outer_bands = [
            band for band in self.bands if not min_bytes <= band.n_bytes <= max_bytes
        ]
        return replace(self, bands=tuple(sorted([*fitted, *edge_bands, *outer_bands])))

    def judge(self, text: bytes, compressor: zstandard.ZstdCompressor) -> dict:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_repeat_words = _words_in_repeated_windows(words)
        ratio = len(compressor.compress(text)) / len(text) if text else None
        outlier_fraction = self._odd_chunk_share(text, compressor)
        low, high = self._band(len(text))
        failures = {
            "few_words": len(words) < self.min_words,
            "repeated_words": 100 * n_repeat_words
            > self.max_repeat_percent * len(words),
            "repetitive": ratio is None or ratio < low,
            "incompressible": ratio is not None and ratio > high,
            "odd_chunks": outlier_fraction > self.max_odd_chunks,
        }
        return {
            "n_words": len(words),
            "word_chars": len(text.translate(None, _WHITE_SPACE + _CONTINUATION_BYTES)),
            "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": n_repeat_words,
            "base_failed": failures["few_words"] or failures["repeated_words"],
            "kept": not any(failures.values()),
            "reason": next(
                (reason for reason, failed in failures.items() if failed), None
            ),
            "compression_ratio": ratio,
            "odd_chunk_share": outlier_fraction,
        }

    def _judged(self) -> Column:
        @arrow_udf(from_arrow_type(_METRICS_TYPE))
        def compute_metrics(texts: pa.Array) -> pa.Array:
            compressor = zstandard.ZstdCompressor(level=self.level)
            return pa.array(
                [self.judge(text.as_py(), compressor) for text in texts], _METRICS_TYPE
            )

        return compute_metrics(text_bytes())

    def _odd_chunk_share(
        self, text: bytes, compressor: zstandard.ZstdCompressor
    ) -> float:
        size = self.chunk_bytes
        if len(text) <= size:
            return 0.0
        low, high = self._band(size)
        starts = [*range(0, len(text) - size, size), len(text) - size]
        ratios = (
            len(compressor.compress(text[start : start + size])) / size
            for start in starts
        )
        return sum(not low <= ratio <= high for ratio in ratios) / len(starts)

    def _band(self, n_bytes: int) -> tuple[float, float]:
        log_sizes, lows, highs = self._band_columns
        log_size = np.log(max(n_bytes, 1))
        return float(np.interp(log_size, log_sizes, lows)), float(
            np.interp(log_size, log_sizes, highs)
        )

    @cached_property
    def _band_columns(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes, lows, highs = map(np.array, zip(*sorted(self.bands)))
        return np.log(sizes), lows, highs


def _words_in_repeated_windows(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [
        start for start, count in enumerate(map(counts.get, trigrams)) if count > 1
    ]
    return 3 + sum(
        min(current - previous, 3) for previous, current in zip(starts, starts[1:])
    )
