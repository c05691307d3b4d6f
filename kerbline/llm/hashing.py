"""Vectorized 64-bit hash functions that are deterministic across machines and runs."""

import numpy as np

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which each input bit affects every output bit."""
    values = values.astype(np.uint64)
    values += GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Combine integer columns into one hash per row."""
    hashes = mix64(columns[0])
    for column in columns[1:]:
        hashes = mix64(hashes ^ column.astype(np.uint64, copy=False))
    return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span ``data[start:end]``. Spans must be non-empty."""
    lengths = ends - starts
    words = sliding_uint64(data)
    hashes = mix64(words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        tail_starts = np.cumsum(counts) - counts
        span_idx = np.repeat(long_spans, counts)
        offsets = 8 * (np.arange(len(span_idx)) - np.repeat(tail_starts, counts) + 1)
        tail = (
            words[starts[span_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(hash_columns(offsets, tail), tail_starts)
    return hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64
