"""Sample the suffixes that must be sorted to find every duplicate window in a corpus.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the short
substring within it that has the smallest hash, as in winnowing (Schleimer, Wilkerson and Aiken,
2003). Equal windows select the same anchor, and about forty adjacent windows share one. Sorting
only the suffixes that start at anchors therefore misses no duplicates, provided each suffix also
includes the preceding bytes that its windows cover.

A suffix's *key* is its bytes up to the end of its last window, followed by the preceding bytes in
reverse, back to the start of its first window. Both parts are padded to a fixed width with a byte
that never occurs in UTF-8.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbline.llm.batches import run_start_mask
from kerbline.llm.hashing import GOLDEN_RATIO_64, sliding_uint64, mix64, span_hashes
from kerbline.llm.sorted_runs import common_prefixes, sort_order

SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])

_PAD_BYTE = 0xFF
# Small enough for one block's arrays to fit in the CPU cache.
_BLOCK_BYTES = 1 << 15
_POSITION_BITS = np.uint64((1 << 20) - 1)


class Suffixes(NamedTuple):
    """A columnar batch of suffixes.

    ``route`` is the partition key. It is equal for suffixes that may contain the same window.
    """

    keys: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray
    route: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Suffixes":
        return Suffixes(*(column[rows] for column in self))

    @staticmethod
    def joined(parts: Sequence["Suffixes"]) -> "Suffixes":
        return Suffixes(*map(np.concatenate, zip(*parts)))

    def seniority(self) -> np.ndarray:
        """Return each suffix's dense rank, ordered by document id and position."""
        order = np.lexsort((self.position, self.doc_id))
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(
            run_start_mask(self.doc_id[order], self.position[order])
        )
        return ranks


@dataclass(frozen=True)
class SuffixSampler:
    """Samples suffixes and finds duplicates from their sort order, for one ``window`` length."""

    window: int

    def __post_init__(self) -> None:
        if not 9 <= self.window <= 4096:
            raise ValueError("repeats must be from 9 to 4096 bytes long")

    @property
    def anchor(self) -> int:
        return 8 * min(max(self.window // 32, 1), 4)

    @property
    def lead(self) -> int:
        """The maximum number of bytes in a window before its anchor."""
        return self.window - self.anchor

    @property
    def key_width(self) -> int:
        return self.window + self.lead

    @property
    def bytes_per_suffix(self) -> float:
        return self.lead / 2 + 1

    def suffixes(
        self, texts: Iterable[tuple[int, bytes]], hot_keys: np.ndarray
    ) -> Iterator[Suffixes]:
        """Yield the sampled suffixes of (id, text) pairs, one block at a time.

        ``hot_keys`` holds the sorted partition keys of anchors too frequent for a single task. Each
        window of such an anchor becomes its own suffix, partitioned by a hash of the whole window.
        """
        chunks, size = [], 0
        for doc_id, text in texts:
            for offset in range(0, len(text) - self.window + 1, _BLOCK_BYTES):
                chunk = text[offset : offset + _BLOCK_BYTES + self.window - 1]
                chunks.append((doc_id, offset, chunk))
                size += len(chunk)
                if size >= _BLOCK_BYTES:
                    yield self._of_block(chunks, hot_keys)
                    chunks, size = [], 0
        if chunks:
            yield self._of_block(chunks, hot_keys)

    def without_copies(
        self, suffixes: Suffixes, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate sorted suffixes. Return each key's earliest row and later rows' spans."""
        is_new_key = lcp < self.key_width
        key_ids = np.cumsum(is_new_key) - 1
        earliest = np.flatnonzero(is_new_key)
        rows = np.flatnonzero(np.bincount(key_ids)[key_ids] > 1)
        duplicates = suffixes.take(rows)
        ranks = duplicates.seniority()
        order = np.lexsort((ranks, key_ids[rows]))
        first_idx = order[is_new_key[rows]]
        earliest[key_ids[rows[first_idx]]] = rows[first_idx]
        later = duplicates.take(
            ranks > ranks[first_idx][np.cumsum(is_new_key[rows]) - 1]
        )
        return earliest, _spans(later, *self._extents(later.keys))

    def repeats(self, suffixes: Suffixes, lcp: np.ndarray) -> np.ndarray:
        """Return the spans of windows that also occur earlier, given sorted, distinct suffixes.

        Two windows with d bytes before the anchor are equal if their suffixes have a longest common
        prefix (LCP) of at least ``window - d``, and their reversed preceding bytes have an LCP of
        at least d.
        """
        shares_anchor = lcp >= self.anchor
        rows = np.flatnonzero(shares_anchor | np.roll(shares_anchor, -1))
        suffixes, lcp = suffixes.take(rows), lcp[rows]
        ranks = suffixes.seniority()
        by_rank = np.argsort(ranks)
        before, after = (extent[by_rank] for extent in self._extents(suffixes.keys))

        backward_order = sort_order(suffixes.keys[:, self.window :])
        backward_lcp = common_prefixes(suffixes.keys[backward_order, self.window :])
        backward_ranks = np.argsort(backward_order)
        max_before, max_after = np.zeros((2, len(rows)), np.int64)
        for lead in range(self.lead + 1):
            candidates = by_rank[(before >= lead) & (after >= self.window - lead)]
            forward_group = np.cumsum(lcp < self.window - lead)[candidates]
            backward_group = np.cumsum(backward_lcp < lead)[backward_ranks[candidates]]
            _, first_idx, inverse = np.unique(
                forward_group * (len(rows) + 1) + backward_group,
                return_index=True,
                return_inverse=True,
            )
            duplicates = candidates[
                ranks[candidates] > ranks[candidates[first_idx]][inverse]
            ]
            max_before[duplicates] = lead
            max_after[duplicates] = np.maximum(
                max_after[duplicates], self.window - lead
            )
        return _spans(suffixes, max_before, max_after)[max_after > 0]

    def _of_block(
        self, chunks: list[tuple[int, int, bytes]], hot_keys: np.ndarray
    ) -> Suffixes:
        doc_ids, offsets, texts = zip(*chunks)
        data = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])

        # Each suffix represents the windows starting at offsets ``first`` through ``last``.
        anchors = self._anchors(data)
        is_run_start = run_start_mask(anchors)
        is_run_start[bounds[:-1]] = is_run_start[bounds[1:-1] - self.window + 1] = True
        first = np.flatnonzero(is_run_start)
        last = np.append(first[1:], len(anchors)) - 1
        in_bounds = (
            first + self.window <= bounds[np.searchsorted(bounds, first, "right")]
        )
        first, last = first[in_bounds], last[in_bounds]
        start = anchors[first].astype(np.int64)
        hashes = mix64(span_hashes(data, start, start + self.anchor))

        if (
            len(hot_keys)
            and (
                is_hot := hot_keys[np.searchsorted(hot_keys, hashes) % len(hot_keys)]
                == hashes
            ).any()
        ):
            hot_starts = np.concatenate(
                [*map(np.arange, first[is_hot], last[is_hot] + 1)]
            )
            first, last, start = (
                np.append(pos[~is_hot], hot_starts) for pos in (first, last, start)
            )
            window_hashes = mix64(
                span_hashes(data, hot_starts, hot_starts + self.window)
            )
            hashes = np.append(hashes[~is_hot], window_hashes)

        keys = np.hstack(
            [
                self._cut(data, start, last + self.window - start, self.window),
                self._cut(data[::-1], len(data) - start, start - first, self.lead),
            ]
        )
        chunk_idx = np.searchsorted(bounds, start, "right") - 1
        position = (start - bounds[chunk_idx] + np.array(offsets)[chunk_idx]).astype(
            np.int32
        )
        return Suffixes(keys, np.array(doc_ids, np.int64)[chunk_idx], position, hashes)

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor position: the leftmost substring with the minimum hash."""
        words64 = sliding_uint64(data).copy()
        count = len(data) - self.anchor + 1
        hashes = np.zeros(count, np.uint64)
        for offset in range(0, self.anchor, 8):
            hashes ^= words64[offset : offset + count]
            hashes *= GOLDEN_RATIO_64
            hashes ^= hashes >> 29
        hashes *= GOLDEN_RATIO_64
        hashes &= ~_POSITION_BITS
        hashes |= np.arange(count, dtype=np.uint64)
        covered = 1
        while covered <= self.lead:
            step = min(covered, self.lead + 1 - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered += step
        return hashes & _POSITION_BITS

    def _cut(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
    ):
        padded = np.concatenate([data, np.zeros(width, np.uint8)])
        return (
            sliding_window_view(padded, width)[starts] | self._fillers[lengths, :width]
        )

    @cached_property
    def _fillers(self) -> np.ndarray:
        """Padding masks: OR-ing with row n sets all but the first n bytes to ``_PAD_BYTE``."""
        return np.triu(np.full((self.window + 1, self.window), _PAD_BYTE, np.uint8))

    def _extents(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count each key's non-padding bytes before the suffix start, and from the start onward."""
        is_data = keys != _PAD_BYTE
        return is_data[:, self.window :].sum(axis=1), is_data[:, : self.window].sum(
            axis=1
        )


def _spans(suffixes: Suffixes, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    spans = np.empty(len(before), SPAN_DTYPE)
    spans["doc_id"] = suffixes.doc_id
    spans["start"], spans["end"] = suffixes.position - before, suffixes.position + after
    return spans


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans, and return them sorted by document id and start."""
    spans = spans[np.lexsort((spans["start"], spans["doc_id"]))]
    doc_offset = np.cumsum(run_start_mask(spans["doc_id"])) << 32
    max_end = np.maximum.accumulate(doc_offset + spans["end"])
    is_run_start = doc_offset + spans["start"] > np.r_[0, max_end][:-1]
    merged = spans[is_run_start]
    merged["end"] = (max_end - doc_offset)[np.roll(is_run_start, -1)]
    return merged
