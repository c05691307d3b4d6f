"""Front-coded runs of sorted byte strings, with a k-way merge using a loser tree.

The strings in a run are fixed-width and are represented as the rows of a byte matrix.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

_UNFILLED, _EXHAUSTED = -1, 1 << 29


class Run(NamedTuple):
    """A front-coded run of sorted strings.

    ``shared`` holds the length of each string's longest common prefix (LCP) with the previous one,
    and ``tails`` holds the remaining bytes, concatenated.
    """

    shared: np.ndarray
    tails: bytes


def sort_order(keys: np.ndarray) -> np.ndarray:
    strings = np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel()
    return np.argsort(strings, kind="stable")


def common_prefixes(keys: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, or 0 for the first row."""
    mismatches = np.ones((len(keys), keys.shape[1] + 1), bool)
    np.not_equal(keys[1:], keys[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1).astype(np.uint16)


def front_coded(keys: np.ndarray) -> Run:
    lcp = common_prefixes(keys)
    return Run(
        lcp, keys[np.arange(keys.shape[1], dtype=np.uint16) >= lcp[:, None]].tobytes()
    )


def merge(runs: Sequence[Run], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the runs and return the sorted strings, their LCP lengths and their input indices.

    Uses the loser tree of Bingmann, Eberle and Sanders (2017). Each string in the tree has an
    offset-value code: the position and byte at which it first differs from the string it last lost
    to. A run's front coding provides the same code relative to the string just emitted. The smaller
    code wins without a string comparison. On a tie, the comparison resumes after the encoded
    position, so bytes known to be equal are never compared again.
    """
    num_runs = len(runs)
    run_offsets = list(accumulate((len(run.shared) for run in runs), initial=0))
    readers = [
        _read_run(run, run_offsets[leaf], leaf, width) for leaf, run in enumerate(runs)
    ]
    paths = [
        [leaf >> level for level in range(1, leaf.bit_length())]
        for leaf in range(num_runs, 2 * num_runs)
    ]
    loser_codes = [_UNFILLED] * num_runs
    losers = [None] * num_runs
    keys, codes, indices = [], [], []

    leaf = 0
    while True:
        code, entry = next(readers[leaf])
        for node in paths[leaf]:
            node_code = loser_codes[node]
            if node_code > code:
                continue
            if node_code < code:
                loser_codes[node], code = code, node_code
                losers[node], entry = entry, losers[node]
            elif 0 < code < _EXHAUSTED:
                key, loser_key = entry[0], losers[node][0]
                pos = width - (code >> 8) + 1
                if key[pos:] == loser_key[pos:]:
                    loser_codes[node] = 0
                    continue
                while key[pos] == loser_key[pos]:
                    pos += 1
                if loser_key[pos] < key[pos]:
                    losers[node], entry, loser_key = entry, losers[node], key
                loser_codes[node] = (width - pos) << 8 | loser_key[pos]
        if entry is not None:
            key, index, leaf = entry
            keys.append(key)
            codes.append(code)
            indices.append(index)
        elif code == _UNFILLED:
            leaf += 1
        else:
            break

    merged = np.array(keys, f"S{width}").view(np.uint8).reshape(-1, width)
    return merged, width - (np.array(codes, np.int64) >> 8), np.array(indices, np.int64)


def _read_run(
    run: Run, offset: int, leaf: int, width: int
) -> Iterator[tuple[int, tuple | None]]:
    key, start, tails = b"", 0, run.tails
    for index, lcp in enumerate(run.shared.tolist(), offset):
        tail_len = width - lcp
        key = key[:lcp] + tails[start : start + tail_len]
        yield tail_len and tail_len << 8 | tails[start], (key, index, leaf)
        start += tail_len
    yield _EXHAUSTED, None
