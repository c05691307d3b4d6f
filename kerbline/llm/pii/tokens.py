"""Tokenise texts and build their skip-chain graphs.

A token is a run of letters and digits. Plain lower-case words are used only as context; every other
token is a node. Features of a capitalised node include the length of its capitalised run, which
distinguishes names from headings, and, for list items, the words that start the list. Chain edges
connect adjacent nodes. Skip edges connect each node to the first similar node in its document, at
any distance. Words are similar if they match ignoring case and accents, and numbers if they share
their last four digits.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from kerbline.llm.batches import run_start_mask
from kerbline.llm.hashing import hash_columns, span_hashes
from kerbline.llm.pii.crf import Edges, Graph
from kerbline.llm.pii.patterns import KINDS
from kerbline.llm.spans import Span

LABELS = ("none", *KINDS, "name")

_OTHER, _LOWER, _UPPER, _DIGIT = range(4)
# Separators allowed between tokens of one entity; phone numbers may also contain ") " and " (".
_JOINERS = [ord(char) for char in "-.@_'’"]
# The run-length feature for capitalised words is capped at this value.
_LONG_RUN = 7
# Words that separate list items, in addition to commas and semicolons.
_CONJUNCTIONS = (b"and", b"und", b"et", b"y")


@dataclass(frozen=True)
class Tokens:
    """Nodes for a batch of texts. Positions are batch-wide; ``offsets`` holds each text's start."""

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    attached: np.ndarray
    graph: Graph

    def labels_of(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        return _labels(self.offsets, self.starts, self.ends, spans)

    def spans_of(self, labels: np.ndarray) -> list[list[Span]]:
        """Return each text's spans by merging runs of attached nodes with the same label."""
        is_span_start = run_start_mask(labels) | ~self.attached
        first = np.flatnonzero(is_span_start)
        last = np.flatnonzero(np.roll(is_span_start, -1))
        first, last = first[labels[first] > 0], last[labels[first] > 0]
        rows = np.searchsorted(self.offsets, self.starts[first], "right") - 1
        starts = self.starts[first] - self.offsets[rows]
        ends = self.ends[last] - self.offsets[rows]
        spans: list[list[Span]] = [[] for _ in self.offsets[1:]]
        for row, label, start, end in np.stack(
            [rows, labels[first], starts, ends], 1
        ).tolist():
            spans[row].append(Span(LABELS[label], start, end))
        return spans


def tokenise(texts: Sequence[str], matches: Sequence[Sequence[Span]]) -> Tokens:
    """Build the skip-chain graph for ``texts``, using the pattern ``matches`` as features."""
    code_points = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    classes, normalised = (
        table.take(code_points, mode="clip") for table in _character_tables()
    )
    in_token = classes > _OTHER
    starts, ends = (np.flatnonzero(in_token[1:] != in_token[:-1]) + 1).reshape(-1, 2).T
    doc_index = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    token_shapes = classes[starts] * 4 + classes[ends - 1]
    pattern_labels = _labels(offsets, starts, ends, matches)
    nodes = np.flatnonzero((token_shapes != _LOWER * 4 + _LOWER) | (pattern_labels > 0))

    def get_context(shift: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hash and shape ``shift`` tokens from each node, or 0 outside its text."""
        indices = np.clip(nodes + shift, 0, len(starts) - 1)
        in_bounds = (indices == nodes + shift) & (
            doc_index[indices] == doc_index[nodes]
        )
        return (
            span_hashes(normalised, starts[indices], ends[indices]) * in_bounds,
            token_shapes[indices] * in_bounds,
        )

    def get_gap(left: np.ndarray) -> np.ndarray:
        """Encode the first character, last character and width of the gap after each token."""
        right = np.clip(left + 1, 0, len(starts) - 1)
        first = code_points[ends[left]].astype(np.int64)
        last = code_points[starts[right] - 1]
        in_bounds = (left >= 0) & (right > left) & (doc_index[left] == doc_index[right])
        return (
            _encode_gap(first, last, np.minimum(starts[right] - ends[left], 3))
            * in_bounds
        )

    (prev2_word, _), (prev_word, prev_shape), (word, shape), (next_word, next_shape) = (
        map(get_context, (-2, -1, 0, 1))
    )
    gap_before = get_gap(nodes - 1)
    gap_after = get_gap(nodes)
    starts, ends, doc_index, pattern_labels = (
        starts[nodes],
        ends[nodes],
        doc_index[nodes],
        pattern_labels[nodes],
    )
    length = np.minimum(ends - starts, 20)

    is_number = shape == _DIGIT * 4 + _DIGIT
    skip_keys = np.where(
        is_number, span_hashes(normalised, np.maximum(ends - 4, starts), ends), word
    )
    first_mentions, repeats = _first_mentions(
        hash_columns(doc_index, skip_keys), length >= np.where(is_number, 4, 3)
    )
    is_repeat = np.zeros(len(nodes), bool)
    is_repeat[repeats] = True

    distances = np.diff(nodes, prepend=-3)
    is_capitalised = shape // 4 == _UPPER
    follows_node = distances == 1
    after_space = gap_before == _encode_gap(32, 32, 1)
    run_lengths = _run_lengths(is_capitalised, follows_node & after_space)
    after_separator = follows_node & np.isin(
        code_points[np.roll(ends, 1)], [ord(char) for char in ",;"]
    )
    after_separator |= (distances == 2) & np.isin(prev_word, _conjunction_hashes())
    is_list_start = run_start_mask(is_capitalised, doc_index) | ~(
        after_separator | follows_node & after_space
    )
    list_head, in_list_tail = _list_heads(
        is_list_start, after_separator & is_capitalised
    )

    is_adjacent = follows_node & (is_number | (word != prev_word))
    joined_by_space = is_adjacent & after_space
    joiner_gaps = [
        *(_encode_gap(joiner, joiner, 1) for joiner in _JOINERS),
        _encode_gap(41, 32, 2),
        _encode_gap(32, 40, 2),
    ]
    joined_by_punct = is_adjacent & np.isin(gap_before, joiner_gaps)
    edges = [
        Edges(right - 1, right, False)
        for right in map(np.flatnonzero, (joined_by_space, joined_by_punct))
    ]
    edges += [
        Edges(first_mentions[mask], repeats[mask], True)
        for mask in (is_number[first_mentions], ~is_number[first_mentions])
    ]

    templates = [
        (word,),
        (shape, length * is_number),
        (pattern_labels,),
        (shape, is_repeat, pattern_labels),
        (word == prev_word, word == next_word),
        (shape, prev_word, gap_before),
        (shape, prev2_word, prev_word),
        (shape, prev2_word, prev_shape, gap_before),
        (shape, next_word, gap_after),
        (shape, is_repeat, gap_before, prev_shape),
        (shape, is_repeat, gap_after, next_shape),
        (shape, np.minimum(run_lengths, _LONG_RUN)),
        (in_list_tail * word[list_head],),
        (in_list_tail * prev_word[list_head], in_list_tail * gap_before[list_head]),
        (in_list_tail * prev2_word[list_head], in_list_tail * prev_word[list_head]),
    ]
    features = [
        hash_columns(np.full(len(nodes), i), *columns)
        for i, columns in enumerate(templates)
    ]
    return Tokens(
        offsets,
        starts,
        ends,
        joined_by_space | joined_by_punct,
        Graph(doc_index, np.array(features), edges),
    )


def _run_lengths(is_capitalised: np.ndarray, after_space: np.ndarray) -> np.ndarray:
    """Return each node's capitalised run length. Any gap other than a single space ends a run."""
    run_ids = np.cumsum(run_start_mask(is_capitalised) | ~after_space)
    return np.bincount(run_ids)[run_ids] * is_capitalised


def _list_heads(
    is_list_start: np.ndarray, after_separator: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first node of each node's list and whether the node is past the first item."""
    heads = np.flatnonzero(is_list_start)[np.cumsum(is_list_start) - 1]
    item_ids = np.cumsum(after_separator)
    return heads, item_ids > item_ids[heads]


@cache
def _conjunction_hashes() -> np.ndarray:
    bounds = np.cumsum([0, *map(len, _CONJUNCTIONS)])
    return span_hashes(
        np.frombuffer(b"".join(_CONJUNCTIONS), np.uint8), bounds[:-1], bounds[1:]
    )


def _encode_gap(first, last, width):
    return (first << 21 | last) << 2 | width


def _first_mentions(
    keys: np.ndarray, eligible: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (first mention, repeat) node pairs that share a key, sorted by first mention."""
    nodes = np.flatnonzero(eligible)
    _, first_indices, inverse = np.unique(
        keys[nodes], return_index=True, return_inverse=True
    )
    first_nodes = nodes[first_indices][inverse]
    repeat_indices = np.flatnonzero(first_nodes != nodes)
    repeat_indices = repeat_indices[
        np.argsort(first_nodes[repeat_indices], kind="stable")
    ]
    return first_nodes[repeat_indices], nodes[repeat_indices]


def _labels(
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    spans: Sequence[Sequence[Span]],
) -> np.ndarray:
    """Return the label of a span overlapping each token, or 0 if there is none."""
    batch_spans = [
        (offset + start, offset + end, LABELS.index(kind))
        for offset, doc_spans in zip(offsets.tolist(), spans)
        for kind, start, end in doc_spans
    ]
    span_starts, span_ends, kinds = np.array(batch_spans, np.int64).reshape(-1, 3).T
    start_tokens = np.searchsorted(ends, span_starts, "right")
    end_tokens = np.searchsorted(starts, span_ends)
    labels = np.zeros(len(starts), np.int64)
    for start_token, end_token, kind in zip(start_tokens, end_tokens, kinds):
        labels[start_token:end_token] = kind
    return labels


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from BMP code point to class and to a case- and accent-folded byte."""
    classes, normalised = np.zeros((2, 1 << 16), np.uint8)
    for code_point in range(1 << 16):
        character = chr(code_point)
        if character.isdecimal():
            classes[code_point] = _DIGIT
        elif character.isalpha() or unicodedata.combining(character):
            classes[code_point] = _UPPER if character.isupper() else _LOWER
        base_code = ord(unicodedata.normalize("NFD", character.lower())[0])
        normalised[code_point] = base_code if base_code < 128 else 128 + base_code % 127
    return classes, normalised
