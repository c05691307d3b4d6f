"""A prefix tree of sorted sets for batched Jaccard similarity search."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

# Caps the size of the item-by-probe membership matrix.
_MAX_TABLE_CELLS = 32 << 20


@dataclass(slots=True)
class _Node:
    """A node whose incoming edge has the ``items`` shared by all sets in its subtree."""

    items: np.ndarray
    smallest_size: int
    longest_path: int
    children: dict[int, "_Node"] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)

    def split(self, index: int) -> "_Node":
        """Split the incoming edge after ``index`` items and return the new parent node."""
        parent = _Node(self.items[:index], self.smallest_size, self.longest_path)
        self.items = self.items[index:]
        parent.children[int(self.items[0])] = self
        return parent


class PrefixTree:
    """Stores sets as paths from the root, so that sets with a common prefix share edges.

    Each set is a sorted array. Items unique to a set may be omitted from its array, so the set's
    size may exceed the array's length.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        self._universe, item_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._sizes = sizes.tolist()
        self._root = _Node(item_ids[:0], 0, 0)
        start = 0
        for set_id, items in enumerate(sets):
            self._insert(item_ids[start : start + len(items)], set_id)
            start += len(items)

    def similar(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, probe indices, overlaps) where Jaccard similarity >= ``threshold``."""
        batch_size = max(_MAX_TABLE_CELLS // len(self._universe), 1)
        for offset in range(0, len(probes), batch_size):
            batch = slice(offset, offset + batch_size)
            for set_id, matches, overlaps in self._traverse(
                probes[batch], sizes[batch], threshold
            ):
                yield set_id, offset + matches, overlaps

    def _insert(self, items: np.ndarray, set_id: int) -> None:
        node = self._root
        suffix = items
        size = self._sizes[set_id]
        while len(suffix):
            first_item = int(suffix[0])
            child = node.children.get(first_item)
            if child is None:
                child = _Node(suffix, size, len(items))
            else:
                length = min(len(suffix), len(child.items))
                prefix_length = (
                    int((suffix[:length] != child.items[:length]).argmax()) or length
                )
                if prefix_length < len(child.items):
                    child = child.split(prefix_length)
                child.smallest_size = min(child.smallest_size, size)
                child.longest_path = max(child.longest_path, len(items))
            node.children[first_item] = child
            node, suffix = child, suffix[len(child.items) :]
        node.ending.append(set_id)

    def _traverse(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Traverse the tree with all probes, counting each edge's overlap once for its subtree.

        A probe is pruned from a subtree when its overlap cannot reach what the subtree's smallest
        set requires. The upper bound is the current overlap plus the shorter of the probe's
        remaining suffix and the longest remaining path.
        """
        n_items = len(self._universe)
        items = np.concatenate(probes)
        item_ids = np.searchsorted(self._universe, items)
        is_known = self._universe.take(item_ids, mode="clip") == items
        probe_ids = np.repeat(np.arange(len(probes)), [len(probe) for probe in probes])[
            is_known
        ]
        membership = np.zeros((n_items, len(probes)), bool)
        membership[item_ids[is_known], probe_ids] = True
        keys = probe_ids * n_items + item_ids[is_known]
        ends = np.cumsum(np.bincount(probe_ids, minlength=len(probes)))

        # overlap / union >= p / q, where union = sum of the two sizes - overlap.
        p = threshold.numerator
        p_plus_q = threshold.numerator + threshold.denominator
        all_probe_ids = np.arange(len(probes))
        initial_overlap = np.zeros(len(probes), np.int64)
        root_state = 0, all_probe_ids, initial_overlap, np.diff(ends, prepend=0)
        stack = [(node, *root_state) for node in self._root.children.values()]
        while stack:
            node, depth, active, overlap, remaining = stack.pop()
            max_overlap = overlap + np.minimum(remaining, node.longest_path - depth)
            can_match = (
                max_overlap * p_plus_q >= (sizes[active] + node.smallest_size) * p
            )
            active = active[can_match]
            overlap = overlap[can_match]
            if not len(active):
                continue
            overlap = overlap + membership[node.items].take(active, axis=1).sum(
                axis=0, dtype=np.int32
            )
            for set_id in node.ending:
                is_match = (
                    overlap * p_plus_q >= (sizes[active] + self._sizes[set_id]) * p
                )
                yield set_id, active[is_match], overlap[is_match]
            if node.children:
                remaining = ends[active] - np.searchsorted(
                    keys, active * n_items + node.items[-1], "right"
                )
                child_state = depth + len(node.items), active, overlap, remaining
                stack.extend((child, *child_state) for child in node.children.values())
