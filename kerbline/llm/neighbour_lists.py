"""Executor-side NN-descent steps: run local joins and merge candidates into neighbour lists."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from kerbline.llm.batches import (
    Batches,
    run_start_mask,
    pack_records,
    run_starts,
    unpack_records,
)
from kerbline.llm.hashing import hash_columns
from kerbline.llm.linking import spanning_forest
from kerbline.llm.vectors import unit_vectors

# Node columns that never change, followed by the columns recomputed by each merge.
NODE_COLUMNS = ("node", "space", "vector", "copies")
NEIGHBOUR_LIST_SCHEMA = (
    "entries BINARY, floor DOUBLE, links BIGINT, linked_copies BIGINT, gained BIGINT,"
    " crowded BOOLEAN, nearest ARRAY<STRUCT<other: BIGINT, fresh: BOOLEAN>>, hosts ARRAY<BIGINT>,"
    " unlisted ARRAY<STRUCT<node: BIGINT, neighbour: BIGINT>>"
)

_ENTRY_DTYPE = np.dtype(
    [("node", "<i8"), ("cosine", "<f8"), ("copies", "<i8"), ("crowded", "?")]
)
_ENTRY_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class NeighbourListBuilder:
    """Builds neighbour lists with an initial capacity of ``neighbours``.

    Capacity doubles, up to ``longest``, while a list is full of links (cosine >= ``threshold``).
    """

    threshold: float
    neighbours: int
    longest: int

    def offers(self, table: pa.Table, bounds: np.ndarray) -> Batches:
        """Yield each node's candidates per tile: links, and nodes closer than its worst entry."""
        names = "node", "floor", "fresh", "block", "row", "column"
        node, min_cosine, is_new, block, row, column = (
            table[name].to_numpy() for name in names
        )
        values, offsets = unit_vectors(table["vector"])
        pending, n_pending = [], 0
        for start, end in pairwise(bounds.tolist()):
            tile = slice(start, end)
            vectors = values[offsets[start] : offsets[end]].reshape(end - start, -1)
            cosines = vectors @ vectors.T
            either_new = is_new[tile, None] | is_new[tile]
            sides = node[tile] if row[start] == column[start] else block[tile]
            cosines[~either_new | (sides[:, None] == sides)] = -np.inf
            is_closer = cosines > min_cosine[tile, None]
            if end - start > self.neighbours + 1:
                is_closer &= (
                    cosines
                    >= np.partition(cosines, -self.neighbours)[:, [-self.neighbours]]
                )
            recipients, candidates = np.nonzero(is_closer | (cosines >= self.threshold))
            pending.append(
                (
                    start + recipients,
                    start + candidates,
                    cosines[recipients, candidates],
                )
            )
            n_pending += len(recipients)
            if n_pending >= _ENTRY_BATCH_SIZE or end == table.num_rows:
                yield from self._addressed(table, *map(np.concatenate, zip(*pending)))
                pending, n_pending = [], 0

    def merged(self, salt: int, table: pa.Table, bounds: np.ndarray) -> Batches:
        """Merge candidates into each node's list. The node's own row must be first in its group."""
        nodes = table.select(NODE_COLUMNS).take(bounds[:-1])
        ids = nodes["node"].to_numpy()
        n_nodes = nodes.num_rows
        entries, offsets = unpack_records(table["entries"], _ENTRY_DTYPE)
        node_idx = np.repeat(np.arange(n_nodes), np.diff(offsets[bounds]))
        is_new = np.repeat(table["offered"].to_numpy(), np.diff(offsets))
        neighbour = entries["node"]
        cosine = entries["cosine"]
        is_link = cosine >= self.threshold

        rows = np.lexsort((-cosine, is_new, neighbour, node_idx))
        rows = rows[run_start_mask(node_idx[rows], neighbour[rows])]
        rows = rows[np.lexsort((-cosine[rows], node_idx[rows]))]
        rank = _group_row_numbers(node_idx[rows])
        links = rows[is_link[rows]]

        def sum_by_node(selection: np.ndarray, weights: np.ndarray) -> np.ndarray:
            return np.bincount(node_idx[selection], weights[selection], n_nodes).astype(
                np.int64
            )

        def collect_by_node(node_indices: np.ndarray, values) -> pa.Array:
            return pa.ListArray.from_arrays(
                _group_offsets(node_indices, n_nodes), values
            )

        degree = sum_by_node(links, is_link)
        was_crowded = table["crowded"].take(bounds[:-1]).to_numpy()
        crowded = (
            was_crowded
            | (degree >= self.longest)
            | (sum_by_node(is_link, entries["crowded"]) > 0)
        )
        capacity = self._room(np.where(crowded, 0, degree))[node_idx[rows]]
        retained = rows[rank < capacity]
        top_k = rows[rank < self.neighbours]
        min_cosine = np.full(n_nodes, -np.inf)
        last = rows[rank == capacity - 1]
        min_cosine[node_idx[last]] = cosine[last]
        nearest = pa.record_batch({"other": neighbour[top_k], "fresh": is_new[top_k]})

        # Links that exceed capacity are reduced to a spanning forest, stored once in the first row.
        overflow = rows[(rank >= capacity) & is_link[rows]]
        forest = spanning_forest(ids[node_idx[overflow]], neighbour[overflow])
        eligible = links[((degree > 1) & ~crowded)[node_idx[links]]]
        columns = {
            "entries": pack_records(
                entries[retained], _group_offsets(node_idx[retained], n_nodes)
            ),
            "floor": min_cosine,
            "links": degree,
            "linked_copies": sum_by_node(links, entries["copies"]),
            "gained": sum_by_node(links, is_new) * ~was_crowded,
            "crowded": crowded,
            "nearest": collect_by_node(node_idx[top_k], nearest.to_struct_array()),
            "hosts": collect_by_node(
                *self._hosts(ids, node_idx[eligible], neighbour[eligible], salt)
            ),
            "unlisted": collect_by_node(
                np.zeros(len(forest)), forest.to_struct_array()
            ),
        }
        yield from pa.table(
            {name: nodes[name] for name in NODE_COLUMNS} | columns
        ).to_batches()

    def links(self, batches: Batches) -> Batches:
        """Yield a directed link for each of a node's ``entries`` that meets the threshold."""
        for batch in batches:
            entries, offsets = unpack_records(batch["entries"], _ENTRY_DTYPE)
            node = np.repeat(batch["node"].to_numpy(), np.diff(offsets))
            columns = {
                "node": node,
                "neighbour": entries["node"],
                "cosine": entries["cosine"],
            }
            is_link = entries["cosine"] >= self.threshold
            yield pa.record_batch(
                {name: column[is_link] for name, column in columns.items()}
            )

    def spanning(self, batches: Batches) -> Batches:
        for links in self.links(batches):
            yield spanning_forest(
                links["node"].to_numpy(), links["neighbour"].to_numpy()
            )

    def _addressed(
        self,
        table: pa.Table,
        recipients: np.ndarray,
        candidates: np.ndarray,
        cosines: np.ndarray,
    ) -> Batches:
        """Group candidates by recipient node.

        A ``crowded`` node receives at most one candidate, enough to keep its cluster connected.
        """
        node, copies, crowded = (
            table[name].to_numpy() for name in ("node", "copies", "crowded")
        )
        in_cluster = (
            crowded[recipients] & crowded[candidates] & (cosines >= self.threshold)
        )
        forest = spanning_forest(
            node[recipients[in_cluster]], node[candidates[in_cluster]]
        )
        entries = np.full(
            len(forest), np.array((0, self.threshold, 0, True), _ENTRY_DTYPE)
        )
        entries["node"] = forest["neighbour"].to_numpy()
        yield _group_by_recipient(forest["node"].to_numpy(), entries)

        recipients, candidates, cosines = (
            arr[~crowded[recipients]] for arr in (recipients, candidates, cosines)
        )
        fields = node[candidates], cosines, copies[candidates], crowded[candidates]
        yield _group_by_recipient(
            node[recipients], np.rec.fromarrays(fields, dtype=_ENTRY_DTYPE)
        )

    def _room(self, degree: np.ndarray) -> np.ndarray:
        capacity = np.full(len(degree), self.neighbours)
        while (saturated := degree >= capacity).any():
            capacity[saturated] *= 2
        return capacity

    def _hosts(
        self,
        ids: np.ndarray,
        node_indices: np.ndarray,
        neighbour_ids: np.ndarray,
        salt: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select each node's local join keys by bottom-k MinHash of its own and its linked ids.

        Nodes with mostly the same links tend to select the same keys.
        """
        unique_indices = np.unique(node_indices)
        node_idx = np.r_[node_indices, unique_indices]
        join_key = np.r_[neighbour_ids, ids[unique_indices]]
        rows = np.lexsort(
            (hash_columns(join_key, np.full(len(join_key), salt)), node_idx)
        )
        rows = rows[_group_row_numbers(node_idx[rows]) < max(self.neighbours // 2, 1)]
        return node_idx[rows], join_key[rows]


def _group_by_recipient(recipients: np.ndarray, entries: np.ndarray) -> pa.RecordBatch:
    starts = run_starts(recipients)
    packed_entries = pack_records(entries, np.append(starts, len(recipients)))
    return pa.record_batch({"node": recipients[starts], "entries": packed_entries})


def _group_row_numbers(group_ids: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def _group_offsets(group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    return np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32)
