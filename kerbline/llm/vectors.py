"""Blockwise cosine similarity between vectors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from kerbline.llm.batches import Batches, map_groups, run_starts
from kerbline.llm.linking import LINK_SCHEMA


def unit_vectors(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised vectors as a flat float64 array, along with their offsets."""
    vectors = column.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    offsets = np.r_[0, np.cumsum(lengths)]
    values = vectors.flatten().to_numpy().astype(np.float64)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), lengths)
    return values, offsets


def group_by_space(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each ``space`` in the table with its node IDs and their unit vector matrix."""
    table = table.sort_by("space")
    spaces = table["space"].to_numpy()
    node_ids = table["node"].to_numpy()
    values, offsets = unit_vectors(table["vector"])
    for start, end in pairwise([*run_starts(spaces).tolist(), len(spaces)]):
        matrix = values[offsets[start] : offsets[end]].reshape(end - start, -1)
        yield int(spaces[start]), node_ids[start:end], matrix


@dataclass(frozen=True)
class DenseComponents:
    """Blockwise pairwise comparison for components with too many edges to materialize.

    Each row of ``members`` carries its component's block count in ``blocks``. A task holds two
    blocks at a time. Compute cost is quadratic in the component size.
    """

    members: DataFrame
    threshold: float

    def link_counts(self) -> DataFrame:
        """Sum the copies linked to each ``node`` as ``linked_copies``, without shuffling pairs."""
        counts = self._tiled(_count_tile_links, "node BIGINT, found BIGINT")
        return counts.groupBy("node").agg(F.sum("found").alias("linked_copies"))

    def links(self) -> DataFrame:
        """Return every edge as ``node`` < ``neighbour`` with its ``cosine`` similarity."""
        return self._tiled(_links, f"{LINK_SCHEMA}, cosine DOUBLE")

    def _tiled(self, tile_func: Callable, schema: str) -> DataFrame:
        replicated = self.members.selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) AS block",
            "explode(sequence(0L, blocks - 1)) faced",
        )
        tiles = replicated.withColumns(
            {"low": least("block", "faced"), "high": greatest("block", "faced")}
        )
        keys = ["component", "low", "high"]
        return map_groups(
            tiles, keys, partial(tile_func, self.threshold), schema, order=["node"]
        )


def _count_tile_links(threshold: float, table: pa.Table, bounds: np.ndarray) -> Batches:
    node_ids = table["node"].to_numpy()
    copies = table["copies"].to_numpy()
    for left, right, _, mask in _compare_tiles(threshold, table, bounds):
        counts = np.r_[
            (mask * copies[right]).sum(axis=1), (mask.T * copies[left]).sum(axis=1)
        ]
        yield pa.record_batch({"node": node_ids[np.r_[left, right]], "found": counts})


def _links(threshold: float, table: pa.Table, bounds: np.ndarray) -> Batches:
    node_ids = table["node"].to_numpy()
    for left, right, cosines, mask in _compare_tiles(threshold, table, bounds):
        row_idx, col_idx = np.nonzero(mask)
        low, high = np.sort([node_ids[left[row_idx]], node_ids[right[col_idx]]], axis=0)
        yield pa.record_batch({"node": low, "neighbour": high, "cosine": cosines[mask]})


def _compare_tiles(
    threshold: float, table: pa.Table, bounds: np.ndarray
) -> Iterator[tuple]:
    """Yield each tile's left and right row indices, cosine matrix and deduplicated edge mask."""
    block, low, high = (table[name].to_numpy() for name in ("block", "low", "high"))
    values, offsets = unit_vectors(table["vector"])
    for start, end in pairwise(bounds.tolist()):
        matrix = values[offsets[start] : offsets[end]].reshape(end - start, -1)
        left, right = (
            np.flatnonzero(block[start:end] == side[start]) for side in (low, high)
        )
        cosines = matrix[left] @ matrix[right].T
        mask = cosines >= threshold
        if low[start] == high[start]:
            mask = np.triu(mask, 1)
        yield start + left, start + right, cosines, mask
