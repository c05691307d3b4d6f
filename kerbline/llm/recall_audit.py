"""Recall measurement for nearest-neighbour search, using brute force as the ground truth."""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from kerbline.llm.batches import Batches, Materializer, map_groups
from kerbline.llm.vectors import unit_vectors

# Approximate maximum number of vector components on each side of a tile.
_BLOCK_VALUES = 1 << 21
# Approximate minimum number of vectors per block, to avoid over-partitioning small spaces.
_MIN_BLOCK_SIZE = 128
_COSINE_BATCH_SIZE = 1 << 21
_SAMPLE_HASH_RANGE = 1 << 52


class RecallAudit:
    """Counts the true links of hash-sampled nodes by comparing each with all nodes in its space.

    The sample starts at about ``size`` nodes and grows until enough non-``crowded`` nodes have
    links or every node is sampled. The rarer links are, the closer this gets to an all-pairs
    comparison. Each step shuffles the nodes about twice, so only the number of steps grows with the
    sample size.
    """

    def __init__(
        self,
        nodes: DataFrame,
        materializer: Materializer,
        threshold: float,
        size: int,
        seed: int,
    ):
        n_nodes, max_values = nodes.selectExpr(
            "count(*)", "max(population * size(vector))"
        ).first()
        self._nodes = nodes.withColumn(
            "draw", pmod(xxhash64(lit(seed), "node"), _SAMPLE_HASH_RANGE)
        )
        self._store = materializer
        self._threshold = threshold
        self._first_step = _SAMPLE_HASH_RANGE * max(size, 1) // max(n_nodes, 1)
        self._longest_step = max(
            _SAMPLE_HASH_RANGE * _BLOCK_VALUES // (max_values or 1), 1
        )
        self._drawn = 0
        self._truth = materializer(self._next_counts())

    def recall(self, graph: DataFrame, min_linked_nodes: int) -> float:
        """Return the lower of the micro-averaged and macro-averaged (per-node) recall of ``graph``.

        The estimate uses at least ``min_linked_nodes`` nodes with links, or else all nodes. An
        empty audit returns 1 only after brute force over all nodes has shown no link to find.
        """
        while True:
            audited = graph.filter("NOT crowded").join(self._truth, "node")
            n_linked, recall = audited.selectExpr(
                "count(*)",
                "least(sum(links) / sum(true_links), avg(links / true_links))",
            ).first()
            if (
                n_linked >= max(min_linked_nodes, 1)
                or self._drawn == _SAMPLE_HASH_RANGE
            ):
                return recall if n_linked else 1.0
            self._truth = self._store(self._truth.union(self._next_counts()))

    def _next_counts(self) -> DataFrame:
        """Sample the next hash range and return ``true_links`` for the nodes that have any."""
        step = min(
            3 * self._drawn or self._first_step,
            self._longest_step,
            _SAMPLE_HASH_RANGE - self._drawn,
        )
        is_sampled = col("draw").between(self._drawn, self._drawn + step - 1)
        self._drawn += step

        n_blocks_sql = f"least({math.ceil(_SAMPLE_HASH_RANGE / step)}L, ceil(population / {_MIN_BLOCK_SIZE}))"
        node_cols = "node", "space", "vector"
        queries = self._nodes.filter(is_sampled).selectExpr(
            *node_cols,
            "true AS asking",
            f"explode(sequence(0L, {n_blocks_sql} - 1)) AS block",
        )
        candidates = self._nodes.selectExpr(
            *node_cols, "false", f"pmod(xxhash64(node), {n_blocks_sql})"
        )
        counts = map_groups(
            queries.union(candidates),
            ["space", "block"],
            partial(_count_tile_links, self._threshold),
            "node BIGINT, found BIGINT",
        )
        return counts.groupBy("node").agg(F.sum("found").alias("true_links"))


def _count_tile_links(threshold: float, table: pa.Table, bounds: np.ndarray) -> Batches:
    """Count the links from each query node (``asking``) to the candidate rows in its tile."""
    node_ids = table["node"].to_numpy()
    is_query = table["asking"].to_numpy()
    values, offsets = unit_vectors(table["vector"])
    link_counts = np.zeros(len(node_ids), np.int64)
    for start, end in pairwise(bounds.tolist()):
        vectors = values[offsets[start] : offsets[end]].reshape(end - start, -1)
        query_rows = np.flatnonzero(is_query[start:end])
        candidate_rows = np.flatnonzero(~is_query[start:end])
        candidates = vectors[candidate_rows].T
        candidate_ids = node_ids[start + candidate_rows]
        batch_size = _COSINE_BATCH_SIZE // (end - start) + 1
        for batch_start in range(0, len(query_rows), batch_size):
            batch = query_rows[batch_start : batch_start + batch_size]
            is_link = (vectors[batch] @ candidates >= threshold) & (
                node_ids[start + batch, None] != candidate_ids
            )
            link_counts[start + batch] = is_link.sum(axis=1)
    yield pa.record_batch({"node": node_ids, "found": link_counts}).filter(
        link_counts > 0
    )
