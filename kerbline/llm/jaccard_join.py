"""An exact self-join of documents by the Jaccard similarity of their word n-grams.

1. Documents with identical sets are deduplicated, and n-grams are ordered by ascending frequency
   (``shingles``). Two similar sets must then share an n-gram in their prefixes. Most documents
   have only unique prefix n-grams, so prefix filtering eliminates them.
2. Each remaining set is assigned to *cells*, keyed by the ``home`` values of its prefix n-grams,
   so any two similar sets share a cell. A cell too large for one task is split into *tiles*.
3. Within a tile, the sets are indexed in a prefix tree and probed against it (``prefix_tree``).

N-grams are compared by 58-bit hashes, so two distinct n-grams collide with probability 1 in 3e17.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from kerbline.llm.batches import (
    Batches,
    Materializer,
    map_groups,
    stored_steps,
    text_bytes,
    unpack_records,
)
from kerbline.llm.linking import LINK_SCHEMA, map_to_components, spanning_forest
from kerbline.llm.prefix_tree import PrefixTree
from kerbline.llm.shingles import RankedSet, build_ranked_sets
from kerbline.operators.graphs import connected_components
from kerbline.operators.joins import skew_safe_lookup
from kerbline.sources.scratch import materialize

# Small sets count as this many n-grams, which bounds a tile's set count as well as its byte size.
_MIN_CHUNK_SIZE = 1024
_LINK_BATCH_SIZE = 1 << 18
_SETS_SCHEMA = "doc_id BIGINT, size BIGINT, ranks BINARY, stored_in ARRAY<BIGINT>, probing_in ARRAY<BIGINT>"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``words``-word n-gram sets have similarity at least ``threshold``.

    A task counts about ``bucket_size`` n-grams at a time, and each side of a tile holds about
    ``tile_size``. Neither these settings nor the exchange's ``fan_out`` affect the results.

    A text without words has an empty set and matches nothing. Rows with a null id are ignored.
    Rows that share an id are treated as one document, using one deterministically chosen text.
    """

    words: int = 5
    threshold: float = 0.8
    bucket_size: int = 2_000_000
    tile_size: int = 500_000
    fan_out: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.words < 1:
            raise ValueError(
                "threshold must be in (0, 1], and n-grams need at least one word"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the component's smallest id.

        The first pass only self-joins each tile of an oversized cell. Documents it connects need
        no further comparison, so cost is linear in the size of a large near-duplicate cluster. A
        second pass compares all pairs that are not both in the cell's largest component.
        """
        with stored_steps(docs.sparkSession) as store:
            copies, sets, assignments = self._seated(docs, store)
            members = copies.withColumnRenamed("original", "node")
            components = self._components(_self_join_tiles(assignments), sets)
            members = map_to_components(members, components)

            oversized = assignments.filter("tiles > 1")
            if not oversized.isEmpty():
                oversized = store(map_to_components(oversized, components))
                loads = oversized.groupBy("cell", "node").agg(
                    F.sum("load").alias("load")
                )
                largest = loads.groupBy("cell").agg(
                    expr("max(struct(load, node)).node AS core")
                )
                joined = skew_safe_lookup(oversized, store(largest), ["cell"])
                tiles = self._facing_tiles(
                    joined.selectExpr("*", "node = core AS settled"), store
                )
                members = map_to_components(members, self._components(tiles, sets))
            return materialize(
                members.selectExpr(
                    "doc_id", "size AS n_shingles", "node AS component_id"
                )
            )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return all similar pairs as ``doc_id`` < ``other_id`` with their ``jaccard`` score.

        Among documents with identical sets, the first represents the group in pairs with other
        sets and is paired with each of its duplicates at similarity 1. Unlike ``groups``, the
        output can still grow quadratically with the size of a near-duplicate cluster.
        """
        with stored_steps(docs.sparkSession) as store:
            copies, sets, assignments = self._seated(docs, store)
            tiles = self._facing_tiles(
                assignments.withColumn("settled", lit(False)), store
            )
            links = self._joined(
                tiles, sets, self._links, f"{LINK_SCHEMA}, jaccard DOUBLE"
            ).selectExpr(
                "least(node, neighbour) AS doc_id",
                "greatest(node, neighbour) AS other_id",
                "jaccard",
            )
            duplicates = copies.filter("original <> doc_id").selectExpr(
                "original", "doc_id", "1D"
            )
            return materialize(links.distinct().union(duplicates))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove near-duplicates, keeping rows with their group's smallest id or a null id."""
        duplicate_ids = (
            self.groups(docs).filter("doc_id <> component_id").select("doc_id")
        )
        deduped = docs.join(
            materialize(duplicate_ids.hint("rebalance")), "doc_id", "left_anti"
        )
        return deduped.to(docs.schema)

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _seated(
        self, docs: DataFrame, store: Materializer
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the exact-duplicate mapping, the candidate sets and their cell assignments."""
        texts = docs.select(col("doc_id").cast("long"), text_bytes()).filter(
            "doc_id IS NOT NULL"
        )
        ranked = build_ranked_sets(
            texts, self.words, store, self.bucket_size, self.fan_out
        )
        sets = store(ranked.map(partial(_assign_cells, self._ratio), _SETS_SCHEMA))
        assignments = sets.selectExpr("*", "explode(probing_in) AS cell").selectExpr(
            "cell",
            "doc_id",
            "doc_id AS node",
            "array_contains(stored_in, cell) AS stored",
            f"greatest(size, {_MIN_CHUNK_SIZE}) AS load",
            "coalesce(array_min(stored_in), array_min(probing_in)) AS first_cell",
        )
        # A cell is redundant if all of its sets also share another cell.
        is_redundant = "min(first_cell) = max(first_cell) AND min(first_cell) <> cell"
        cells = (
            assignments.groupBy("cell")
            .agg(
                expr(
                    f"count(*) > 1 AND bool_or(stored) AND NOT ({is_redundant}) AS needed"
                ),
                self._tiles_for("true").alias("tiles"),
            )
            .filter("needed")
        )
        assignments = store(
            skew_safe_lookup(assignments, store(cells), ["cell"]).drop(
                "first_cell", "needed"
            )
        )
        return ranked.copies, sets, assignments

    def _tiles_for(self, condition: str) -> Column:
        by_load = f"ceil(sum(IF({condition}, load, 0)) / {self.tile_size})"
        return expr(f"least({by_load}, count_if({condition}))")

    def _facing_tiles(self, assignments: DataFrame, store: Materializer) -> DataFrame:
        """Build tiles that pair every indexed set with every probe, unless both are ``settled``.

        Indexed sets are hashed into grid rows and probes into columns, with unsettled sets first.
        """
        grid = assignments.groupBy("cell").agg(
            self._tiles_for("stored AND NOT settled").alias("open_rows"),
            self._tiles_for("stored AND settled").alias("settled_rows"),
            self._tiles_for("NOT settled").alias("open_columns"),
            self._tiles_for("settled").alias("settled_columns"),
        )
        with_grid = skew_safe_lookup(assignments, store(grid), ["cell"])

        def assign_tiles(members: DataFrame, axis: str, other_axis: str) -> DataFrame:
            hash_expr = "xxhash64(cell, doc_id)"
            settled_index = (
                f"open_{axis}s + pmod({hash_expr}, greatest(settled_{axis}s, 1))"
            )
            unsettled_index = f"pmod({hash_expr}, greatest(open_{axis}s, 1))"
            n_replicas = f"open_{other_axis}s + IF(settled, 0, settled_{other_axis}s)"
            return members.filter(f"{n_replicas} > 0").selectExpr(
                "cell",
                "doc_id",
                "node",
                f"{axis == 'row'} AS stored",
                f"{axis == 'column'} AS probing",
                f"IF(settled, {settled_index}, {unsettled_index}) AS `{axis}`",
                f"explode(sequence(0L, {n_replicas} - 1)) AS `{other_axis}`",
            )

        build_side = assign_tiles(with_grid.filter("stored"), "row", "column")
        return build_side.unionByName(assign_tiles(with_grid, "column", "row"))

    def _components(self, tiles: DataFrame, sets: DataFrame) -> DataFrame:
        def build_forests(table: pa.Table, bounds: np.ndarray) -> Batches:
            for links in self._links(table, bounds):
                yield spanning_forest(
                    links["node"].to_numpy(), links["neighbour"].to_numpy()
                )

        return connected_components(
            self._joined(tiles, sets, build_forests, LINK_SCHEMA)
        )

    @staticmethod
    def _joined(
        tiles: DataFrame, sets: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        tiled_sets = tiles.join(sets.select("doc_id", "size", "ranks"), "doc_id")
        return map_groups(tiled_sets, ["cell", "row", "column"], func, schema)

    def _links(self, table: pa.Table, bounds: np.ndarray) -> Batches:
        """Yield the pairs of similar sets in each tile, identified by ``node``."""
        ranks, offsets = unpack_records(table["ranks"], np.uint64)
        sets = np.split(ranks, offsets[1:-1])
        node, size, stored, probing = (
            table[name].to_numpy() for name in ("node", "size", "stored", "probing")
        )
        pending, n_pending = [], 0
        for start, end in pairwise(bounds.tolist()):
            rows = np.arange(start, end)
            indexed, probes = rows[stored[rows]], rows[probing[rows]]
            if len(indexed) and len(probes):
                tree = PrefixTree([sets[row] for row in indexed], size[indexed])
                matches = tree.similar(
                    [sets[row] for row in probes], size[probes], self._ratio
                )
                for i, hits, overlaps in matches:
                    pending.append(
                        (np.full(len(hits), indexed[i]), probes[hits], overlaps)
                    )
                    n_pending += len(hits)
            if pending and (n_pending >= _LINK_BATCH_SIZE or end == table.num_rows):
                left, right, overlap = map(np.concatenate, zip(*pending))
                jaccard = overlap / (size[left] + size[right] - overlap)
                links = {
                    "node": node[left],
                    "neighbour": node[right],
                    "jaccard": jaccard,
                }
                yield pa.record_batch(links).filter(node[left] != node[right])
                pending, n_pending = [], 0


def _assign_cells(ratio: Fraction, sets: Iterator[RankedSet]) -> pa.Table:
    """Assign cells to the sets that have enough shared n-grams to reach the threshold.

    A set shares at least ``ratio`` of its n-grams with any similar set, and
    ``2 ratio / (1 + ratio)`` with a larger one. It therefore probes the ``home`` cells of its
    prefix n-grams and is indexed under a shorter prefix.
    """
    min_overlaps = {"stored_in": 2 * ratio / (1 + ratio), "probing_in": ratio}
    rows = []
    for doc_id, size, shared in sets:
        if len(shared) * ratio.denominator >= size * ratio.numerator:
            row = {"doc_id": doc_id, "size": size, "ranks": shared["rank"].tobytes()}
            for name, min_overlap in min_overlaps.items():
                prefix = shared[
                    : max(len(shared) - math.ceil(size * min_overlap) + 1, 0)
                ]
                row[name] = sorted(set(prefix["home"].tolist()))
            rows.append(row)
    types = {"doc_id": pa.int64(), "size": pa.int64(), "ranks": pa.binary()}
    types |= dict.fromkeys(min_overlaps, pa.list_(pa.int64()))
    return pa.Table.from_pylist(rows, pa.schema(types))


def _self_join_tiles(assignments: DataFrame) -> DataFrame:
    """Build self-join tiles. An oversized cell is hash-partitioned twice so its tiles overlap."""
    replicated = assignments.selectExpr(
        "*", "explode(IF(tiles > 1, array(0L, 1L), array(0L))) AS `column`"
    )
    return replicated.selectExpr(
        "cell",
        "doc_id",
        "node",
        "stored",
        "true AS probing",
        "pmod(xxhash64(`column`, cell, doc_id), tiles) AS `row`",
        "`column`",
    )
