"""Near-duplicate vector search using NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a list of its nearest known neighbours, initialised by random projections. Each
iteration runs a *local join* that compares a vector's neighbours and reverse neighbours, since a
neighbour's neighbour is likely to be a neighbour. A list that contains only links is saturated:
it may be missing further links, so its capacity doubles until it no longer is. Iteration continues
until no new links are found and a brute-force audit confirms the recall (``recall_audit``).

Identical vectors are deduplicated before the search. A vector that saturates a list of the maximum
size is marked ``crowded``, as is any vector linked to it. Its links are then used only to find its
connected component, within which all links are later counted exactly (``vectors.DenseComponents``).
"""

import logging
import math
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, inline, lit

from kerbline.llm.batches import Batches, Materializer, map_groups, stored_steps
from kerbline.llm.linking import LINK_SCHEMA, map_to_components
from kerbline.llm.neighbour_lists import (
    NEIGHBOUR_LIST_SCHEMA,
    NODE_COLUMNS,
    NeighbourListBuilder,
)
from kerbline.llm.recall_audit import RecallAudit
from kerbline.llm.vectors import DenseComponents, group_by_space
from kerbline.operators.graphs import connected_components
from kerbline.operators.joins import skew_safe_lookup
from kerbline.sources.scratch import materialize

log = logging.getLogger("kerbline")

_CODE_BITS = 40
# Trees deeper than this separate more similar pairs, so more trees are used to compensate.
_BASE_DEPTH = 7
# Exact counting builds no neighbour lists, so its blocks can be this many times larger than
# local join blocks.
_CROWD_BLOCK_TILES = 6


@dataclass(frozen=True)
class NeighbourGraph:
    """The result of a search. ``recall`` is measured outside dense components."""

    members: DataFrame
    components: DataFrame
    counts: DataFrame
    node_links: DataFrame
    passes: int
    recall: float

    def links(self) -> DataFrame:
        """Return linked pairs (``vec_id`` < ``other_id``) with their ``cosine`` similarity.

        Identical vectors are represented by the one with the lowest id.
        """
        duplicate_links = self.members.filter("node <> vec_id").selectExpr(
            "node", "vec_id", "1D"
        )
        return self.node_links.union(duplicate_links).toDF(
            "vec_id", "other_id", "cosine"
        )

    def groups(self) -> DataFrame:
        """Return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

        ``component_id`` is the lowest id in the component, and ``kept`` marks that vector.
        """
        with_counts = skew_safe_lookup(self.members, self.counts, ["node"], "left")
        return map_to_components(with_counts, self.components).selectExpr(
            "vec_id",
            "coalesce(n_links, 0L) AS n_links",
            "node AS component_id",
            "vec_id = node AS kept",
        )


@dataclass(frozen=True)
class NeighbourDescent:
    """Links vectors with the same ``label`` and dimension and cosine similarity >= ``threshold``.

    Neighbour lists start with capacity ``neighbours`` and grow up to ``longest_list``. They are
    initialised from ``trees`` random projection trees with leaves of about ``leaf_size``; large
    labels use more trees (see ``forest``). A task compares at most about ``tile_size`` by
    ``tile_size`` vectors. The audit compares a hash-based sample of about ``audit_size`` vectors
    against all vectors, growing the sample until ``audit_linked`` of them have links or it includes
    every vector. If the search stalls below ``target_recall``, the lists are enlarged and new trees
    are generated. If the target is not met within ``max_passes``, a warning is logged and the graph
    reports the recall achieved.
    """

    threshold: float = 0.93
    neighbours: int = 8
    longest_list: int = 512
    trees: int = 12
    leaf_size: int = 48
    tile_size: int = 256
    audit_size: int = 2048
    target_recall: float = 0.98
    max_passes: int = 16
    seed: int = 0
    audit_linked: int = 256

    def search(self, vectors: DataFrame) -> NeighbourGraph:
        """Build the neighbour graph from rows of ``vec_id``, ``embedding`` and ``label``.

        A vector gets no links if it or its label is null, or if it is empty, all zeros or contains
        a null or non-finite value. Rows with a null id are dropped. Rows that share an id are
        deduplicated deterministically.
        """
        with stored_steps(vectors.sparkSession) as store:
            members, nodes = _deduplicate_vectors(vectors, store)
            space_sizes = store(
                nodes.groupBy("space").agg(F.count("*").alias("population"))
            )
            nodes = store(
                skew_safe_lookup(nodes, space_sizes, ["space"], spread="node")
            )
            audit = RecallAudit(
                nodes, store, self.threshold, self.audit_size, self.seed
            )
            graph = nodes.withColumns(
                {"entries": lit(b""), "floor": lit(-np.inf), "crowded": lit(False)}
            )
            initial_search = replace(self, tile_size=2 * self.leaf_size)
            graph, metrics = initial_search._refined(
                graph, self._leaves(nodes, 0), 0, store
            )
            search, iteration, unlisted_links = (
                self,
                0,
                graph.select(inline("unlisted")),
            )
            candidates = _local_join_candidates(graph)
            while iteration < self.max_passes:
                iteration += 1
                graph, metrics = search._refined(graph, candidates, iteration, store)
                unlisted_links = unlisted_links.union(graph.select(inline("unlisted")))
                candidates = _local_join_candidates(graph)
                if metrics["gaining"] <= metrics["linked"] / 1000:
                    recall = audit.recall(graph, self.audit_linked)
                    if recall >= self.target_recall:
                        break
                    new_capacity = min(2 * search.neighbours, 8 * self.neighbours)
                    search = replace(search, neighbours=new_capacity)
                    # Add new trees: local joins can miss an isolated pair with no common neighbour.
                    candidates = candidates.unionByName(self._leaves(nodes, iteration))
            else:
                recall = audit.recall(graph, self.audit_linked)
            if recall < self.target_recall:
                log.warning("NN-descent ended at an audited recall of %.3f", recall)

            linked_nodes = graph.filter("links > 0").select("node", "entries")
            spanning_links = linked_nodes.mapInArrow(
                self._listing.spanning, LINK_SCHEMA
            )
            components = connected_components(spanning_links.union(unlisted_links))
            dense_components = self._crowds(
                graph.filter(lit(metrics["crowded"] > 0)), components, store
            )
            neighbour_lists = materialize(_count_links(graph, dense_components))
        listed_links = neighbour_lists.mapInArrow(
            self._listing.links, f"{LINK_SCHEMA}, cosine DOUBLE"
        )
        links = listed_links.filter("node < neighbour").union(dense_components.links())
        counts = neighbour_lists.drop("entries")
        return NeighbourGraph(members, components, counts, links, iteration, recall)

    def forest(self, population: int) -> tuple[int, int]:
        """Return the tree count and depth for ``population`` comparable vectors.

        A random hyperplane separates two vectors with probability angle / pi. The tree count is
        scaled so that a pair at the threshold is as likely to share a leaf as at ``_BASE_DEPTH``.
        """
        depth = min(
            max(math.ceil(math.log2(population / self.leaf_size)), 1), _CODE_BITS
        )
        if depth <= _BASE_DEPTH or abs(self.threshold) >= 1:
            return self.trees, depth
        collision_prob = 1 - math.acos(self.threshold) / math.pi
        factor = math.log1p(-(collision_prob**_BASE_DEPTH)) / math.log1p(
            -(collision_prob**depth)
        )
        return math.ceil(self.trees * factor), depth

    @property
    def _listing(self) -> NeighbourListBuilder:
        return NeighbourListBuilder(self.threshold, self.neighbours, self.longest_list)

    def _crowds(
        self, graph: DataFrame, components: DataFrame, store: Materializer
    ) -> DenseComponents:
        """Return the components that contain at least one ``crowded`` node."""
        nodes = graph.select("node", "vector", "copies", "crowded").join(
            components, "node"
        )
        sizes = nodes.groupBy("component").agg(
            expr(f"ceil(count(*) / {_CROWD_BLOCK_TILES * self.tile_size}) AS blocks"),
            bool_or("crowded").alias("is_crowd"),
        )
        members = skew_safe_lookup(
            nodes, store(sizes.filter("is_crowd")), ["component"], spread="node"
        )
        return DenseComponents(
            materialize(members.drop("crowded", "is_crowd")), self.threshold
        )

    def _leaves(self, nodes: DataFrame, iteration: int) -> DataFrame:
        """Group candidates by random projection leaf, using new hyperplanes for each iteration."""

        def compute_leaf_codes(table: pa.Table) -> Batches:
            populations = dict(
                zip(table["space"].to_pylist(), table["population"].to_pylist())
            )
            for space, ids, unit_vectors in group_by_space(table):
                n_trees, depth = self.forest(populations[space])
                sign_bits = (
                    unit_vectors
                    @ _random_hyperplanes(
                        self.seed, iteration, unit_vectors.shape[1], n_trees * depth
                    )
                    > 0
                )
                codes = sign_bits.reshape(-1, depth) @ (1 << np.arange(depth))
                offsets = pa.array(np.arange(len(ids) + 1) * n_trees, pa.int32())
                code_lists = pa.ListArray.from_arrays(offsets, codes)
                spaces = np.full(len(ids), space)
                yield pa.record_batch(
                    {"node": ids, "space": spaces, "codes": code_lists}
                )

        def encode_batches(batches: Batches) -> Batches:
            for batch in batches:
                for start in range(0, batch.num_rows, 2048):
                    yield from compute_leaf_codes(pa.table(batch.slice(start, 2048)))

        leaf_codes = nodes.select("node", "space", "vector", "population").mapInArrow(
            encode_batches, "node BIGINT, space BIGINT, codes ARRAY<BIGINT>"
        )
        leaves = leaf_codes.selectExpr("*", "posexplode(codes) AS (tree, code)")
        group_key_expr = "xxhash64(space, tree, code) AS meeting"
        return leaves.selectExpr(
            group_key_expr, "node", "true AS fresh", "false AS thorough"
        )

    def _refined(
        self,
        graph: DataFrame,
        candidates: DataFrame,
        iteration: int,
        store: Materializer,
    ) -> tuple[DataFrame, dict]:
        """Run the local joins and return the updated neighbour lists with progress metrics."""
        vectors = graph.select("node", "space", "vector", "copies", "floor", "crowded")
        updates = map_groups(
            self._tiles(store(candidates)).join(vectors, "node"),
            ["space", "meeting", "row", "column"],
            self._listing.offers,
            "node BIGINT, entries BINARY",
            order=["node"],
        )
        current = graph.select(
            *NODE_COLUMNS, "entries", "crowded", lit(False).alias("offered")
        )
        merged = map_groups(
            current.unionByName(
                updates.withColumn("offered", lit(True)), allowMissingColumns=True
            ),
            ["node"],
            partial(self._listing.merged, iteration),
            f"{graph.select(*NODE_COLUMNS).schema.toNullable().toDDL()}, {NEIGHBOUR_LIST_SCHEMA}",
            order=["offered"],
        )
        observation = Observation()
        observed = merged.observe(
            observation,
            expr("count_if(gained > 0) AS gaining"),
            expr("count_if(links > 0) AS linked"),
            expr("count_if(crowded) AS crowded"),
        )
        return store(observed), observation.get

    def _tiles(self, candidates: DataFrame) -> DataFrame:
        """Split large groups into blocks. Only ``thorough`` nodes are compared across blocks."""
        block_counts = (
            candidates.groupBy("meeting")
            .agg(F.count("*").alias("guests"), bool_or("fresh").alias("news"))
            .filter("guests > 1 AND news")
            .selectExpr("meeting", f"ceil(guests / {self.tile_size}) AS blocks")
            .hint("rebalance")
        )
        with_blocks = candidates.join(block_counts, "meeting").selectExpr(
            "*", "pmod(xxhash64(meeting, node), blocks) AS block"
        )
        other_block_expr = (
            "explode(IF(thorough, sequence(0L, blocks - 1), array(block))) AS faced"
        )
        return with_blocks.selectExpr("*", other_block_expr).selectExpr(
            "meeting",
            "node",
            "fresh",
            "block",
            "least(block, faced) AS `row`",
            "greatest(block, faced) AS `column`",
        )


def _deduplicate_vectors(
    vectors: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the ``vec_id`` to ``node`` mapping and the nodes (the distinct valid vectors)."""
    is_finite = "x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')"
    is_valid = f"label IS NOT NULL AND forall(vector, x -> {is_finite}) AND exists(vector, x -> x <> 0)"
    rows = store(
        vectors.filter("vec_id IS NOT NULL")
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(expr("max(struct(label, embedding AS vector)) AS one"))
        .select("vec_id", "one.*")
        .selectExpr("*", f"coalesce({is_valid}, false) AS usable")
    )
    nodes = store(
        rows.filter("usable")
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    members = skew_safe_lookup(
        rows.filter("usable"), nodes, ["label", "vector"]
    ).select("vec_id", "node")
    singletons = rows.filter("NOT usable").selectExpr("vec_id", "vec_id AS node")
    nodes = nodes.selectExpr(
        "node", "xxhash64(label, size(vector)) AS space", "vector", "copies"
    )
    return materialize(members.union(singletons)), nodes


def _local_join_candidates(graph: DataFrame) -> DataFrame:
    """Return each node's neighbours, reverse neighbours and the nodes that list it in ``hosts``."""
    pairs = graph.selectExpr("node", "inline(nearest)")
    neighbours = pairs.selectExpr(
        "stack(2, node, other, other, node) AS (meeting, guest)", "fresh"
    )
    exhaustive_candidates = graph.selectExpr(
        "explode(hosts) AS meeting", "node AS guest", "true AS fresh"
    )
    return (
        neighbours.withColumn("thorough", lit(False))
        .union(exhaustive_candidates.withColumn("thorough", lit(True)))
        .groupBy("meeting", col("guest").alias("node"))
        .agg(bool_or("fresh").alias("fresh"), bool_or("thorough").alias("thorough"))
    )


def _count_links(graph: DataFrame, dense_components: DenseComponents) -> DataFrame:
    """Return ``entries`` (empty in dense components) and ``n_links`` for each linked node."""
    sparse_nodes = graph.join(dense_components.members, "node", "left_anti")
    dense_nodes = (
        dense_components.link_counts()
        .join(dense_components.members, "node")
        .withColumn("entries", lit(b""))
    )
    columns = "node", "entries", "linked_copies + copies - 1 AS n_links"
    return (
        sparse_nodes.selectExpr(*columns)
        .union(dense_nodes.selectExpr(*columns))
        .filter("n_links > 0")
    )


@cache
def _random_hyperplanes(
    seed: int, iteration: int, dimensions: int, count: int
) -> np.ndarray:
    return np.random.default_rng([seed, dimensions, iteration]).standard_normal(
        (dimensions, count)
    )
