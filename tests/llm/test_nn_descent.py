"""Tests for NN-descent against brute-force all-pairs cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from kerbline.llm import recall_audit
from kerbline.llm.nn_descent import NeighbourDescent
from tests.building import make_df
from tests.llm.corpus import connected_component_labels, with_conflicting_columns

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


@pytest.fixture(scope="module")
def planted() -> np.ndarray:
    """Random vectors, near-threshold pairs, and a cluster much larger than a neighbour list."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(900, 32))
    pairs = points[:200] + 0.33 * rng.normal(size=(200, 32))
    cluster = points[-1] + 0.26 * rng.normal(size=(150, 32))
    return np.vstack([points, pairs, cluster])


def brute_force_similar_pairs(points: np.ndarray) -> set[tuple[int, int]]:
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return set(
        map(
            tuple,
            np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.93, 1)).tolist(),
        )
    )


def make_vectors_with_isolated_pairs(count: int, pairs: int) -> np.ndarray:
    """Generate random vectors; the first `pairs` each get a neighbour just above the threshold."""
    rng = np.random.default_rng(2)
    points = rng.normal(size=(count, 64))
    orthogonal = rng.normal(size=(pairs, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    orthogonal -= (orthogonal * points[:pairs]).sum(axis=1, keepdims=True) * points[
        :pairs
    ]
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return np.vstack(
        [points, 0.931 * points[:pairs] + np.sqrt(1 - 0.931**2) * orthogonal]
    )


def search(spark, points: np.ndarray, **settings):
    rows = [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())]
    graph = NeighbourDescent(**settings).search(make_df(spark, VECTOR_SCHEMA, rows))
    return graph, {row[:2] for row in graph.links().collect()}


def test_passes_recover_from_poor_seeding_and_grow_full_neighbour_lists(spark, planted):
    graph, edges = search(spark, planted, trees=2, leaf_size=16, tile_size=64)
    expected = brute_force_similar_pairs(planted)
    assert (
        edges <= expected
        and len(edges) >= 0.99 * len(expected)
        and graph.recall >= 0.98
    )

    degrees = Counter(node for edge in edges for node in edge)
    labels = connected_component_labels(range(len(planted)), edges)
    assert max(degrees.values()) > 100
    assert sorted(graph.groups().collect()) == [
        (node, degrees[node], labels[node], node == labels[node]) for node in labels
    ]


def test_finds_all_edges_in_clusters_larger_than_neighbour_list_limit(spark):
    """Use two tight clusters and a loose one, which nearest neighbours alone do not connect."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=32) + 0.2 * rng.normal(size=(3, 32))
    clusters = zip(centres, (0.02, 0.02, 0.2))
    points = np.vstack(
        [centre + std * rng.normal(size=(150, 32)) for centre, std in clusters]
    )
    graph, edges = search(spark, points, longest_list=32, tile_size=16)

    expected = brute_force_similar_pairs(points)
    degrees = Counter(node for edge in expected for node in edge)
    labels = connected_component_labels(range(len(points)), expected)
    assert edges == expected and max(degrees.values()) > 200
    assert sorted(graph.groups().collect()) == [
        (node, degrees[node], labels[node], node == labels[node]) for node in labels
    ]


def test_audit_does_not_overstate_recall_of_unconverged_search(spark, planted, caplog):
    graph, edges = search(spark, planted, trees=1, leaf_size=16, max_passes=0)
    assert (
        graph.recall
        <= len(edges) / len(brute_force_similar_pairs(planted)) + 1e-9
        < 0.9
    )
    assert "audited recall" in caplog.text


@pytest.mark.parametrize("crowd", [0, 200])
def test_audit_sample_grows_until_it_finds_an_edge_outside_dense_clusters(spark, crowd):
    points = make_vectors_with_isolated_pairs(1500, pairs=10)
    cluster = 1 + 0.01 * np.random.default_rng(3).normal(size=(crowd, 64))
    points = np.vstack([points, cluster])
    graph, edges = search(
        spark, points, audit_size=16, trees=2, neighbours=2, longest_list=16
    )
    assert edges == brute_force_similar_pairs(points) and graph.recall == 1


def test_audit_with_small_blocks_counts_each_rare_edge_once(spark, caplog, monkeypatch):
    monkeypatch.setattr(recall_audit, "_BLOCK_VALUES", 400 * 64)
    points = make_vectors_with_isolated_pairs(1500, pairs=10)
    graph, edges = search(spark, points, audit_size=16, trees=1, max_passes=0)
    assert 0 < len(edges) < 10 and graph.recall == pytest.approx(len(edges) / 10)
    assert "audited recall" in caplog.text


def test_seeding_with_deep_trees_finds_near_threshold_pairs(spark):
    """Use small leaves to reproduce the tree depth of a 100,000-vector dataset."""
    _, edges = search(
        spark,
        make_vectors_with_isolated_pairs(6300, pairs=2000),
        leaf_size=4,
        max_passes=0,
    )
    assert len(edges) >= 0.99 * 2000


@pytest.mark.parametrize("population", [100, 5000, 10**6, 10**7, 10**9])
def test_threshold_pair_likely_shares_a_leaf_at_any_dataset_size(population):
    num_trees, depth = NeighbourDescent().forest(population)
    collision_prob = 1 - np.arccos(0.93) / np.pi
    assert (
        population / 2**depth <= 48 and (1 - collision_prob**depth) ** num_trees < 0.002
    )


def test_invalid_vectors_are_isolated_and_duplicates_are_connected(
    spark, no_broadcasts
):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 0.0]]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(23, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    rows += [(30, [1e-200, 1e-201], 1), (31, [1e200, 0.0], 1), (31, [1e200, 0.0], 1)]
    rows += [(100 + n, [1.0, 0.0], 1) for n in range(500)]

    groups = (
        NeighbourDescent()
        .search(with_conflicting_columns(make_df(spark, VECTOR_SCHEMA, rows)))
        .groups()
    )
    ids = sorted({row[0] for row in rows} - {None})
    assert sorted(groups.collect()) == [
        (n, 0, n, True) if n < 30 else (n, 501, 30, n == 30) for n in ids
    ]
