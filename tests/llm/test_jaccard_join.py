"""Tests for the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.jaccard_join import JaccardJoin
from kerbline.llm.linking import spanning_forest
from kerbline.llm.prefix_tree import PrefixTree
from kerbline.llm.shingles import shingle_sets
from tests.building import make_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    mutate_text,
    generate_text,
    connected_component_labels,
    with_conflicting_columns,
    split_words,
)

SETS = st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12)
# Buckets are small enough to require relays, and each tile holds eight sets.
SMALL_BUCKET_JOIN = JaccardJoin(bucket_size=4000, tile_size=8192, fan_out=3)


def shingles(text: str | None) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force_similar_pairs(texts: list[str | None]) -> dict[tuple[int, int], float]:
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    return {
        (left_id, right_id): len(a & b) / len(a | b)
        for (left_id, a), (right_id, b) in pairs
        if a & b and 100 * len(a & b) >= 80 * len(a | b)
    }


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    words = [f"w{n}" for n in range(400)]
    base = generate_text(1, 90)
    template = generate_text(2, 60)
    long_text = generate_text(3, 30_000)
    return [
        *(
            None,
            "",
            " \n",
            "",
            "one two",
            "ONE\tTwo",
            "two one",
            "É",
            "é",
            "a\xa0b",
            "a b",
        ),
        # Jaccard similarities of exactly 0.8 and just below it.
        *(" ".join(words[a:b]) for a, b in ((0, 44), (0, 54), (100, 143), (100, 154))),
        # A chain in which only adjacent documents meet the similarity threshold.
        *(" ".join(words[start : start + 54]) for start in range(200, 340, 5)),
        *(mutate_text(base, seed, seed % 4) for seed in range(300)),
        *(f"{template} {generate_text(50 + n, n)}" for n in range(24)),
        *(long_text, mutate_text(long_text, 1, 300), mutate_text(long_text, 2, 2000)),
    ]


@settings(deadline=None)
@given(st.lists(st.text("aA é\0\t\x0b\x1c", max_size=40), min_size=1, max_size=6))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    hashes, bounds = shingle_sets([text.encode() for text in texts], 5)
    hashed = [set(part.tolist()) for part in np.split(hashes, bounds[1:-1])]
    raw = [shingles(text) for text in texts]
    assert np.diff(bounds).tolist() == [len(shingle_set) for shingle_set in raw]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]


@settings(deadline=None)
@given(SETS, SETS, st.sampled_from([Fraction(4, 5), Fraction(1, 3), Fraction(1)]))
def test_prefix_tree_matches_brute_force(indexed, probes, threshold):
    def to_arrays(sets):
        return [np.array(sorted(items), np.uint64) for items in sets], np.array(
            [*map(len, sets)]
        )

    matches = PrefixTree(*to_arrays(indexed)).similar(*to_arrays(probes), threshold)
    assert sorted(
        (set_id, *pair) for set_id, *hits in matches for pair in zip(*hits)
    ) == [
        (set_id, probe_id, len(a & b))
        for set_id, a in enumerate(indexed)
        for probe_id, b in enumerate(probes)
        if len(a & b) >= threshold * len(a | b)
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20))))
def test_spanning_forest_maps_each_node_to_its_component_minimum(edges):
    forest = spanning_forest(*np.array(edges, np.int64).reshape(-1, 2).T).to_pydict()
    labels = connected_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(zip(*forest.values())) == {a: b for a, b in labels.items() if a != b}


@pytest.mark.parametrize(
    "join", [JaccardJoin(), SMALL_BUCKET_JOIN], ids=["roomy", "cramped"]
)
def test_groups_match_brute_force(spark, texts, join):
    labels = connected_component_labels(
        range(len(texts)), brute_force_similar_pairs(texts)
    )
    groups = join.groups(with_conflicting_columns(documents(spark, texts)))
    assert sorted(groups.collect()) == [
        (n, len(shingles(texts[n])), labels[n]) for n in labels
    ]


def test_groups_match_brute_force_when_duplicates_and_cells_are_salted(
    spark, no_broadcasts, texts
):
    labels = connected_component_labels(
        range(len(texts)), brute_force_similar_pairs(texts)
    )
    groups = JaccardJoin(tile_size=65_536).groups(documents(spark, texts))
    assert sorted(groups.select("doc_id", "component_id").collect()) == sorted(
        labels.items()
    )


def test_pairs_include_all_edges_between_distinct_sets(spark, texts):
    edges = brute_force_similar_pairs(texts)
    canonical = connected_component_labels(
        range(len(texts)), (pair for pair in edges if edges[pair] == 1)
    )
    expected = {
        (a, b): jaccard
        for (a, b), jaccard in edges.items()
        if canonical[a] == a and canonical[b] in (a, b)
    }
    pairs = JaccardJoin(tile_size=65_536).pairs(documents(spark, texts)).collect()
    assert (
        len(pairs) == len(expected)
        and {row[:2]: row.jaccard for row in pairs} == expected
    )


def test_deduplicate_preserves_columns_and_null_id_rows(spark):
    text = generate_text(5, 200)
    other_text = generate_text(6, 200)
    rows = [
        (7, text),
        (7, text),
        (8, mutate_text(text, 0, 1)),
        (None, text),
        (9, other_text),
        (9, "x"),
    ]
    rows += [(10, None), (11, None)]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows).select("text", "doc_id")
    )
    deduped = JaccardJoin().deduplicate(docs)
    assert deduped.columns == docs.columns
    assert [row.doc_id for row in deduped.orderBy("doc_id").collect()] == [
        None,
        7,
        7,
        9,
        9,
        10,
        11,
    ]
