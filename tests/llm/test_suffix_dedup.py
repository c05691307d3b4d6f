"""Tests for suffix sorting and substring deduplication against a brute-force sliding window."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import queries, sorted_runs
from kerbline.llm.suffix_dedup import remove_duplicate_substrings
from kerbline.llm.suffix_sample import SuffixSampler, Suffixes
from tests.building import make_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    mutate_text,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


def brute_force_dedup(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], deduped
    return results


def found(df) -> dict[int, tuple[list, bytes]]:
    return {
        row.doc_id: ([*map(tuple, row.removed)], bytes(row.kept))
        for row in df.collect()
    }


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("\0ab", min_size=5, max_size=5)), min_size=1, max_size=9)
)
def test_loser_tree_merge_sorts_keys_and_computes_common_prefix_lengths(text_lists):
    runs = [sorted(text.encode() for text in texts) for texts in text_lists]
    input_keys = [key for run in runs for key in run]
    matrices = (np.frombuffer(b"".join(run), np.uint8).reshape(-1, 5) for run in runs)

    keys, prefix_lengths, indices = sorted_runs.merge(
        [*map(sorted_runs.front_coded, matrices)], 5
    )

    assert (
        [bytes(key) for key in keys]
        == sorted(input_keys)
        == [input_keys[n] for n in indices]
    )
    assert sorted(indices) == list(range(len(input_keys)))
    assert prefix_lengths.tolist() == sorted_runs.common_prefixes(keys).tolist()


def test_front_coding_omits_shared_prefixes():
    run = sorted_runs.front_coded(
        np.frombuffer(b"cardcarecats", np.uint8).reshape(3, 4)
    )
    assert (run.shared.tolist(), run.tails) == ([0, 3, 2], b"cardets")


def test_hot_anchor_is_spread_across_routing_keys():
    sampler = SuffixSampler(100)
    passage = generate_text(0, 14)
    texts = [
        (
            n,
            f"{generate_text(n + 1, 20)} {passage} {generate_text(n + 900, 20)}".encode(),
        )
        for n in range(200)
    ]

    def count_distinct_keys_by_route(
        hot_anchors: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        suffixes = Suffixes.joined(list(sampler.suffixes(texts, hot_anchors)))
        distinct_indices = np.unique(suffixes.keys, axis=0, return_index=True)[1]
        return np.unique(suffixes.route[distinct_indices], return_counts=True)

    routes, key_counts = count_distinct_keys_by_route(np.empty(0, np.uint64))
    assert key_counts.max() > 100
    assert count_distinct_keys_by_route(routes[key_counts > 20])[1].max() <= 20


@pytest.mark.parametrize(
    "window, settings",
    [
        (100, {}),
        (100, {"task_bytes": 30_000, "fan_out": 3}),
        (12, {"task_bytes": 20_000}),
    ],
    ids=["plain", "relayed with hot anchors", "short windows"],
)
def test_deduplication_matches_brute_force(spark, window, settings):
    rng = random.Random(1)
    passage = generate_text(1, 40)
    base = generate_text(2, 300)
    unique = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=199))
    texts = [
        None,
        "",
        "short",
        "a" * 99,
        "a" * 100,
        "a" * 400,
        "ab" * 300,
        "\0" * 250,
        "é😀" * 90,
    ]
    texts += [f"<{unique[:99]}>({unique[99:]})", f"[{unique[:99]}]{{{unique[99:]}}}"]
    texts += [base, base, *(mutate_text(base, seed, 4) for seed in range(6))]
    texts += [
        f"{generate_text(10 + n, n)} {passage} {generate_text(90 + n, 9)}"
        for n in range(50)
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=900)) for _ in range(3)]
    rng.shuffle(texts)

    docs = with_conflicting_columns(documents(spark, texts).repartition(3))
    assert found(
        remove_duplicate_substrings(docs, window, **settings)
    ) == brute_force_dedup(dict(enumerate(texts)), window)


def test_finds_duplicates_at_end_of_long_text(spark):
    long_text = generate_text(3, 60_000)
    texts = [long_text + long_text[30_000:70_000], long_text[-150:]]
    expected = brute_force_dedup(dict(enumerate(texts)), 100)
    assert found(remove_duplicate_substrings(documents(spark, texts))) == expected


def test_null_id_rows_are_unchanged_and_duplicate_rows_get_same_result(spark):
    text = generate_text(4, 50)
    rows = [(doc_id, text, None) for doc_id in (None, -5, -5, 2**62, 2**62)]
    deduped = (
        remove_duplicate_substrings(make_df(spark, DOCUMENT_SCHEMA, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [bytes(row.kept) for row in deduped] == [text.encode()] * 3 + [b""] * 2


def test_suffix_dedup_query_matches_brute_force(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir)}
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(deduped),
            len(spans),
            digest,
        )
        for doc_id, (spans, deduped) in brute_force_dedup(texts, 100).items()
        for digest in [hashlib.sha256(deduped).hexdigest()]
    ]
    assert sorted(queries.suffix_dedup(spark, small_dir).collect()) == expected
