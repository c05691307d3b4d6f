"""Tests that chunked BPE encoding matches tiktoken's encoding of the full text."""

import base64
import hashlib
import os
from dataclasses import replace

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import queries
from kerbline.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tests.building import make_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe.from_file(queries.RANK_FILE)


@pytest.fixture(scope="module")
def whole(bpe):
    pairs = map(bytes.split, bpe.ranks.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, max_examples=1500)
@given(
    st.text("   \n\r\t\x1c\x85\xa0\u3000\u200b'stle1²._!中。😀\u0301", max_size=30),
    st.integers(0, 4),
)
def test_chunking_does_not_change_token_ids(bpe, whole, text, part_chars):
    assert replace(bpe, part_chars=part_chars).ids_of(text).tolist() == whole(text)


def test_edge_case_and_long_texts_round_trip_exactly(spark, bpe, whole):
    texts = [
        None,
        "",
        "<|endoftext|>\0",
        generate_text(0, 60_000),
        "a" * 300_000,
        " " * 2_000_000 + "x",
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, [*enumerate(texts), (None, "é"), (1, "")])
    )
    tokens = bpe.encode(docs)

    decoded = [
        bytes(row.decoded) for row in bpe.decode(tokens).orderBy("doc_id").collect()
    ]
    assert decoded == [(text or "").encode() for text in ["é", "", *texts]]
    ids = dict(tokens.filter("doc_id < 5").collect())
    assert ids == {doc_id: whole(text or "") for doc_id, text in enumerate(texts[:5])}


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, bpe, whole):
    rows = [(1, whole("𐍈")[:1]), (2, None), (3, [10**6]), (4, [None]), (5, [-1])]
    decoded = dict(
        bpe.decode(make_df(spark, "doc_id BIGINT, ids ARRAY<INT>", rows)).collect()
    )
    assert decoded == {1: b"\xf0", 2: b"", 3: None, 4: None, 5: None}


def test_round_trip_query_digests_match_tiktoken(spark, small_dir, whole):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert sorted(queries.bpe_round_trip(spark, small_dir).collect()) == sorted(
        (
            row["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(row["text"]),
        )
        for row in read_rows(small_dir)
        for ids in [whole(row["text"])]
    )
