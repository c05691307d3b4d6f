"""Byte-level BPE with the tiktoken library and a local rank file."""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbline.llm.batches import (
    Batches,
    map_batches,
    split_text_batches,
    valid_utf8_text,
)

# Pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The lookahead only leaves the last character of a whitespace run for the next pre-token. Texts
# are split there in advance, so tiktoken can match without it. This is faster and avoids a stack
# overflow in the regex engine on very long whitespace runs.
_PLAIN_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")
# Unicode's White_Space property. Python's \s matches four additional characters.
_WHITESPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_WHITESPACE_RUN = re.compile(f"{_WHITESPACE}{_WHITESPACE}+")
# Context-independent pre-token boundaries: before whitespace, and between a letter or digit
# and punctuation.
_SAFE_SPLIT = re.compile(r"\S(?=[ \t\r\n])|[^\W_](?=[!-/:-@、。，])")
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer. The rank file contents are shipped to executors with each task.

    Texts are encoded in chunks of about ``part_chars``, split only where the result is unaffected.
    Rows are encoded independently, so document ids may be null or duplicated. Empty text produces
    no tokens. Special tokens are not recognized and are encoded as ordinary text.
    """

    ranks: bytes = field(repr=False)
    part_chars: int = 1 << 16

    @staticmethod
    def from_file(filename: str, directory: str | None = None) -> "ByteBpe":
        """Load a ``.tiktoken`` file from ``directory``, which defaults to ``TOKENIZER_DIR``."""
        return ByteBpe(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row's text, returning ``doc_id`` and the token ``ids``."""
        texts = docs.select(col("doc_id").cast("long"), valid_utf8_text())
        return map_batches(texts, self._encoded, "doc_id BIGINT, ids ARRAY<INT>")

    def decode(self, tokens: DataFrame) -> DataFrame:
        """Decode each row's token ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

        Any token slice can be decoded, even one that splits a multibyte character. A null array
        decodes to empty bytes; an array containing a null or unknown id decodes to null.
        """
        ids = tokens.select(col("doc_id").cast("long"), col("ids").cast("ARRAY<INT>"))
        return map_batches(
            ids,
            lambda batches: (
                batch.drop_columns("ids") for batch in self._decoded(batches)
            ),
            "doc_id BIGINT, decoded BINARY",
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass, returning both ``ids`` and the ``decoded`` bytes."""
        texts = docs.select(col("doc_id").cast("long"), valid_utf8_text())
        return map_batches(
            texts,
            lambda batches: self._decoded(self._encoded(batches)),
            "doc_id BIGINT, ids ARRAY<INT>, decoded BINARY",
        )

    def ids_of(self, text: str) -> np.ndarray:
        encode = _encoding(self.ranks).encode_ordinary
        return np.concatenate(
            [np.array(encode(part), np.int32) for part in self._parts(text)]
        )

    def _parts(self, text: str) -> Iterator[str]:
        boundaries = (
            run.end() - 1
            for run in _WHITESPACE_RUN.finditer(text)
            if run.end() < len(text)
        )
        for start, end in pairwise([0, *boundaries, len(text)]):
            while match := _SAFE_SPLIT.search(text, start + self.part_chars, end):
                yield text[start : match.end()]
                start = match.end()
            yield text[start:end]

    def _encoded(self, batches: Batches) -> Batches:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            ids = [self.ids_of(text) for text in batch["text"].to_pylist()]
            offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            id_lists = pa.ListArray.from_arrays(offsets, np.concatenate(ids))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": id_lists})

    def _decoded(self, batches: Batches) -> Batches:
        encoding = _encoding(self.ranks)

        def try_decode(ids: np.ndarray) -> bytes | None:
            try:
                return encoding.decode_bytes(ids.tolist())
            except KeyError:
                return None

        for batch in batches:
            ids = batch["ids"].flatten().fill_null(-1).to_numpy().view(np.uint32)
            ends = np.cumsum(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            ).tolist()
            decoded = [
                try_decode(ids[start:end]) for start, end in pairwise([0, *ends])
            ]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))


@lru_cache(maxsize=4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    token_ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "local", pat_str=_PLAIN_PATTERN, mergeable_ranks=token_ranks, special_tokens={}
    )
