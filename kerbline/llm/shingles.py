"""Word n-gram (shingle) sets, ordered by ascending document frequency across a corpus.

Each n-gram is identified by a 64-bit hash. Its *rank* packs its frequency class into the top six
bits and the hash into the rest, so sorting by rank gives every set the same global order.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, xxhash64

from kerbline.llm.batches import (
    Batches,
    Materializer,
    chunk_ranges,
    map_batches,
    run_start_mask,
    run_starts,
    shuffle_partitions,
    split_text_batches,
)
from kerbline.llm.exchange import MESSAGE_SCHEMA, Exchange, Messages, messages_to_table
from kerbline.llm.hashing import hash_columns, mix64, span_hashes
from kerbline.operators.joins import skew_safe_lookup

# An n-gram shared by several sets. ``home`` is the id of one representative set, the same for all.
SHARED_NGRAM_DTYPE = np.dtype([("rank", "<u8"), ("home", "<i8")])
# A set's id, its size, and its shared n-grams as ``SHARED_NGRAM_DTYPE`` records sorted by rank.
RankedSet = tuple[int, int, np.ndarray]

_CHUNK_BYTES = 8 << 20
_BLOCK_BYTES = 1 << 18
_HASH_BITS = 58
# Sentinel rank for an extra record that carries a set's size with its n-grams, avoiding a join.
_SIZE_RANK = np.uint64(2**64 - 1)
# N-grams in at least this many documents are counted map-side instead of being shuffled by hash.
_FREQUENT_THRESHOLD = 256
_MAX_FREQUENT_NGRAMS = 500_000


def shingle_sets(texts: Sequence[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes as a flat array with per-text offsets.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than ``words``
    tokens produces a single n-gram, and a text with no tokens produces none.
    """
    blocks = chunk_ranges(np.array([len(text) for text in texts]), _BLOCK_BYTES)
    hashes, sizes = zip(
        *(_block_sets(texts[start:end], words) for start, end in blocks)
    )
    return np.concatenate(hashes), np.r_[0, np.cumsum(np.concatenate(sizes))]


def _block_sets(texts: Sequence[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), np.uint8)
    is_space = (data == 32) | (data - 9 < 5)
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    token_offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    token_counts = np.diff(token_offsets)
    text_idx = np.repeat(np.arange(len(texts)), token_counts)

    # Zero padding after each text keeps n-grams from crossing texts and fills out short texts.
    token_idx = np.arange(len(text_idx))
    padded_idx = token_idx + text_idx * (words - 1)
    padded = np.zeros(len(text_idx) + (len(texts) + 1) * (words - 1), np.uint64)
    padded[padded_idx] = span_hashes(data, starts, ends)
    ngrams = hash_columns(
        *(padded[k : len(padded) - words + 1 + k] for k in range(words))
    )
    is_ngram_start = (
        token_idx
        <= (token_offsets[:-1] + np.maximum(token_counts - words, 0))[text_idx]
    )
    ngrams = ngrams[padded_idx[is_ngram_start]]
    text_idx = text_idx[is_ngram_start]

    for start, end in pairwise([*run_starts(text_idx).tolist(), len(text_idx)]):
        ngrams[start:end].sort()
    distinct = run_start_mask(ngrams, text_idx)
    return ngrams[distinct], np.bincount(text_idx[distinct], minlength=len(texts))


@dataclass(frozen=True)
class RankedSets:
    """The ranked shingle sets of a corpus. ``copies`` has ``doc_id``, ``size`` and ``original``.

    ``size`` is the set size, and ``original`` is the smallest id with an identical set.
    """

    copies: DataFrame
    _answers: DataFrame
    _census: "_Census"

    def map(
        self, func: Callable[[Iterator[RankedSet]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the deduplicated sets in each bucket."""
        exchange = self._census.exchange
        relay = self._census.relay_answers
        return exchange.deliver(
            self._answers,
            relay,
            lambda payloads: func(_assemble_ranked_sets(payloads)),
            schema,
        )


def build_ranked_sets(
    texts: DataFrame, words: int, store: Materializer, bucket_size: int, fan_out: int
) -> RankedSets:
    """Count and rank the n-grams in ``texts``, which has a ``doc_id`` and a binary ``text``."""
    profiles = store(
        map_batches(
            texts.withColumn("text_hash", xxhash64("text")),
            partial(_profile_sets, words),
            "doc_id BIGINT, text_hash BIGINT, size BIGINT, digest BINARY,"
            " repeated ARRAY<STRUCT<gram: BIGINT, sets: BIGINT>>",
        )
    )
    deduped_profiles = store(
        profiles.groupBy("doc_id")
        .agg(
            expr("min(struct(text_hash, size, digest)) AS one"),
            expr("max(text_hash) AS top"),
        )
        .selectExpr(
            "doc_id",
            "one.size",
            "one.digest",
            "nullif(one.text_hash, top) AS only_text",
        )
    )
    corpus_stats = Observation()
    originals = store(
        deduped_profiles.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.min("size").alias("size"))
        .observe(corpus_stats, expr("coalesce(sum(size), 0) AS grams"))
        .drop("size")
    )
    copies = store(
        skew_safe_lookup(deduped_profiles, originals, ["digest"]).selectExpr(
            "doc_id", "size", "IF(size > 0, original, doc_id) AS original", "only_text"
        )
    )
    exclusions = store(
        copies.filter("original <> doc_id OR only_text IS NOT NULL")
        .selectExpr(
            "doc_id AS passed_id", "IF(original = doc_id, only_text, NULL) AS unless"
        )
        .hint("rebalance")
    )
    deduped_texts = texts.join(
        exclusions,
        expr("doc_id = passed_id AND NOT unless <=> xxhash64(text)"),
        "left_anti",
    )

    min_buckets = math.ceil(corpus_stats.get["grams"] / bucket_size)
    num_buckets = max(min_buckets, shuffle_partitions(texts.sparkSession))
    exchange = Exchange(num_buckets, fan_out)
    counter = _Census(words, exchange, *_frequent_ngrams(profiles))
    postings = exchange.parcels(deduped_texts, counter.postings)
    ranked = store(
        exchange.deliver(
            postings, counter.relay_postings, counter.answers, MESSAGE_SCHEMA
        )
    )
    sizes = copies.filter("original = doc_id AND size > 0").select("doc_id", "size")
    ranked = ranked.union(exchange.parcels(sizes, counter.sizes))
    return RankedSets(copies.drop("only_text"), ranked, counter)


def _profile_sets(words: int, batches: Batches) -> Batches:
    """Yield set sizes and digests. An n-gram in 3+ sets of a batch is listed under the first."""
    for batch in split_text_batches(batches, _CHUNK_BYTES):
        ngrams, bounds = shingle_sets(batch["text"].to_pylist(), words)
        digests = [
            xxhash.xxh3_128_digest(ngrams[a:b]) for a, b in pairwise(bounds.tolist())
        ]
        order = np.argsort(ngrams)
        starts = run_starts(ngrams[order])
        counts = np.diff(starts, append=len(ngrams))
        first_idx = np.minimum.reduceat(order, starts)[counts > 2]
        counts = counts[counts > 2]
        doc_order = np.argsort(first_idx)
        first_idx = first_idx[doc_order]
        counts = counts[doc_order]
        repeated = pa.record_batch(
            {"gram": ngrams[first_idx].view(np.int64), "sets": counts}
        )
        offsets = pa.array(np.searchsorted(first_idx, bounds), pa.int32())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "size": np.diff(bounds),
                "digest": pa.array(digests, pa.binary()),
                "repeated": pa.ListArray.from_arrays(
                    offsets, repeated.to_struct_array()
                ),
            }
        )


def _frequent_ngrams(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top n-grams in hash order, with counts and home ids. The shuffle counts the rest."""
    frequent = (
        profiles.selectExpr("doc_id", "inline(repeated)")
        .groupBy("gram")
        .agg(F.sum("sets").alias("sets"), F.min("doc_id").alias("home"))
        .filter(col("sets") >= _FREQUENT_THRESHOLD)
        .orderBy(desc("sets"), "gram")
        .limit(_MAX_FREQUENT_NGRAMS)
        .toArrow()
    )
    ngrams, doc_freqs, home_ids = (
        frequent[name].to_numpy() for name in frequent.column_names
    )
    order = np.argsort(ngrams.view(np.uint64))
    return ngrams[order].view(np.uint64), doc_freqs[order], home_ids[order]


@dataclass(frozen=True)
class _Census:
    """Shuffle tasks that group postings by n-gram and send each document its shared n-grams' ranks.

    A ``frequent`` n-gram would skew its bucket. Its count is precomputed, so its postings are
    partitioned by document id instead.
    """

    words: int
    exchange: Exchange
    frequent: np.ndarray
    frequent_sets: np.ndarray
    frequent_homes: np.ndarray

    def postings(self, batches: Batches, width: int) -> Iterator[Messages]:
        for batch in split_text_batches(batches, _CHUNK_BYTES):
            ngrams, bounds = shingle_sets(batch["text"].to_pylist(), self.words)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(bounds))
            yield self._by_gram(width, ngrams, doc_ids)

    def relay_postings(self, payloads: list[bytes], width: int) -> Messages:
        return self._by_gram(width, *_decode_payloads(payloads))

    def answers(self, payloads: list[bytes]) -> pa.Table:
        ngrams, doc_ids = _decode_payloads(payloads)
        order = np.argsort(ngrams)
        is_run_start = run_start_mask(ngrams[order])
        # Most n-grams occur once and are dropped here. Duplicate input rows emit the same postings
        # twice, so deduplicate the rest.
        rows = order[
            ~(is_run_start & np.roll(is_run_start, -1))
            | self._is_frequent(ngrams)[order]
        ]
        rows = rows[np.lexsort((doc_ids[rows], ngrams[rows]))]
        rows = rows[run_start_mask(ngrams[rows], doc_ids[rows])]
        ngrams, doc_ids = ngrams[rows], doc_ids[rows]

        starts = run_starts(ngrams)
        counts = np.diff(starts, append=len(ngrams))
        doc_freqs = np.repeat(counts, counts)
        home_ids = np.repeat(doc_ids[starts], counts)
        frequent = self._is_frequent(ngrams)
        idx = np.searchsorted(self.frequent, ngrams[frequent])
        doc_freqs[frequent], home_ids[frequent] = (
            self.frequent_sets[idx],
            self.frequent_homes[idx],
        )

        rows = np.flatnonzero(doc_freqs > 1)
        rows = rows[np.argsort(doc_ids[rows], kind="stable")]
        frequency_class = np.minimum(3 * np.log2(doc_freqs[rows] - 1), 63).astype(
            np.uint64
        )
        ranks = frequency_class << _HASH_BITS | ngrams[rows] >> (64 - _HASH_BITS)
        return messages_to_table(
            self._by_holder(self.exchange.width, ranks, doc_ids[rows], home_ids[rows])
        )

    def sizes(self, batches: Batches, width: int) -> Iterator[Messages]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            sizes = batch["size"].to_numpy()
            yield self._by_holder(
                width, np.full(len(doc_ids), _SIZE_RANK), doc_ids, sizes
            )

    def relay_answers(self, payloads: list[bytes], width: int) -> Messages:
        return self._by_holder(width, *_decode_payloads(payloads))

    def _by_gram(self, width: int, ngrams: np.ndarray, doc_ids: np.ndarray) -> Messages:
        partition_keys = ngrams.copy()
        frequent = self._is_frequent(ngrams)
        partition_keys[frequent] = mix64(doc_ids[frequent])
        return self._parcels(partition_keys, width, ngrams, doc_ids)

    def _by_holder(self, width: int, ranks: np.ndarray, *ids: np.ndarray) -> Messages:
        return self._parcels(mix64(ids[0]), width, ranks, *ids)

    def _parcels(
        self,
        partition_keys: np.ndarray,
        width: int,
        hashes: np.ndarray,
        *ids: np.ndarray,
    ) -> Messages:
        """Yield one payload per address: raw hashes, then id deltas compressed by byte plane."""
        num_buckets = self.exchange.buckets
        addresses = (partition_keys % num_buckets // width).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(addresses, kind="stable")
        compressor = zstandard.ZstdCompressor(level=1)
        for start, end in pairwise(
            [*run_starts(addresses[order]).tolist(), len(order)]
        ):
            rows = order[start:end]
            deltas = np.stack(
                [np.diff(column[rows], prepend=0) for column in ids], axis=1
            )
            planes = compressor.compress(deltas.view(np.uint8).T.tobytes())
            yield int(addresses[rows[0]]), len(rows).to_bytes(8) + hashes[
                rows
            ].tobytes() + planes

    def _is_frequent(self, ngrams: np.ndarray) -> np.ndarray:
        mask = self._frequent_sieve[(ngrams >> 40).astype(np.int64)]
        indices = np.searchsorted(self.frequent, ngrams[mask])
        mask[mask] = self.frequent.take(indices, mode="clip") == ngrams[mask]
        return mask

    @cached_property
    def _frequent_sieve(self) -> np.ndarray:
        bitmap = np.zeros(1 << 24, bool)
        bitmap[self.frequent >> 40] = True
        return bitmap


def _decode_payloads(payloads: list[bytes]) -> list[np.ndarray]:
    """Decode and concatenate payloads, returning the hash column followed by the id columns."""
    decompressor = zstandard.ZstdDecompressor()
    parts = []
    for payload in payloads:
        count = int.from_bytes(payload[:8])
        planes = np.frombuffer(
            decompressor.decompress(payload[8 + 8 * count :]), np.uint8
        )
        deltas = np.frombuffer(planes.reshape(-1, count).T.tobytes(), np.int64).reshape(
            count, -1
        )
        parts.append(
            (
                np.frombuffer(payload, np.uint64, count, offset=8),
                *deltas.cumsum(axis=0).T,
            )
        )
    return [np.concatenate(column) for column in zip(*parts)]


def _assemble_ranked_sets(payloads: list[bytes]) -> Iterator[RankedSet]:
    ranks, doc_ids, home_ids = _decode_payloads(payloads)
    order = np.lexsort((ranks, doc_ids))
    order = order[run_start_mask(doc_ids[order], ranks[order])]
    records = np.empty(len(order), SHARED_NGRAM_DTYPE)
    records["rank"], records["home"] = ranks[order], home_ids[order]
    for start, end in pairwise([*run_starts(doc_ids[order]).tolist(), len(order)]):
        size_record = order[end - 1]
        yield int(doc_ids[size_record]), int(home_ids[size_record]), records[
            start : end - 1
        ]
