"""Exact substring deduplication using a sparse suffix array built by a distributed merge sort.

Each task sorts the sampled suffixes of its documents (``suffix_sample``) and emits one front-coded
run per bucket of the array. Each bucket's task merges its runs with a loser tree (``sorted_runs``),
which also produces the longest common prefix (LCP) array used to detect duplicates. Hashes are only
used to sample and partition suffixes; removal is based on exact byte comparison.
"""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_distinct, desc, octet_length

from kerbline.llm import sorted_runs
from kerbline.llm.batches import (
    Batches,
    shuffle_partitions,
    stored_steps,
    text_bytes,
    split_text_batches,
)
from kerbline.llm.exchange import Exchange, Messages
from kerbline.llm.hashing import mix64, span_hashes
from kerbline.llm.suffix_sample import SPAN_DTYPE, SuffixSampler, Suffixes, merge_spans
from kerbline.sources.scratch import materialize

_SPANS_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT>>"
_SPAN_ROW_SCHEMA = "doc_id BIGINT, start INT, end INT"
_SLICE_BYTES = 4 << 20
_HEADER = struct.Struct("<2I")
# Payload columns: LCP length, document id, position and bucket.
_COLUMN_DTYPES = tuple(map(np.dtype, ("<u2", "<i8", "<i4", "<u4")))
# Hot anchors are detected by sampling. They only affect load balancing, never the result.
_HOT_ANCHOR_SAMPLES = 128
_MAX_HOT_ANCHORS = 100_000


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    task_bytes: int = 32 << 20,
    fan_out: int = 512,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings are matched against the original input, may overlap, and never cross documents. Each
    output row has ``doc_id``, ``n_bytes``, the sorted maximal ``removed`` byte ranges, and the
    ``kept`` bytes. ``kept`` is binary because a removed range may split a multi-byte character.

    Each task sorts or merges about ``task_bytes`` of keys at a time and splits them into at most
    ``fan_out`` runs.

    Rows with a null id or a text shorter than ``min_bytes`` are excluded from matching and left
    intact. Rows with the same id count as one document: equal offsets in them are not earlier than
    one another, and the same byte ranges are removed from all of them.
    """
    texts = docs.select(col("doc_id").cast("long"), text_bytes())
    sampler = SuffixSampler(min_bytes)
    eligible_texts = texts.filter(f"doc_id IS NOT NULL AND length(text) >= {min_bytes}")
    capacity = max(task_bytes // sampler.key_width, 1)

    with stored_steps(docs.sparkSession):
        total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        min_buckets = math.ceil(total_bytes / sampler.bytes_per_suffix / capacity)
        num_buckets = max(min_buckets, shuffle_partitions(docs.sparkSession))
        hot_keys = _hot_anchors(eligible_texts, sampler, capacity // 8)
        sorter = _SuffixSort(sampler, num_buckets, capacity, hot_keys)
        exchange = Exchange(num_buckets, fan_out)
        runs = exchange.parcels(eligible_texts, sorter.first_runs)
        spans = exchange.deliver(runs, sorter.relay, sorter.repeats, _SPAN_ROW_SCHEMA)
        spans_agg = collect_list(F.struct("start", "end")).alias("spans")
        spans_by_doc = materialize(
            spans.repartition("doc_id").groupBy("doc_id").agg(spans_agg)
        )

    schema = f"doc_id BIGINT, n_bytes BIGINT, removed {_SPANS_SCHEMA}, kept BINARY"
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(_remove_spans, schema)


@dataclass(frozen=True)
class _SuffixSort:
    """The sort's map, relay and reduce tasks. Here a suffix's ``route`` is its bucket id."""

    sampling: SuffixSampler
    buckets: int
    capacity: int
    hot: np.ndarray

    def first_runs(self, batches: Batches, width: int) -> Iterator[Messages]:
        blocks, count = [], 0
        for block in self.sampling.suffixes(_id_text_pairs(batches), self.hot):
            blocks.append(
                block._replace(route=(block.route % self.buckets).astype(np.uint32))
            )
            count += len(block.route)
            if count >= self.capacity:
                yield self._sorted_runs(blocks, width)
                count = 0
        if blocks:
            yield self._sorted_runs(blocks, width)

    def relay(self, payloads: list[bytes], width: int) -> Messages:
        return self._parcels(*self._merged(payloads), width)

    def repeats(self, payloads: list[bytes]) -> pa.Table:
        suffixes, lcp, resolved_spans = self._merged(payloads)
        earliest, duplicate_spans = self.sampling.without_copies(suffixes, lcp)
        distinct_lcp = lcp[lcp < self.sampling.key_width]
        overlap_spans = self.sampling.repeats(suffixes.take(earliest), distinct_lcp)
        spans = merge_spans(
            np.concatenate([resolved_spans, duplicate_spans, overlap_spans])
        )
        return pa.table({name: spans[name] for name in SPAN_DTYPE.names})

    def _sorted_runs(self, blocks: list[Suffixes], width: int) -> Messages:
        """Sort the blocks into runs. Clears ``blocks`` in place to free memory early."""
        suffixes = Suffixes.joined(blocks)
        blocks.clear()
        suffixes = suffixes.take(sorted_runs.sort_order(suffixes.keys))
        lcp = sorted_runs.common_prefixes(suffixes.keys)
        return self._parcels(suffixes, lcp, np.empty(0, SPAN_DTYPE), width)

    def _parcels(
        self,
        suffixes: Suffixes,
        lcp: np.ndarray,
        resolved_spans: np.ndarray,
        width: int,
    ) -> Messages:
        """Partition sorted suffixes into encoded runs.

        Only the earliest occurrence of each key is forwarded, so duplicates cannot skew a bucket.
        Later occurrences are resolved to spans, which are partitioned by document id.
        """
        earliest, duplicate_spans = self.sampling.without_copies(suffixes, lcp)
        resolved_spans = merge_spans(np.concatenate([resolved_spans, duplicate_spans]))
        rows = _group_by_address(suffixes.route[earliest] // width, earliest)
        spans = _group_by_address(
            mix64(resolved_spans["doc_id"]) % self.buckets // width, resolved_spans
        )
        compressor = zstandard.ZstdCompressor(level=1)
        for address in sorted(rows.keys() | spans.keys()):
            run = suffixes.take(rows.get(address, slice(0)))
            yield address, _encoded(
                run, spans.get(address, resolved_spans[:0]), compressor
            )

    def _merged(self, payloads: list[bytes]) -> tuple[Suffixes, np.ndarray, np.ndarray]:
        decompressor = zstandard.ZstdDecompressor()
        runs, metadata, spans = zip(
            *(_decoded(payload, decompressor) for payload in payloads)
        )
        keys, lcp, order = sorted_runs.merge(runs, self.sampling.key_width)
        columns = (np.concatenate(column)[order] for column in zip(*metadata))
        return Suffixes(keys, *columns), lcp, np.concatenate(spans)


def _group_by_address(
    addresses: np.ndarray, values: np.ndarray
) -> dict[int, np.ndarray]:
    order = np.argsort(addresses, kind="stable")
    unique_addresses, starts = np.unique(addresses[order], return_index=True)
    return dict(zip(unique_addresses.tolist(), np.split(values[order], starts[1:])))


def _encoded(
    run: Suffixes, spans: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Serialize a run and spans. Numeric columns are compressed by byte plane, apart from text."""
    lcp, tails = sorted_runs.front_coded(run.keys)
    planes = [
        column.astype(dtype).view(np.uint8).reshape(-1, dtype.itemsize).T.tobytes()
        for column, dtype in zip((lcp, *run[1:]), _COLUMN_DTYPES)
    ]
    numeric_data = compressor.compress(b"".join([*planes, spans.tobytes()]))
    return (
        _HEADER.pack(len(lcp), len(numeric_data))
        + numeric_data
        + compressor.compress(tails)
    )


def _decoded(
    payload: bytes, decompressor: zstandard.ZstdDecompressor
) -> tuple[sorted_runs.Run, list[np.ndarray], np.ndarray]:
    count, numeric_size = _HEADER.unpack_from(payload)
    body = memoryview(payload)[_HEADER.size :]
    numeric_data = np.frombuffer(decompressor.decompress(body[:numeric_size]), np.uint8)
    bounds = list(
        accumulate((count * dtype.itemsize for dtype in _COLUMN_DTYPES), initial=0)
    )
    lcp, *metadata = (
        np.frombuffer(
            numeric_data[start:end].reshape(dtype.itemsize, count).T.tobytes(), dtype
        )
        for dtype, (start, end) in zip(_COLUMN_DTYPES, pairwise(bounds))
    )
    run = sorted_runs.Run(lcp, decompressor.decompress(body[numeric_size:]))
    return run, metadata, numeric_data[bounds[-1] :].view(SPAN_DTYPE)


def _id_text_pairs(batches: Batches) -> Iterator[tuple[int, bytes]]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        yield from zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())


def _hot_anchors(
    texts: DataFrame, sampler: SuffixSampler, threshold: int
) -> np.ndarray:
    """Return the sorted hashes of anchors estimated to have ``threshold`` or more distinct keys."""
    sample_interval = max(threshold // _HOT_ANCHOR_SAMPLES, 1)
    sampled_keys = texts.filter(
        f"pmod(xxhash64(doc_id), {sample_interval}) = 0"
    ).mapInArrow(partial(_routes_and_keys, sampler), "route BIGINT, key BIGINT")
    hot_anchors = (
        sampled_keys.groupBy("route")
        .agg(count_distinct("key").alias("keys"))
        .filter(col("keys") > max(threshold // sample_interval, 1))
        .orderBy(desc("keys"), "route")
        .limit(_MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors.toArrow()["route"].to_numpy().view(np.uint64))


def _routes_and_keys(sampler: SuffixSampler, batches: Batches) -> Batches:
    for block in sampler.suffixes(_id_text_pairs(batches), np.empty(0, np.uint64)):
        starts = np.arange(len(block.keys)) * sampler.key_width
        keys = span_hashes(block.keys.ravel(), starts, starts + sampler.key_width)
        yield pa.record_batch(
            {"route": block.route.view(np.int64), "key": keys.view(np.int64)}
        )


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        texts = batch["text"].to_pylist()
        sizes = np.array([len(text) for text in texts], np.int64)
        flat_spans = batch["spans"].flatten()
        spans = np.empty(len(flat_spans), SPAN_DTYPE)
        counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
        spans["doc_id"] = row = np.repeat(np.arange(len(texts)), counts)
        spans["start"] = flat_spans.field("start").to_numpy()
        spans["end"] = np.minimum(flat_spans.field("end").to_numpy(), sizes[row])
        spans = merge_spans(spans[spans["start"] < spans["end"]])

        bounds = np.searchsorted(spans["doc_id"], np.arange(len(texts) + 1))
        starts = spans["start"].tolist()
        ends = spans["end"].tolist()
        for row in np.unique(spans["doc_id"]).tolist():
            span_slice, text = slice(bounds[row], bounds[row + 1]), texts[row]
            gaps = zip([0, *ends[span_slice]], [*starts[span_slice], len(text)])
            texts[row] = b"".join(text[start:end] for start, end in gaps)

        ranges = pa.record_batch(
            {"start": spans["start"], "end": spans["end"]}
        ).to_struct_array()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "removed": pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), ranges
                ),
                "kept": pa.array(texts, pa.binary()),
            }
        )
