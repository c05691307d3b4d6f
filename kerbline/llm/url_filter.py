"""Filter URLs against an arbitrarily large list of allow/block rules with a sort-merge range join.

Reversing the labels of ``www.example.com`` gives ``com.example.www.``, so a host and its subdomains
form one interval of the sorted keys, as do all paths with a common prefix. Any two such intervals
are either disjoint or nested, so a sweep over the sorted rules and URLs needs only a stack. The
first sweep finds the rule hosts matching each URL; the second finds the longest path match per host.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    split,
    struct,
    substring,
    translate,
    xxhash64,
)

from kerbline.llm.batches import (
    Batches,
    sample_by_hash,
    shuffle_partitions,
    stored_steps,
)
from kerbline.sources.scratch import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SAMPLE_PER_RANGE = 64
_MOST_SAMPLED = 200_000
_SPLITTER_BYTES = 256


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules such as ``("block", "example.com/en/")`` as a table of verdict, host and path."""
    parts = [(verdict, *rule.partition("/")) for verdict, rule in rules]
    rows = [
        {"verdict": v, "host": host, "path": slash + rest}
        for v, host, slash, rest in parts
    ]
    schema = pa.schema({name: pa.string() for name in ("verdict", "host", "path")})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each (``page_id``, ``url``) row.

    The host follows the first ``://``, with ASCII letters lowercased; the path ends at ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``. A rule (``verdict``, ``host``,
    ``path``) matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest rule takes precedence, with ties broken by the longer host, then ``block`` over
    ``allow``. If no rule matches, the verdict is ``default``.

    Rules without a host or verdict are ignored, and a null path is treated as empty. Each row is
    classified independently, so IDs may be null or duplicated.
    """
    url = coalesce(make_valid_utf8("url"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    rules = rules.filter("host <> '' AND verdict IS NOT NULL").select(
        _lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    with stored_steps(pages.sparkSession) as checkpoint:
        # Materialize so that row IDs stay stable across task retries.
        urls = checkpoint(
            pages.select(
                "page_id", _lower(host).alias("host"), path.alias("path")
            ).withColumn("row", monotonically_increasing_id())
        )
        rules = checkpoint(
            rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        )

        host_matches = prefix_join(
            urls.select(_host_key().alias("key"), struct("row", "path").alias("point")),
            rules.select(_host_key().alias("key"))
            .distinct()
            .withColumn("prefix", col("key")),
        )
        path_candidates = checkpoint(
            host_matches.select(
                "point.*", explode("prefixes").alias("host_key")
            ).select(_path_key(col("host_key")).alias("key"), col("row").alias("point"))
        )
        rule = concat("host", "path")
        priority = struct(length(rule), length("host"), rule.alias("rule"), "verdict")
        path_matches = prefix_join(
            path_candidates,
            rules.select(_path_key(_host_key()).alias("key"), priority.alias("prefix")),
        )
        best_matches = path_matches.groupBy(col("point").alias("row")).agg(
            F.max(element_at("prefixes", -1)).alias("winner")
        )
        verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
        classified = urls.join(best_matches, "row", "left")
        return materialize(
            classified.select("page_id", "host", "path", "winner.rule", verdict)
        )


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each ``point`` to all ``prefixes`` whose ``key`` is a prefix of its key, shortest first.

    ``points`` has a ``key`` and a ``point`` of any type, and is read twice. ``prefixes`` has
    distinct keys and a ``prefix``. Unmatched points are dropped. The key space is partitioned into
    ranges with balanced point counts, splitting hot keys if needed, and each prefix is replicated
    to every partition that its interval overlaps.
    """
    num_partitions = shuffle_partitions(points.sparkSession)
    key = col("key").cast("binary")
    points = points.select(key, xxhash64("point").alias("tie"), "point")
    truncated_keys = points.select(substring("key", 1, _SPLITTER_BYTES), "tie")
    sample = sample_by_hash(
        truncated_keys,
        min(num_partitions * _SAMPLE_PER_RANGE, _MOST_SAMPLED),
        xxhash64("tie"),
    )
    sorted_sample = sorted(zip(*sample.to_pydict().values()))
    boundaries = [
        sorted_sample[len(sorted_sample) * n // num_partitions]
        for n in range(1, num_partitions)
        if sorted_sample
    ]

    @arrow_udf("ARRAY<INT>")
    def get_partition_ids(keys: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        partition_ids = map(
            partial(_overlapping_ranges, boundaries),
            keys.to_pylist(),
            tiebreakers.to_pylist(),
        )
        return pa.array(list(partition_ids), pa.list_(pa.int32()))

    # Prefix rows have a null tiebreaker, so they sort before points with the same key.
    combined = points.unionByName(
        prefixes.select(key, "prefix"), allowMissingColumns=True
    )
    with_partition_ids = combined.withColumn(
        "range", explode(get_partition_ids("key", "tie"))
    )
    sorted_rows = with_partition_ids.repartitionById(
        num_partitions, "range"
    ).sortWithinPartitions("key", "tie")
    result = combined.select("point", array("prefix").alias("prefixes"))
    return sorted_rows.mapInArrow(_sweep, result.schema)


def _overlapping_ranges(
    boundaries: list[tuple[bytes, int]], key: bytes, tie: int | None
) -> list[int]:
    if tie is not None:
        return [bisect_right(boundaries, (key, tie))]
    # 0xFF never occurs in UTF-8, so appending it gives an upper bound for all keys with this prefix.
    first, last = (bisect_left(boundaries, (bound,)) for bound in (key, key + b"\xff"))
    return list(range(first, last + 1))


def _sweep(batches: Batches) -> Batches:
    """Match points to prefixes in one sorted partition, carrying active prefixes across batches."""
    active_prefixes: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*active_prefixes, batch])
        keys = batch["key"].to_pylist()
        is_prefix = batch["tie"].is_null().to_pylist()
        stack, point_indices, prefix_indices, offsets = [], [], [], [0]
        for row, key in enumerate(keys):
            while stack and not key.startswith(keys[stack[-1]]):
                stack.pop()
            if is_prefix[row]:
                stack.append(row)
            elif stack:
                point_indices.append(row)
                prefix_indices += stack
                offsets.append(len(prefix_indices))
        stack, point_indices, prefix_indices, offsets = (
            pa.array(indices, pa.int32())
            for indices in (stack, point_indices, prefix_indices, offsets)
        )
        active_prefixes = [batch.take(stack)]
        prefixes = pa.ListArray.from_arrays(
            offsets, batch["prefix"].take(prefix_indices)
        )
        yield pa.record_batch(
            {"point": batch["point"].take(point_indices), "prefixes": prefixes}
        )


def _lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _host_key() -> Column:
    return concat(array_join(reverse(split("host", r"\.")), "."), lit("."))


def _path_key(host_key: Column) -> Column:
    """Build a join key from host key and path, delimited by a slash since hosts never contain one."""
    return concat(host_key, lit("/"), "path")
