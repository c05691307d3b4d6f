"""Mix sources to target weights by capped water-filling, using only built-in Spark functions."""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from kerbline.functions.columns import exprs
from kerbline.llm.batches import Materializer, stored_steps
from kerbline.operators.joins import null_safe_join, skew_safe_lookup
from kerbline.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

# Target number of documents per hash slice, and maximum number of slices per source.
_SLICE_DOCUMENTS, _MOST_SLICES = 256, 1 << 20


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weights:
    """Assign weights by source name, defaulting to ``others`` for unlisted and null sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = lit(float(others))
        for name, value in weights.items():
            weight = when(col("source") == name, float(value)).otherwise(weight)
        return sources.withColumn("weight", weight)

    return add_weights


def repeating_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        sort_key = asc_nulls_last("source")
        # Number rows per range partition, since there may be as many sources as there are websites.
        partitioned = sources.repartitionByRange(sort_key).withColumn(
            "range", spark_partition_id()
        )
        partitioned = materialize(partitioned)
        offset = F.sum("count").over(Window.orderBy("range")) - col("count")
        offsets = (
            partitioned.groupBy("range")
            .count()
            .select("range", offset.alias("earlier"))
        )
        window = Window.partitionBy("range").orderBy(sort_key)
        row_num = col("earlier") + row_number().over(window)
        weight = lit([float(value) for value in cycle])[
            ((row_num - 1) % len(cycle)).cast("int")
        ]
        return partitioned.join(offsets, "range").select(
            *sources.columns, weight.alias("weight")
        )

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """Allocates ``budget`` times the corpus size across sources in proportion to ``weights``.

    Each source is capped at ``max_epochs`` times its size. Any excess is redistributed to the
    other sources by weight, until none exceeds its cap or all have reached it.

    Every document in a source is included once per full epoch. For the fractional epoch, documents
    are selected greedily in an order determined by ``seed``, skipping those that no longer fit.
    The result is deterministic, and a source misses its target by at most half a small document.

    A null source is treated like any other. Null sizes and null or negative weights count as 0.
    Every row counts as a document. Within a source, rows with the same id are sampled together,
    as are rows with a null id and the same size.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def plan(self, docs: DataFrame, size: Column) -> DataFrame:
        """Return each row's id, source, ``size`` and ``repeats``, with source size and target."""
        sizes = self._sizes(docs, size)
        with_quotas = skew_safe_lookup(
            sizes, self._quotas(sizes), ["source"], spread="draw"
        )
        repeats = _repeat_count(col("quota"), col("draw")).alias("repeats")
        return with_quotas.select(
            "doc_id", "source", "size", "quota.source_size", "quota.target", repeats
        )

    def apply(self, docs: DataFrame, size: Column) -> DataFrame:
        """Resample ``docs``, repeating or dropping rows to match the mixture."""
        quota_col, hash_col = (
            f"{name}_{uuid.uuid4().hex}" for name in ("quota", "draw")
        )
        quotas = self._quotas(self._sizes(docs, size)).withColumnRenamed(
            "quota", quota_col
        )
        hashed = docs.withColumn(hash_col, self._draw(_non_negative_size(size)))
        with_quotas = skew_safe_lookup(hashed, quotas, ["source"], spread=hash_col)
        copies = array_repeat(
            lit(0), _repeat_count(col(quota_col), col(hash_col)).cast("int")
        )
        return with_quotas.withColumn(quota_col, explode(copies)).drop(
            quota_col, hash_col
        )

    def _draw(self, size: Column) -> Column:
        return xxhash64(lit(self.seed), "doc_id", when(isnull("doc_id"), size))

    def _sizes(self, docs: DataFrame, size: Column) -> DataFrame:
        sizes = materialize(
            docs.select("doc_id", "source", _non_negative_size(size).alias("size"))
        )
        return sizes.withColumn("draw", self._draw(col("size")))

    def _quotas(self, sizes: DataFrame) -> DataFrame:
        """Compute the per-source ``quota`` struct that determines each document's repeat count."""
        with stored_steps(sizes.sparkSession) as store:
            slices = (
                f"least(ceil(count(*) / {_SLICE_DOCUMENTS}), {_MOST_SLICES}) AS slices"
            )
            sources = sizes.groupBy("source").agg(
                *exprs("sum(size) AS source_size", slices)
            )
            weighted = self.weights(store(sources))
            weighted = store(
                weighted.withColumn("weight", greatest("weight", lit(0.0)))
            )
            full_epochs = "IF(source_size > 0, floor(target / source_size), 0L)"
            targets = self._water_filled(weighted).selectExpr(
                "*",
                f"{full_epochs} AS whole",
                f"target - {full_epochs} * source_size AS remainder",
            )
            cutoffs = _cutoff_slices(sizes, targets.filter("remainder > 0"), store)
            quota = "struct(source_size, target, whole, slices, last_slice, chosen) AS quota"
            quotas = null_safe_join(targets, cutoffs, ["source"], "left")
            return materialize(quotas.selectExpr("source", quota).hint("rebalance"))

    def _water_filled(self, sources: DataFrame) -> DataFrame:
        """Set targets by raising the level (size per unit weight) until no new source is capped."""
        cap = col("source_size") * float(self.max_epochs)
        weight = col("weight")
        level, n_capped = 0.0, None
        while math.isfinite(level):
            is_capped = (weight > 0) & (weight * level >= cap)
            totals = sources.agg(
                (F.sum("source_size") * float(self.budget)).alias("wanted"),
                count_if(is_capped).alias("n_full"),
                F.sum(when(is_capped, cap).otherwise(0.0)).alias("given"),
                F.sum(when(~is_capped, weight)).alias("open_weight"),
            ).first()
            if totals.n_full == n_capped:
                break
            n_capped = totals.n_full
            if totals.open_weight:
                level = max(level, (totals.wanted - totals.given) / totals.open_weight)
            else:
                level = math.inf
        target = when(weight > 0, least(cap, weight * level)).otherwise(0.0)
        return sources.withColumn("target", target)


def _non_negative_size(size: Column) -> Column:
    return greatest(size.cast("long"), lit(0))


def _cutoff_slices(
    sizes: DataFrame, targets: DataFrame, store: Materializer
) -> DataFrame:
    """Find the slice where each source's fractional epoch ends, and the hashes selected in it.

    Earlier slices are included in full, so sorting slice totals avoids sorting a source's rows.
    """
    sliced = skew_safe_lookup(sizes, targets, ["source"], spread="draw").selectExpr(
        "source", "remainder", "draw", "size", "pmod(draw, slices) AS slice"
    )
    preceding_size = "sum(held) OVER (PARTITION BY source ORDER BY slice) - held"
    cutoffs = store(
        sliced.groupBy("source", "remainder", "slice")
        .agg(F.sum("size").alias("held"))
        .selectExpr(
            "source", "slice", "held", f"remainder - ({preceding_size}) AS room"
        )
        .filter("room > 0 AND room <= held")
    )
    cutoff_docs = (
        null_safe_join(sliced, cutoffs, ["source", "slice"])
        .groupBy("source", "slice", "room", "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy("source", "slice", "room")
        .agg(expr("array_sort(collect_list(struct(draw, size))) AS documents"))
    )
    # Greedily select documents that fit, then add the smallest skipped one if it reduces the error.
    selection_expr = """aggregate(
        documents,
        named_struct('room', room, 'taken', CAST(array() AS ARRAY<BIGINT>),
                     'spare', CAST(NULL AS STRUCT<size: BIGINT, draw: BIGINT>)),
        (state, doc) -> IF(
            doc.size <= state.room,
            named_struct('room', state.room - doc.size,
                         'taken', array_append(state.taken, doc.draw), 'spare', state.spare),
            named_struct('room', state.room, 'taken', state.taken, 'spare',
                         least(state.spare, named_struct('size', doc.size, 'draw', doc.draw)))),
        state -> IF(state.spare.size < 2 * state.room,
                    array_append(state.taken, state.spare.draw), state.taken))"""
    return cutoff_docs.selectExpr(
        "source", "slice AS last_slice", f"{selection_expr} AS chosen"
    )


def _repeat_count(quota: Column, doc_hash: Column) -> Column:
    doc_slice = pmod(doc_hash, quota.slices)
    has_extra_copy = when(
        doc_slice == quota.last_slice, array_contains(quota.chosen, doc_hash)
    )
    has_extra_copy = has_extra_copy.otherwise(doc_slice < quota.last_slice)
    return quota.whole + coalesce(has_extra_copy.cast("long"), lit(0))
