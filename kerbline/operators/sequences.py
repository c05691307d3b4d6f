"""Ordered time series operations that avoid processing an entire series in one task.

A window partitioned by vehicle or route alone sorts that key's entire history in a single task.
These operators split each series into hourly buckets (the ``slice`` column), process the buckets in
parallel, and then combine them with a window over at most two boundary rows per bucket. Results
match those of an unbucketed window. Keys may be null; timestamps may not.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    collect_set,
    expr,
    isnull,
    lag,
    lead,
    lit,
    spark_partition_id,
)

from kerbline.functions.clock import time_bucket
from kerbline.functions.columns import sort_key
from kerbline.operators.joins import null_safe_join
from kerbline.sources.scratch import materialize

# Ratio of bucket length to time margin. At 16, one row in eight is copied to an adjacent bucket.
_MARGINS_PER_SLICE = 16


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the key and ``order`` columns of each key's first row by ``order``, nulls last."""
    first_df = df.groupBy(*keys).agg(F.min(sort_key(order)).alias("smallest"))
    return first_df.selectExpr(*keys, *(f"smallest.{name}" for name in order))


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return each key's last row by ``order``, with all columns. Uses map-side aggregation."""
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    last_row = expr(
        f"max_by(struct({value_cols}), struct({', '.join(order)})) AS greatest"
    )
    return df.groupBy(*keys).agg(last_row).selectExpr(*keys, "greatest.*")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    carry: Sequence[str],
    ties: Sequence[str] = (),
    skewed_buckets: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous``: the ``carry`` columns of the key's preceding row, null for its first row.

    Rows are ordered by ``time_col``, then by ``ties`` with nulls last; this must be a total order.
    Buckets listed in ``skewed_buckets``, by keys and ``slice``, are range-partitioned in that order.
    """
    order = [asc_nulls_last(name) for name in (time_col, *ties)]
    bucket_window = Window.partitionBy("slice", "part", *keys).orderBy(*order)
    series_window = Window.partitionBy(*keys).orderBy(*order)
    lag_expr = expr(f"lag(struct({', '.join(carry)}))")

    bucketed_df = df.withColumns({"slice": time_bucket(time_col), "part": lit(0)})
    if skewed_buckets is not None and not skewed_buckets.isEmpty():
        skewed_df, unskewed_df = (
            null_safe_join(bucketed_df, skewed_buckets, [*keys, "slice"], how)
            for how in ("semi", "anti")
        )
        # Materialize because range boundaries are sampled and must be the same on every read.
        ranged_df = skewed_df.repartitionByRange(*keys, *order).withColumn(
            "part", spark_partition_id()
        )
        bucketed_df = unskewed_df.union(materialize(ranged_df))
    lagged_df = bucketed_df.withColumns(
        {
            "previous": lag_expr.over(bucket_window),
            "next_time": lead(time_col).over(bucket_window),
        }
    )
    first_rows_df = (
        lagged_df.filter("previous IS NULL OR next_time IS NULL")
        .withColumn("across_slices", lag_expr.over(series_window))
        .filter("previous IS NULL")
        .selectExpr(*df.columns, "across_slices AS previous")
    )
    return (
        lagged_df.filter("previous IS NOT NULL")
        .select(first_rows_df.columns)
        .union(first_rows_df)
    )


def with_margins(
    df: DataFrame, keys: Sequence[str], time_col: str, reach: int | timedelta
) -> DataFrame:
    """Add ``slice`` and pad each bucket with copies of the rows within ``reach`` on either side.

    Copies are flagged ``is_margin``. For all other rows, a window partitioned by keys and ``slice``
    gives the same result as one over the full series, provided its frame stays within ``reach``.
    Timestamps must be unique per key.

    ``reach`` is a row count or a positive duration. With a duration, each row's buckets are derived
    from its timestamp alone, so no sort or shuffle is needed.
    """
    if isinstance(reach, timedelta):
        margin_seconds = math.ceil(reach.total_seconds())
        bucket_seconds = margin_seconds * _MARGINS_PER_SLICE
        first, current, last = (
            f"(second_no + {offset}) DIV {bucket_seconds}"
            for offset in (-margin_seconds, 0, margin_seconds)
        )
        return (
            df.withColumn("second_no", time_bucket(time_col, seconds=1))
            .withColumn("reached", expr(f"explode(sequence({first}, {last}))"))
            .selectExpr(
                *df.columns, "reached AS slice", f"reached <> {current} AS is_margin"
            )
        )

    bucket_window = Window.partitionBy("slice", *keys).orderBy(time_col)
    first, last = (
        isnull(offset_fn(time_col, reach).over(bucket_window))
        for offset_fn in (lag, lead)
    )
    bucketed_df = df.withColumn("slice", time_bucket(time_col)).repartition(
        "slice", *keys
    )
    margin_window = (
        Window.partitionBy(*keys).orderBy(time_col).rowsBetween(-reach, reach)
    )
    margins_df = (
        bucketed_df.withColumn("is_margin", first | last)
        .filter("is_margin")
        .withColumn("reached", collect_set("slice").over(margin_window))
        .withColumn("slice", expr("explode(array_remove(reached, slice))"))
    )
    return bucketed_df.withColumn("is_margin", lit(False)).unionByName(
        margins_df.drop("reached")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    amount: Column,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_total``: the cumulative sum of ``amount`` per key, including the current row.

    An amount of 1 yields row numbers. ``df`` is read twice.
    """
    bucketed_df = df.withColumns(
        {"slice": time_bucket(time_col), "amount": amount.cast("bigint")}
    )
    prior_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # One offset row per bucket holds the total of prior buckets. Its null timestamp sorts first.
    offsets_df = (
        bucketed_df.groupBy("slice", *keys)
        .agg(F.sum("amount").alias("amount"))
        .withColumn("amount", F.sum("amount").over(prior_buckets_window))
    )
    cumulative_window = (
        Window.partitionBy("slice", *keys)
        .orderBy(time_col, *map(asc_nulls_last, ties))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumn("running_total", F.sum("amount").over(cumulative_window))
        .filter(f"{time_col} IS NOT NULL")
        .drop("slice", "amount")
    )
