"""Exact order statistics for groups too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kerbline.functions.columns import exprs


def values_at_ranks(
    frequencies: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, str],
    bin_width: int,
) -> DataFrame:
    """Return each group's ``size`` and the values at the given ascending ranks.

    ``frequencies`` has one row per combination of non-null keys and integer ``value``, with its
    ``frequency``; it is scanned twice. ``ranks`` maps each output column to a SQL expression for a
    1-based rank in terms of ``size``.

    Spark's exact ``percentile`` holds all distinct values of a group in memory. This function uses
    a histogram to find the bin containing each rank and sorts only that bin, which has at most
    ``2 * bin_width`` rows.
    """
    binned = frequencies.withColumn("bin", expr(f"value DIV {bin_width}"))
    group_window = Window.partitionBy(*keys)
    target_bins = (
        binned.groupBy(*keys, "bin")
        .agg(F.sum("frequency").alias("in_bin"))
        .withColumns(
            {
                "size": F.sum("in_bin").over(group_window),
                "below": F.sum("in_bin").over(group_window.orderBy("bin"))
                - col("in_bin"),
            }
        )
        .filter(
            " OR ".join(
                f"({rank}) - below BETWEEN 1 AND in_bin" for rank in ranks.values()
            )
        )
    )
    bin_window = Window.partitionBy(*keys, "bin").orderBy("value")
    aggs = (
        f"min(value) FILTER (WHERE up_to >= {rank}) AS {name}"
        for name, rank in ranks.items()
    )
    return (
        binned.join(target_bins, [*keys, "bin"])
        .withColumn("up_to", col("below") + F.sum("frequency").over(bin_window))
        .groupBy(*keys, "size")
        .agg(*exprs(*aggs))
    )
