"""Join helpers."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from kerbline.sources.scratch import materialize

# Salted keys are hash-partitioned and may collide, so keep each well below a task's share of rows.
_SALTS_PER_TASK = 4


def stored_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables of ``df``, or a very large value if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def broadcast_if_small(df: DataFrame, growth: int) -> DataFrame:
    """Ask for a broadcast only if ``rows`` fits ``spark.sql.autoBroadcastJoinThreshold``.

    ``growth`` bounds how many times larger ``rows`` is than the tables it is read from. The planner
    takes the size of a join for the product of its inputs, so left alone it would shuffle the big
    side before it finds out. Beyond the threshold, the join is an ordinary shuffled one.
    """
    return broadcast(df) if fits_broadcast(df, growth) else df


def fits_broadcast(df: DataFrame, growth: int = 1) -> bool:
    """Check if ``growth`` times the stored size of ``df`` is within the broadcast threshold."""
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    threshold = int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
    return stored_bytes(df) * growth <= threshold


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, but with null-safe equality on the join keys."""
    aliases = {key: f"right_{uuid.uuid4().hex}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skew_safe_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread: str = "*",
) -> DataFrame:
    """Perform an inner or left ``null_safe_join`` that tolerates heavily skewed keys in ``df``.

    ``lookup`` must be materialized, and is broadcast if it fits within
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise, keys are counted first to find hot keys.
    Their rows are salted by hashing the ``spread`` column (all columns by default), and the
    matching ``lookup`` rows are replicated for each salt. Salts are deterministic, so a retried
    task sends each row to the same partition.
    """
    if fits_broadcast(lookup):
        return null_safe_join(df, broadcast(lookup), keys, how)

    hash_col, n_salts_col, salt_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("hashed", "salts", "salt")
    )
    n_buckets = _SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = df.groupBy(xxhash64(*keys).alias(hash_col)).count()
    bucket_size = counts.select(ceil(F.sum("count") / n_buckets)).scalar()
    salt_counts = counts.select(
        hash_col, ceil(col("count") / bucket_size).alias(n_salts_col)
    )
    # Fewer than ``n_buckets`` keys can exceed ``bucket_size``, which bounds the broadcast size.
    hot_keys = broadcast(
        materialize(salt_counts.filter(col(n_salts_col) > 1).hint("rebalance"))
    )

    def add_salt(side: DataFrame, salt_expr: Column) -> DataFrame:
        key_hash = xxhash64(
            *(col(key).try_cast(df.schema[key].dataType) for key in keys)
        )
        joined = side.join(hot_keys, key_hash == col(hash_col), "left")
        return joined.withColumn(salt_col, salt_expr).drop(hash_col, n_salts_col)

    n_salts = coalesce(n_salts_col, lit(1))
    salted_df = add_salt(df, pmod(xxhash64(spread), n_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return null_safe_join(salted_df, replicated_lookup, [*keys, salt_col], how).drop(
        salt_col
    )


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, using null-safe equality."""
    return null_safe_join(left, right.selectExpr(*keys), keys, "left_anti")
