"""Helpers for grouping similar items into connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from kerbline.operators.joins import skew_safe_lookup

LINK_SCHEMA = "node BIGINT, neighbour BIGINT"


def spanning_forest(nodes: np.ndarray, neighbours: np.ndarray) -> pa.RecordBatch:
    """Reduce the input to at most one link per node, preserving its connected components.

    Tasks call this before shuffling links, so a clique of n nodes needs at most n rows.
    """
    ids, endpoints = np.unique(np.stack([nodes, neighbours]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    non_root = ids != ids[root]
    return pa.record_batch({"node": ids[non_root], "neighbour": ids[root][non_root]})


def map_to_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``node`` with its component id, leaving unmatched nodes unchanged."""
    joined = skew_safe_lookup(df, components, ["node"], "left")
    return joined.withColumn("node", coalesce("component", "node")).drop("component")
