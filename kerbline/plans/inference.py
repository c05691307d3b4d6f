"""Build dimensions with inferred schemas that cover every field in their feeds.

Arrays are stored as arrays of JSON strings, and objects as maps from key to JSON string. Columns
are named after their JSON keys. Spark column names are case-insensitive, so colliding or empty
names get trailing underscores; the original key is always kept in the column metadata.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StructField

from kerbline.functions import json_text
from kerbline.plans.steps import Counts, report, run_concurrently
from kerbline.sources.files import Location
from kerbline.sources.lake import DIMENSION_FEEDS, Silver
from kerbline.sources.scratch import scratch_tables

# A feed with more keys than this is encoding data in its keys and has no usable tabular schema.
MAX_FIELDS = 5000

_VALUE_TYPE_SQL = r"""CASE WHEN value = 'null' THEN NULL
    WHEN value RLIKE r'^-?\d+\z' AND try_cast(value AS BIGINT) IS NOT NULL THEN 'bigint'
    WHEN value IN ('true', 'false') THEN 'boolean' WHEN value LIKE '"%' THEN 'string'
    WHEN value LIKE '[%' THEN 'array' WHEN value LIKE '{%' THEN 'object' ELSE 'double' END"""


def build_inferred_dimensions(bronze_network: DataFrame, silver: Silver) -> Counts:
    """Atomically replace the three dimensions with their feeds' objects, one column per key."""
    spark = bronze_network.sparkSession
    members = when(
        json_text.is_object("raw_json"), json_text.object_members("raw_json")
    )
    raw_df = bronze_network.filter(col("feed").isin(*DIMENSION_FEEDS))
    with scratch_tables(
        spark
    ) as store, silver.inferred_dimensions.replacing() as folders:
        objects = store(raw_df.select("feed", members.alias("members")))
        types_by_feed = _infer_field_types(objects)
        steps = {
            feed: partial(
                _write_dimension,
                objects.filter(col("feed") == feed),
                types_by_feed[feed],
                folder,
            )
            for feed, folder in folders.items()
        }
        results = run_concurrently(spark, **steps)
    counts = {}
    for feed, (written_count, rejected_count) in results.items():
        counts |= {f"dim_{feed}": written_count, f"dim_{feed}_rejected": rejected_count}
    return report("inferred dimensions", counts)


def read_inferred_dimensions(silver: Silver) -> dict[str, DataFrame]:
    """Read the current version of the inferred dimensions, keyed by feed."""
    folders = silver.inferred_dimensions.current()
    return {
        feed: folder.spark.read.parquet(folder.path) for feed, folder in folders.items()
    }


def profile_dimension(dimension: DataFrame) -> DataFrame:
    """Return the type and the row, non-null and distinct counts of each dimension ``field``."""
    renamed_df = dimension.toDF(
        *(f"column_{index}" for index in range(len(dimension.columns)))
    )
    field_structs = [
        struct(
            lit(field.metadata["key"]).alias("field"),
            lit(field.metadata["json_type"]).alias("data_type"),
            _to_canonical_text(field).alias("value"),
        )
        for field in renamed_df.schema
        if field.metadata
    ]
    field_array = array(*field_structs).cast(
        "ARRAY<STRUCT<field STRING, data_type STRING, value STRING>>"
    )
    return (
        renamed_df.select(inline(field_array))
        .groupBy("field", "data_type")
        .agg(
            count("*").alias("row_count"),
            count("value").alias("filled"),
            count_distinct("value").alias("distinct_values"),
        )
    )


def _infer_field_types(objects: DataFrame) -> dict[str, dict[str, str]]:
    observed_fields = (
        objects.select("feed", explode("members"))
        .groupBy("feed", "key")
        .agg(expr(f"array_sort(collect_set({_VALUE_TYPE_SQL}))"))
        .take(MAX_FIELDS + 1)
    )
    if len(observed_fields) > MAX_FIELDS:
        raise ValueError(
            f"the network feeds send more than {MAX_FIELDS} different fields"
        )
    types_by_feed = {feed: {} for feed in DIMENSION_FEEDS}
    for feed, key, observed_types in sorted(observed_fields):
        is_compatible = len(observed_types) == 1 or observed_types == [
            "bigint",
            "double",
        ]
        types_by_feed[feed][key] = observed_types[-1] if is_compatible else "string"
    return types_by_feed


def _write_dimension(
    objects: DataFrame, field_types: dict[str, str], folder: Location
) -> tuple[int, int]:
    """Write the JSON objects and return the counts of written and rejected (non-object) rows."""
    raw_cols, typed_cols, used_names = [], [], {""}
    for index, (key, json_type) in enumerate(field_types.items()):
        name = key
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        raw_cols.append(try_element_at("members", lit(key)).alias(f"value_{index}"))
        metadata = {"key": key, "json_type": json_type}
        typed_cols.append(
            _cast_json_value(f"value_{index}", json_type).alias(name, metadata=metadata)
        )

    observation = Observation()
    observed_df = objects.observe(
        observation, count("members").alias("objects"), count("*").alias("rows")
    )
    # Parquet does not support an empty schema.
    typed_cols = typed_cols or [lit(None).cast("string").alias("no_fields")]
    dimension_df = (
        observed_df.filter("members IS NOT NULL").select(raw_cols).select(typed_cols)
    )
    dimension_df.write.parquet(folder.path, mode="overwrite")
    return (
        observation.get["objects"],
        observation.get["rows"] - observation.get["objects"],
    )


def _cast_json_value(value_col: str, json_type: str) -> Column:
    if json_type == "array":
        return json_text.array_elements(value_col)
    if json_type == "object":
        return when(col(value_col) != "null", json_text.object_members(value_col))
    return json_text.as_text(value_col).cast(json_type)


def _to_canonical_text(field: StructField) -> Column:
    """Serialize a field to a canonical string, normalizing JSON whitespace and key order."""
    normalize_sql = "coalesce(to_json(try_parse_json(text)), text)"
    sql_templates = {
        "double": "string({} + 0D)",
        "array": f"to_json(transform({{}}, text -> {normalize_sql}))",
        "object": f"to_json(array_sort(map_entries(transform_values({{}}, (_, text) -> {normalize_sql}))))",
    }
    return expr(
        sql_templates.get(field.metadata["json_type"], "string({})").format(field.name)
    )
