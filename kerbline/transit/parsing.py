"""Parsing of bronze JSON into typed columns, record validation and schema drift detection."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, inline, when
from pyspark.sql.types import DoubleType, StructType

from kerbline.functions import geo, json_text
from kerbline.functions.clock import parse_timestamp
from kerbline.functions.columns import evaluate_once
from kerbline.sources.inputs import SCHEMAS
from kerbline.sources.scratch import materialize

VEHICLE_FIELDS = (
    "id BIGINT, route_id BIGINT, trip_id STRING, latitude DOUBLE, longitude DOUBLE, speed INT,"
    " timestamp STRING"
)
QUARANTINE_REASONS = (
    "not_object",
    "no_vehicle",
    "bad_time",
    "future_time",
    "bad_position",
)


def with_parsed_fields(df: DataFrame, schema: str) -> DataFrame:
    """Parse ``raw_json`` with ``schema`` and prepend the typed fields and an ``is_object`` flag."""
    field_exprs = [
        # Numbers that overflow a double are parsed as infinity, so replace them with null.
        (
            f"IF(abs(parsed.{field.name}) < double('inf'), parsed.{field.name}, NULL) AS {field.name}"
            if field.dataType == DoubleType()
            else f"parsed.{field.name}"
        )
        for field in StructType.fromDDL(schema)
    ]
    parsed = df.withColumn(
        "parsed", evaluate_once(json_text.object_fields("raw_json", schema))
    )
    return parsed.selectExpr(
        *field_exprs, "parsed IS NOT NULL AS is_object", *df.columns
    )


def parse_pings(bronze_vehicles: DataFrame) -> DataFrame:
    """Parse each bronze row into a typed ping. Anything but a JSON object yields null fields.

    The ``poll_id`` and ``position`` columns are preserved if present.
    """
    lineage_cols = (
        name for name in ("poll_id", "position") if name in bronze_vehicles.columns
    )
    raw_pings = bronze_vehicles.select(
        "raw_json", "ingest_ts", "ingest_date", *lineage_cols
    )
    return with_parsed_fields(raw_pings, VEHICLE_FIELDS).withColumnRenamed(
        "timestamp", "ping_time"
    )


def parse_network_feed(bronze_network: DataFrame, feed: str) -> DataFrame:
    """Filter bronze rows to one network feed and parse them with that feed's schema."""
    return with_parsed_fields(bronze_network.filter(col("feed") == feed), SCHEMAS[feed])


def filter_ingest_window(
    bronze: DataFrame, run_date: date, lookback_days: int = 1
) -> DataFrame:
    """Filter to the ingest partitions of the ``lookback_days`` before ``run_date`` (exclusive)."""
    start_date = run_date - timedelta(lookback_days)
    end_date = run_date - timedelta(1)
    return bronze.filter(col("ingest_date").between(start_date, end_date))


def with_quarantine_reason(pings: DataFrame) -> DataFrame:
    """Add ``reason``, the first validation rule each parsed ping fails, or null if it is valid."""
    event_time = parse_timestamp("ping_time")
    reason = (
        when(expr("NOT is_object"), "not_object")
        .when(expr("id IS NULL"), "no_vehicle")
        .when(event_time.isNull(), "bad_time")
        .when(event_time > col("ingest_ts"), "future_time")
        .when(~geo.is_valid(geo.VEHICLE), "bad_position")
    )
    return pings.withColumn("reason", reason)


def schema_drift(bronze_vehicles: DataFrame) -> DataFrame:
    """Report the share of each top-level field and JSON type per ingest date, flagging new ones.

    Payloads are grouped with their values masked, so only the distinct structures are parsed.
    """
    # Also count every object under a null field to get the daily total in the same pass.
    total_sentinel = expr(
        "array(struct(string(NULL) AS field, string(NULL) AS json_type))"
    )
    fields = concat(json_text.field_types("outline"), total_sentinel)
    field_counts = materialize(
        bronze_vehicles.groupBy(
            "ingest_date", json_text.mask_values("raw_json").alias("outline")
        )
        .count()
        .select(
            "ingest_date", "count", inline(when(json_text.is_object("outline"), fields))
        )
        .groupBy("ingest_date", "field", "json_type")
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "since", F.min("ingest_date").over(Window.partitionBy("field", "json_type"))
        )
    )
    daily_totals = field_counts.filter("field IS NULL").selectExpr(
        "ingest_date", "row_count AS objects", "since AS first_date"
    )
    return (
        field_counts.filter("field IS NOT NULL")
        .join(daily_totals, "ingest_date")
        .withColumn(
            "is_declared", col("field").isin(StructType.fromDDL(VEHICLE_FIELDS).names)
        )
        .selectExpr(
            "ingest_date",
            "field",
            "json_type",
            "row_count",
            "row_count / objects AS share",
            "is_declared",
            "ingest_date = since AND since > first_date AS is_new",
        )
    )
