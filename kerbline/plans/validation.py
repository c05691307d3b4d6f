"""Split rows into accepted and rejected partitions in a single pass and a single commit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from kerbline.functions.columns import exprs
from kerbline.plans.steps import Counts, report
from kerbline.sources.lake import Silver
from kerbline.sources.tables import VersionedTable
from kerbline.transit import parsing, speed


def quarantine_pings(bronze_vehicles: DataFrame, silver: Silver) -> Counts:
    """Write valid pings as typed rows and quarantine the rest with their reason and raw JSON."""
    validated = parsing.with_quarantine_reason(parsing.parse_pings(bronze_vehicles))
    validated = validated.withColumn(
        "raw_json", expr("IF(reason IS NULL, NULL, raw_json)")
    )
    return _write_validation_results(
        validated, parsing.QUARANTINE_REASONS, silver.checked_pings
    )


def validate_readings(
    pings: DataFrame, silver: Silver, max_kmh: int = speed.MAX_KMH
) -> Counts:
    """Validate and write the speed fact rows, with a rejection reason for implausible ones."""
    validated = speed.with_rejection_reason(speed.speed_fact(pings), max_kmh)
    return _write_validation_results(
        validated, speed.REJECTION_REASONS, silver.checked_readings
    )


def read_accepted(table: VersionedTable) -> DataFrame:
    """Read the rows that passed validation."""
    return (
        table.read()
        .filter("outcome = 'accepted'")
        .drop("outcome", "reason", "raw_json")
    )


def read_rejected(table: VersionedTable) -> DataFrame:
    """Read the rows that failed validation, including the ``reason`` column."""
    return table.read().filter("outcome = 'rejected'").drop("outcome")


def _write_validation_results(
    validated: DataFrame, reasons: Sequence[str], table: VersionedTable
) -> Counts:
    observation = Observation()
    reason_counts = (f"count_if(reason = '{reason}') AS {reason}" for reason in reasons)
    labelled = validated.selectExpr(
        "*", "IF(reason IS NULL, 'accepted', 'rejected') AS outcome"
    )
    observed = labelled.observe(
        observation, *exprs("count_if(reason IS NULL) AS accepted", *reason_counts)
    )
    with table.replacing() as version:
        version.write(observed, "overwrite", partitionOverwriteMode="static")
    return report(table.name, observation.get)
