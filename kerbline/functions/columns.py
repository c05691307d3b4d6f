"""Small general-purpose column helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``agg``, which has no ``selectExpr`` counterpart."""
    return [expr(expression) for expression in expressions]


def evaluate_once(column: Column) -> Column:
    """Evaluate ``column`` once per row, regardless of how it is used downstream.

    Predicate pushdown inlines a projected expression into every filter that references it, which
    doubles the parsing cost. Generators are never inlined, and exploding a single-element array
    preserves every row.
    """
    return explode(array(column))


def sort_key(column_names: Sequence[str]) -> Column:
    """Build a struct that sorts by the given columns in order, with nulls last.

    ``min(sort_key(...))`` selects a group's first row and, unlike a window, aggregates map-side.
    """
    fields = ", ".join(f"{name} IS NULL AS no_{name}, {name}" for name in column_names)
    return expr(f"struct({fields})")
