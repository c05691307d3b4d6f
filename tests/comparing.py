"""Comparing tables as multisets of rows, allowing for rounding in doubles."""

import contextlib
import io
import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbline.queries import sql
from kerbline.sources.inputs import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables of a folder."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if table in statement:
                connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                    table
                )
        return connection.sql(statement).to_arrow_table()


def expected_rows(name: str, data_dir: str) -> pa.Table:
    return run_sql(sql.statement(name), data_dir)


def plan_of(rows: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as printed:
        rows.explain(mode)
    return printed.getvalue()


def metres_between(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Great-circle distance by way of the chord through the globe."""

    def on_unit_sphere(place: tuple[float, float]) -> tuple[float, float, float]:
        lat, lon = map(math.radians, place)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(math.dist(on_unit_sphere(a), on_unit_sphere(b)) / 2, 1))
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    wanted = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert not (found := differences(actual.toArrow(), wanted)), found


def differences(actual: pa.Table, expected: pa.Table) -> str:
    """What tells the two tables apart; empty if nothing does."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names}, expected {expected.column_names}"
    if mistyped := [
        (a, b) for a, b in zip(actual.schema, expected.schema) if _kind(a) != _kind(b)
    ]:
        return f"types differ: {mistyped}"
    got = _sorted_rows(actual)
    wanted = _sorted_rows(expected)
    unequal = [
        (a, b) for a, b in zip(got, wanted) if a != b and not all(map(_alike, a, b))
    ]
    if unequal or len(got) != len(wanted):
        return f"{len(got)} rows, expected {len(wanted)}; {len(unequal)} differ: {unequal[:2]}"
    return ""


def _kind(field: pa.Field) -> object:
    """A column's type, without the names and nullability of what is nested in it."""
    nested = [
        _kind(field.type.field(number)) for number in range(field.type.num_fields)
    ]
    return (field.type.id, nested) if nested else field.type


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Rows in an order that rounding cannot upset: by the exact columns first, then the doubles."""
    doubles = [
        i for i, field in enumerate(table.schema) if pa.types.is_floating(field.type)
    ]
    exact = [i for i in range(table.num_columns) if i not in doubles]

    def order(row: tuple):
        numbers = [(row[i] is None, _is_nan(row[i]), _or_zero(row[i])) for i in doubles]
        return repr([row[i] for i in exact]), numbers

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=order)


def _is_nan(value: float | None) -> bool:
    return value is not None and math.isnan(value)


def _or_zero(value: float | None) -> float:
    return 0.0 if value is None or math.isnan(value) else value


def _alike(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or _is_nan(a) and _is_nan(b)
        )
    return a == b
