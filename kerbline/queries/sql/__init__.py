"""Reference implementations of the queries in plain DuckDB SQL.

The statements share no logic with the Spark code and are not written to scale; the tests compare the
two. A file may read the input tables and the results of the files named in its ``-- uses:`` line.
"""

import re
from importlib.resources import files


def names() -> set[str]:
    """Return the names of all SQL statements, both queries and their shared steps."""
    file_names = (file.name for file in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}


def build_statement(name: str) -> str:
    """Build a self-contained statement from the named file, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql})" for step, sql in _load_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_steps(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    steps: dict[str, str] = {}
    for dependency in " ".join(
        re.findall(r"^-- uses: (.*)", sql, re.MULTILINE)
    ).split():
        steps |= _load_steps(dependency)
    # A {name} placeholder inlines that statement as a subquery, which runs against any tables
    # this file defines before it.
    return steps | {
        name: re.sub(
            r"\{([a-z_]+)\}", lambda match: f"({build_statement(match[1])})", sql
        )
    }
