"""Reference DuckDB SQL for selected queries, used by the tests to compute expected results."""

from importlib.resources import files


def load_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
