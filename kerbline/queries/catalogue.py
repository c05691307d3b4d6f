"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbline.queries import (
    arrivals,
    fleet,
    ingest,
    layers,
    learning,
    serving,
    sites,
    speeds,
    streams,
    timetables,
)

_MODULES = (
    ingest,
    layers,
    speeds,
    arrivals,
    timetables,
    fleet,
    serving,
    sites,
    streams,
    learning,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
