"""Test helper for counting a job's table scans."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


@contextmanager
def scans_by_folder() -> Iterator[Counter]:
    """Count scans per directory in the query plans of the block's Parquet writes and collects.

    The yielded counter is populated only after the block exits.
    """
    original_write = DataFrameWriter.parquet
    original_collect = DataFrame.collect
    plans = []

    def record_plan(df: DataFrame) -> None:
        # ``DataFrame.explain`` prints to stdout, which would interleave plans of concurrent writes.
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        plans.append(explain(df._jdf.queryExecution(), "formatted"))

    def patched_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        record_plan(writer._df)
        original_write(writer, *args, **kwargs)

    def patched_collect(df: DataFrame) -> list:
        record_plan(df)
        return original_collect(df)

    scan_counts = Counter()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", patched_write)
        patch.setattr(DataFrame, "collect", patched_collect)
        yield scan_counts
    scan_counts.update(re.findall(r"Location: \w+ \[file:([^,\]]+)", "".join(plans)))
