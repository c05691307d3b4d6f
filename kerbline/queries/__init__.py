"""Built-in queries: functions that take ``(spark, data_dir)`` and read a directory of input tables.

A query that runs a job writes its tables to a new directory under ``spark.checkpoint.dir`` and
reads its result back from there. ``sql/`` defines the expected results in plain SQL.
"""
