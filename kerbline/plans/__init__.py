"""Batch jobs that write to the data lake.

Every job is safe to rerun after a failure, and both logs and returns its row counts.
"""
