"""Helpers for running a job's independent writes concurrently and logging row counts."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Counts = dict[str, int]
Result = TypeVar("Result")

log = logging.getLogger("kerbline")


def run_concurrently(
    spark: SparkSession, **steps: Callable[[], Result]
) -> dict[str, Result]:
    """Run the steps concurrently, so that a small write does not leave the cluster idle.

    Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}


def report(job: str, counts: Counts) -> Counts:
    """Log a job's row counts and return them unchanged."""
    log.info(
        "%s: %s", job, ", ".join(f"{name}={count}" for name, count in counts.items())
    )
    return counts
