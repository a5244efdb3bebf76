"""Helpers for multi-step jobs: data quality checks and concurrent execution of independent steps."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_STEPS = 8


class DataQualityError(RuntimeError):
    """Raised when a job's output fails a data quality check."""


def expect_equal(description: str, actual: object, expected: object) -> None:
    """Raise :class:`DataQualityError` if ``actual`` does not equal ``expected``."""
    if actual != expected:
        raise DataQualityError(f"{description}: found {actual}, expected {expected}")


def expect_empty(description: str, invalid_df: DataFrame) -> None:
    """Raise :class:`DataQualityError` with a few sample rows if ``invalid_df`` is not empty."""
    sample_rows = invalid_df.take(3)
    if sample_rows:
        raise DataQualityError(
            f"{description}, such as {[row.asDict() for row in sample_rows]}"
        )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to improve executor utilization.

    Results are returned in input order. If a step fails, the others finish before its error is raised.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [pool.submit(inherit_job_group(step)) for step in steps]
    return [future.result() for future in futures]
