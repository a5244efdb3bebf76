"""Partition sizing for per-key operations, so that task size stays bounded as the input grows.

Spark sizes a shuffle by a fixed partition count and by compressed bytes. Narrow rows of ids use many times that
much memory in a hash table or a sort, so steps that hold an entry for nearly every row are sized by row count instead.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tillroll.operators.skew import estimated_bytes, find_hot_key_hashes

# Approximate maximum number of rows that one task aggregates or sorts.
TASK_ROWS = 500_000


def _row_count(rows: DataFrame) -> int:
    """Return the row count, using plan statistics to avoid a Spark job when the DataFrame is cached."""
    plan_row_count = rows._jdf.queryExecution().optimizedPlan().stats().rowCount()
    return (
        int(plan_row_count.get())
        if rows.is_cached and plan_row_count.isDefined()
        else rows.count()
    )


def task_count(*tables: DataFrame, fan_out: int = 1) -> int:
    """Return the number of tasks needed for ``tables`` if each input row produces ``fan_out`` rows.

    Counts the rows unless the estimated input size is tiny.
    """
    if sum(map(estimated_bytes, tables)) * fan_out <= TASK_ROWS:
        return 1
    num_tasks = -(-sum(map(_row_count, tables)) * fan_out // TASK_ROWS)
    return (
        max(num_tasks, tables[0].sparkSession.sparkContext.defaultParallelism)
        if num_tasks > 1
        else 1
    )


def repartition_by_key(rows: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Repartition by ``key`` with an explicit count that Spark will not coalesce. No-op if one partition is enough."""
    return rows.repartition(num_partitions, key) if num_partitions > 1 else rows


def reduce_by_key(
    rows: DataFrame,
    key: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``reduce_fn`` over partitions of bounded size. It must process each value of ``key`` independently.

    Rows are repartitioned first, so all aggregations and windows on the key share one shuffle. The few hot
    keys are reduced separately, so that Spark can partially aggregate them before the shuffle.
    """
    num_partitions = num_partitions or task_count(rows)
    hot_key_hashes = (
        find_hot_key_hashes(rows.select(key), key) if num_partitions > 1 else []
    )
    if not hot_key_hashes:
        return reduce_fn(repartition_by_key(rows, key, num_partitions))
    is_hot = xxhash64(key).isin(hot_key_hashes)
    return reduce_fn(
        repartition_by_key(rows.filter(~is_hot), key, num_partitions)
    ).unionByName(reduce_fn(rows.filter(is_hot)))
