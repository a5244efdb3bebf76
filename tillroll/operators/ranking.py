"""Distributed row numbering, ntiles and running totals that avoid a single-partition sort.

A plain window would move the whole table, or all rows of a hot key, to one task. These operators range-partition
the rows instead, process each partition independently, and apply an offset from the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    call_function,
    ceil,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    sqrt,
)

from tillroll.functions.money import money_sum, null_to_zero
from tillroll.operators.skew import get_shuffle_partitions
from tillroll.sources.scratch import materialize

Ordering = Sequence[Column | str]


def _sorted_slices(rows: DataFrame, order: Ordering) -> DataFrame:
    """Sort the rows and add ``_slice`` (the range partition id) and ``_row`` (consecutive within a partition).

    The result is materialized because Spark resamples the partition bounds on every evaluation. Using the source
    partition id as the last sort key lets a long run of identical rows span several partitions.
    """
    sorted_df = (
        rows.withColumn("_source", spark_partition_id())
        .orderBy(*order, "_source")
        .drop("_source")
    )
    return materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def add_row_number(
    rows: DataFrame, order: Ordering, name: str, start: Column | int = 1
) -> DataFrame:
    """Add a column that numbers the rows in the given order, without gaps or ties."""
    sorted_df = _sorted_slices(rows, order)
    partition_stats = sorted_df.groupBy("_slice").agg(
        count("*").alias("size"), F.min("_row").alias("first_row")
    )
    offset = (
        F.sum("size").over(Window.orderBy("_slice"))
        - F.col("size")
        - F.col("first_row")
    )
    partition_offsets = partition_stats.select("_slice", offset.alias("_shift"))
    row_number = F.col("_row") + F.col("_shift") + start
    with_offsets = sorted_df.join(broadcast(partition_offsets), "_slice")
    return with_offsets.withColumn(name, row_number).drop("_slice", "_row", "_shift")


def ntile_totals(
    rows: DataFrame, amount: str, num_groups: int, descending: bool = False
) -> DataFrame:
    """Aggregate rows into ntiles by ``amount``. Group sizes differ by at most one, larger groups first.

    Returns one row per 1-based ``group`` with its count (``rows``) and ``total``, ``lowest`` and ``highest`` amount.
    Only distinct amounts are sorted; the count of an amount that spans a boundary is split between groups.
    """
    counts = rows.groupBy(F.col(amount).alias("amount")).agg(count("*").alias("rows"))
    # Wide decimals sort slowly. Casting to double preserves their order, so the exact value only breaks ties.
    order = [
        (desc if descending else asc)(col)
        for col in (F.col("amount").cast("double"), "amount")
    ]
    cumulative = running_total(
        counts.withColumn("all", lit(0)), "all", order, "rows", "last"
    )
    total_rows = cumulative.agg(F.sum("rows")).scalar()

    def count_rows_through(group: Column) -> Column:
        return group * call_function("div", total_rows, lit(num_groups)) + least(
            group, total_rows % num_groups
        )

    group = F.col("group")
    preceding_rows = F.col("last") - F.col("rows")
    overlap = least("last", count_rows_through(group)) - greatest(
        preceding_rows, count_rows_through(group - 1)
    )
    overlaps = cumulative.withColumn(
        "group", explode(sequence(lit(1), lit(num_groups)))
    ).withColumn("rows", overlap)
    return (
        overlaps.filter(F.col("rows") > 0)
        .groupBy("group")
        .agg(
            F.sum("rows").alias("rows"),
            money_sum(F.col("amount") * F.col("rows")).alias("total"),
            F.min("amount").alias("lowest"),
            F.max("amount").alias("highest"),
        )
    )


def running_total(
    rows: DataFrame, key: str, order: Ordering, value: Column | str, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, including the current row. Keys and values must not be null."""
    sorted_df = _sorted_slices(rows, [key, *order])
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first key can start in an earlier partition, so there is at most one offset per partition.
    partition_offsets = (
        sorted_df.groupBy("_slice", key)
        .agg(F.sum(value).alias("subtotal"))
        .select(
            "_slice", key, F.sum("subtotal").over(preceding_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy("_slice", key)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = (F.sum(value).over(running_window) + null_to_zero("_carried")).alias(name)
    return sorted_df.join(broadcast(partition_offsets), ["_slice", key], "left").select(
        *rows.columns, total
    )


def expand_ranges(
    ranges: DataFrame, start_col: str, end_col: str, name: str
) -> DataFrame:
    """Explode each row into one row per integer from ``start_col`` to ``end_col``, inclusive.

    A range of length n is split into chunks of about sqrt(n), which bounds array sizes and distributes
    long ranges across tasks.
    """
    chunk_size = ceil(sqrt(F.col(end_col) - F.col(start_col) + 1))
    chunks = ranges.withColumn(
        "_from", explode(sequence(start_col, end_col, chunk_size))
    )
    num_partitions = get_shuffle_partitions(ranges.sparkSession)
    chunk_values = sequence(
        "_from", least(F.col("_from") + chunk_size - 1, F.col(end_col))
    )
    return (
        chunks.repartition(num_partitions, "_from")
        .withColumn(name, explode(chunk_values))
        .drop("_from")
    )
