"""Date spines and time series alignment.

A series has one row per day or month. Its size is bounded by the date range regardless of order volume, so
it is safe to broadcast or to sort in a single task.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import add_months, broadcast, col, date_add, lit, month, year

from tillroll.functions.money import null_to_zero


def unpartitioned_window() -> WindowSpec:
    """Return a window over all rows, for use on a time series or another fixed-size result."""
    return Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def month_spine(spark: SparkSession, start: date, num_months: int) -> DataFrame:
    """Generate ``month_start`` and a 1-based ``month_no`` for consecutive months from the month of ``start``."""
    offset = col("id").cast("int")
    month_start = add_months(lit(start.replace(day=1)), offset).alias("month_start")
    return spark.range(num_months, numPartitions=1).select(
        month_start, (offset + 1).alias("month_no")
    )


def day_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Generate one ``order_date`` row per day from ``start`` to ``end``, inclusive."""
    order_date = date_add(lit(start), col("id").cast("int")).alias("order_date")
    return spark.range((end - start).days + 1, numPartitions=1).select(order_date)


def _fill_from_spine(spine: DataFrame, series: DataFrame, join_key: str) -> DataFrame:
    measures = {
        name: null_to_zero(name).cast(dtype)
        for name, dtype in series.dtypes
        if name != join_key
    }
    return spine.join(broadcast(series), join_key, "left").withColumns(measures)


def fill_missing_months(
    monthly_df: DataFrame, start: date, num_months: int
) -> DataFrame:
    """Align a monthly series to exactly the given months, numbered from 1, and zero-fill missing months."""
    return _fill_from_spine(
        month_spine(monthly_df.sparkSession, start, num_months),
        monthly_df,
        "month_start",
    )


def fill_missing_days(daily_df: DataFrame, start: date, end: date) -> DataFrame:
    """Align a daily series to exactly the given date range and zero-fill missing days."""
    in_range_df = daily_df.filter(col("order_date").between(start, end))
    return _fill_from_spine(
        day_spine(daily_df.sparkSession, start, end), in_range_df, "order_date"
    )


def month_lag_window(
    lag_months: int, period_col: str = "month_start", *partition_cols: str
) -> WindowSpec:
    """Return a window containing only the row exactly ``lag_months`` months earlier, if it exists."""
    month_number = year(period_col) * 12 + month(period_col)
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(month_number)
        .rangeBetween(-lag_months, -lag_months)
    )


def join_prior_period(
    monthly_df: DataFrame, prior_df: DataFrame, lag_months: int, how: str = "inner"
) -> DataFrame:
    """Join each month to the ``prior_df`` row ``lag_months`` earlier, prefixing its columns with ``prior_``."""
    shifted_df = prior_df.select(
        add_months("month_start", lag_months).alias("month_start"),
        *(
            col(name).alias(f"prior_{name}")
            for name in prior_df.columns
            if name != "month_start"
        ),
    )
    return monthly_df.join(broadcast(shifted_df), "month_start", how)
