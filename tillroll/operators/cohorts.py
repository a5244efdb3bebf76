"""Cohort analysis of buyers grouped by the month of their first order.

``cells_df`` is the result of :func:`cohort_cells`. It has one row per cohort and activity month, so its size
and that of everything derived from it are bounded by the date range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    first,
    lead,
    lit,
    sequence,
    when,
)

from tillroll.functions.dates import month_key, months_since
from tillroll.functions.money import fraction, money_sum
from tillroll.operators.buyers import buyer_months
from tillroll.operators.periods import unpartitioned_window


def cohort_cells(orders_df: DataFrame, max_orders: int | None = None) -> DataFrame:
    """Return active ``users`` and ``revenue`` for each ``first_month`` and ``month_start`` that has orders."""
    return (
        buyer_months(orders_df, max_orders)
        .groupBy("first_month", "month_start")
        .agg(count("*").alias("users"), money_sum("revenue").alias("revenue"))
    )


def cohort_revenue(cells_df: DataFrame) -> DataFrame:
    """Return revenue by cohort and activity month, both as yyyyMM."""
    return cells_df.select(
        month_key("first_month").alias("cohort"),
        month_key("month_start").alias("activity_month"),
        "revenue",
    ).orderBy("cohort", "activity_month")


def _fill_cohort_ages(cells_df: DataFrame, last_month: Column) -> DataFrame:
    """Return one row per cohort and age through ``last_month``, zero-filling gaps and adding the age-0 baseline."""
    cohort_window = Window.partitionBy("first_month").orderBy("month_start")
    observed_df = cells_df.withColumn("last_month", last_month).filter(
        col("month_start") <= col("last_month")
    )
    age = months_since("month_start", "first_month")
    end_age = coalesce(
        lead(age).over(cohort_window) - 1, months_since("last_month", "first_month")
    )
    age_ranges_df = observed_df.withColumns(
        {
            "ages": sequence(age, end_age),
            "cohort_users": first("users").over(cohort_window),
            "base_revenue": first("revenue").over(cohort_window),
        }
    )
    is_active = col("age_months") == age
    return age_ranges_df.withColumn("age_months", explode("ages")).select(
        "first_month",
        "age_months",
        "cohort_users",
        "base_revenue",
        when(is_active, col("users")).otherwise(0).alias("users"),
        when(is_active, col("revenue")).otherwise(0).alias("revenue"),
    )


def _revenue_ratios(cells_df: DataFrame, last_month: date, ages: int) -> DataFrame:
    in_range_df = _fill_cohort_ages(cells_df, lit(last_month)).filter(
        col("age_months") < ages
    )
    return in_range_df.withColumn("ratio", fraction("revenue", "base_revenue"))


def cohort_matrix(cells_df: DataFrame, last_month: date, ages: int = 12) -> DataFrame:
    """Build the cohort triangle of revenue at each age relative to the first month. Ages not yet reached are null."""
    age_cols = [
        F.max(when(col("age_months") == age, col("ratio"))).alias(f"age_{age}")
        for age in range(ages)
    ]
    return (
        _revenue_ratios(cells_df, last_month, ages)
        .groupBy(
            month_key("first_month").alias("cohort"),
            col("cohort_users").alias("users"),
            "base_revenue",
        )
        .agg(*age_cols)
        .orderBy("cohort")
    )


def age_coefficients(
    cells_df: DataFrame, last_month: date, ages: int = 12
) -> DataFrame:
    """Return the mean revenue ratio at each age across the cohorts that have reached it."""
    return (
        _revenue_ratios(cells_df, last_month, ages)
        .groupBy("age_months")
        .agg(count("*").cast("int").alias("cohorts"), avg("ratio").alias("coefficient"))
        .orderBy("age_months")
    )


def retention(cells_df: DataFrame) -> DataFrame:
    """Return the retention rate and cumulative revenue per user for each cohort and age through the latest month."""
    cohort_window = Window.partitionBy("first_month").orderBy("age_months")
    return _fill_cohort_ages(
        cells_df, F.max("month_start").over(unpartitioned_window())
    ).select(
        col("first_month").alias("cohort_month"),
        "age_months",
        "cohort_users",
        col("users").alias("active_users"),
        fraction("users", "cohort_users").alias("retention"),
        fraction(F.sum("revenue").over(cohort_window), "cohort_users").alias(
            "value_per_user"
        ),
    )
