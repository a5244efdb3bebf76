"""Build a monthly revenue plan, broken down into prior-year revenue and individual corrections."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, broadcast, coalesce, col, lit, when

from tillroll.functions.dates import truncate_to_month
from tillroll.functions.growth import geometric_decay_growth
from tillroll.functions.money import (
    fraction,
    null_to_zero,
    percent_change,
    round_to_whole,
)
from tillroll.operators.buyers import buyer_months
from tillroll.operators.new_buyers import new_buyer_months
from tillroll.operators.outliers import missing_days
from tillroll.operators.periods import fill_missing_months, unpartitioned_window
from tillroll.operators.sales import daily_sales


def _imputed_monthly_sales(
    orders_df: DataFrame, start_date: date, end_date: date, num_months: int
) -> DataFrame:
    """Return monthly recorded revenue, plus revenue, new orders and repeat orders with missing days imputed."""
    gaps_df = (
        missing_days(daily_sales(orders_df), start_date, end_date)
        .groupBy(truncate_to_month("order_date"))
        .agg(
            F.sum("usual_orders").alias("hole_orders"),
            F.sum("usual_revenue").alias("hole_revenue"),
        )
    )
    recorded_df = fill_missing_months(
        new_buyer_months(buyer_months(orders_df)), start_date, num_months
    )
    year_window = Window.partitionBy(F.year("month_start"))
    yearly_share = fraction(
        F.sum("new_orders").over(year_window), F.sum("all_orders").over(year_window)
    )
    new_share = coalesce(fraction("new_orders", "all_orders"), yearly_share, lit(0.0))
    adjusted_orders = col("all_orders") + null_to_zero("hole_orders")
    return recorded_df.join(broadcast(gaps_df), "month_start", "left").select(
        "month_start",
        col("all_revenue").alias("recorded"),
        (col("all_revenue") + null_to_zero("hole_revenue")).alias("revenue"),
        (adjusted_orders * new_share).alias("new"),
        (adjusted_orders * (1 - new_share)).alias("repeat"),
    )


def adjusted_plan(orders_df: DataFrame, year: int) -> DataFrame:
    """Plan each month of ``year`` from the same month of the prior year. Later orders are ignored.

    Days without orders are treated as missing data and imputed at the rate just before them. New-buyer
    orders, repeat orders and the average order value then each grow at their own decaying yearly rate.
    ``planned_revenue`` is last year's revenue plus the four corrections, all in whole units.
    """
    start_date = date(year - 3, 1, 1)
    end_date = date(year - 1, 12, 31)
    history_df = _imputed_monthly_sales(
        orders_df.filter(col("order_date") <= end_date), start_date, end_date, 36
    )
    new_orders = col("new")
    repeat_orders = col("repeat")
    revenue = col("revenue")

    def yearly_totals(measure: Column) -> list[Column]:
        year_filters = (
            F.year("month_start") == year - years_back for years_back in (1, 2, 3)
        )
        return [
            F.sum(when(in_year, measure)).over(unpartitioned_window())
            for in_year in year_filters
        ]

    def project_growth(latest: Column, earlier: Column, earliest: Column) -> Column:
        return geometric_decay_growth(
            fraction(latest, earlier) - 1, fraction(earlier, earliest) - 1
        )

    growth_cols = {
        "more_new": new_orders * project_growth(*yearly_totals(new_orders)),
        "more_repeat": repeat_orders * project_growth(*yearly_totals(repeat_orders)),
        "price_growth": project_growth(
            *map(
                fraction,
                yearly_totals(revenue),
                yearly_totals(new_orders + repeat_orders),
            )
        ),
    }
    prior_year_df = history_df.withColumns(growth_cols).filter(
        F.year("month_start") == year - 1
    )

    avg_order_value = null_to_zero(fraction(revenue, new_orders + repeat_orders))
    planned_orders = new_orders + repeat_orders + col("more_new") + col("more_repeat")
    components = {
        "last_year_revenue": round_to_whole("recorded"),
        "hole_correction": round_to_whole(revenue - col("recorded")),
        "new_buyer_correction": round_to_whole(col("more_new") * avg_order_value),
        "repeat_correction": round_to_whole(col("more_repeat") * avg_order_value),
        "price_correction": round_to_whole(
            planned_orders * avg_order_value * col("price_growth")
        ),
    }
    return prior_year_df.select(
        add_months("month_start", 12).alias("month_start"),
        *(component.alias(name) for name, component in components.items()),
        sum(components.values()).alias("planned_revenue"),
        round_to_whole(planned_orders).alias("planned_orders"),
        F.round(fraction(new_orders + col("more_new"), planned_orders), 4).alias(
            "new_order_share"
        ),
    )


def compare_plan_to_actual(plan_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Return the percent error of the plan and of a prior-year baseline for each planned month with sales."""
    return plan_df.join(broadcast(monthly_df), "month_start").select(
        "month_start",
        "planned_revenue",
        round_to_whole("revenue").alias("actual_revenue"),
        percent_change("planned_revenue", "revenue").alias("plan_error_pct"),
        percent_change("last_year_revenue", "revenue").alias("last_year_error_pct"),
    )
