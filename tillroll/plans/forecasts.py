"""Revenue forecasts and backtests that measure their accuracy."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillroll import milestones
from tillroll.functions.dates import truncate_to_month
from tillroll.operators import annual, annual_plan, next_month, sales, trend
from tillroll.operators.buyers import buyer_months
from tillroll.sources.orders import (
    ARCHIVE_GAP,
    DEFAULT_RETAIL_SOURCE,
    RetailOrderSource,
    read_archived_orders,
    read_corrected_archive,
)
from tillroll.sources.scratch import materialize


def active_light_buyers(
    spark: SparkSession,
    data_dir: str,
    month: date = milestones.FORECAST_MONTH,
    rules: next_month.ActivityRules = next_month.DEFAULT_ACTIVITY_RULES,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Return the buyers with one or two orders who are still active at the start of the forecast month."""
    return next_month.light_buyers(
        retail.priced_orders(spark, data_dir), month, rules, retail.order_limit
    )


def next_month_forecast(
    spark: SparkSession,
    data_dir: str,
    month: date = milestones.FORECAST_MONTH,
    uplift: Decimal | None = None,
    rules: next_month.ActivityRules = next_month.DEFAULT_ACTIVITY_RULES,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Forecast a month's revenue from the previous month's buyers and compare it with actual revenue."""
    inputs = next_month.inputs_for_month(
        retail.priced_orders(spark, data_dir), month, rules, retail.order_limit
    )
    return next_month.rounded_forecast(inputs, uplift).drop("month_start")


def segment_run_rate(
    spark: SparkSession,
    data_dir: str,
    month: date = milestones.FORECAST_MONTH,
    rules: next_month.ActivityRules = next_month.DEFAULT_ACTIVITY_RULES,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Return the monthly revenue run rate of light and frequent buyers as of the start of ``month``."""
    return next_month_forecast(spark, data_dir, month, None, rules, retail).select(
        "light_revenue", "frequent_revenue"
    )


def next_month_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    start: date = milestones.FORECAST_MONTH,
    months: int = 8,
    rules: next_month.ActivityRules = next_month.DEFAULT_ACTIVITY_RULES,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Backtest the next-month forecast over consecutive months to measure how its error varies."""
    history = buyer_months(retail.priced_orders(spark, data_dir), retail.order_limit)
    inputs = next_month.forecast_inputs(
        next_month.mark_light_buyers(history, rules), start, months, rules
    )
    return next_month.unrounded_forecast(inputs)


def linear_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = milestones.LOG_START,
    months: int = 24,
    horizon: int = 12,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Fit a linear trend to monthly retail revenue and extrapolate it ``horizon`` months ahead."""
    monthly_sales = sales.monthly_sales(
        retail.priced_orders(spark, data_dir), retail.order_limit
    )
    return trend.forecast_linear_trend(monthly_sales, start, months, horizon)


def _load_gap_filled_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_sales = materialize(
        sales.daily_sales(read_corrected_archive(spark, data_dir))
    )
    return sales.roll_up(
        annual.append_gap_estimate(daily_sales, ARCHIVE_GAP),
        truncate_to_month("order_date"),
    )


def damped_growth_forecast(
    spark: SparkSession, data_dir: str, year: int = milestones.PLAN_YEAR
) -> DataFrame:
    """Forecast monthly revenue for ``year`` using damped growth from the previous three years."""
    return annual.damped_forecast(_load_gap_filled_monthly_sales(spark, data_dir), year)


def forecast_vs_prior_year(
    spark: SparkSession, data_dir: str, year: int = milestones.PLAN_YEAR
) -> DataFrame:
    """Compare each month's damped-growth forecast with the same month of the prior year."""
    monthly_sales = _load_gap_filled_monthly_sales(spark, data_dir)
    return annual.compare_to_prior_year(
        annual.damped_forecast(monthly_sales, year), monthly_sales
    )


def annual_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    year: int = milestones.ARCHIVE_END.year,
    months: int = 11,
) -> DataFrame:
    """Backtest damped-growth, linear-trend and seasonal naive forecasts on a historical year's complete months."""
    return annual.compare_methods(
        sales.monthly_sales(read_archived_orders(spark, data_dir)), year, months
    )


def adjusted_annual_plan(
    spark: SparkSession, data_dir: str, year: int = milestones.PLAN_YEAR
) -> DataFrame:
    """Build the monthly revenue plan for ``year``, adjusted for data gaps, new buyers, repeat orders and prices."""
    return annual_plan.adjusted_plan(read_corrected_archive(spark, data_dir), year)


def annual_plan_backtest(
    spark: SparkSession, data_dir: str, year: int = milestones.ARCHIVE_END.year
) -> DataFrame:
    """Build the adjusted plan for a historical year from prior years' data and measure its monthly error."""
    orders = read_corrected_archive(spark, data_dir)
    return annual_plan.compare_plan_to_actual(
        annual_plan.adjusted_plan(orders, year), sales.monthly_sales(orders)
    )
