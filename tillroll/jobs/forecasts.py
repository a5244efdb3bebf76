"""Jobs that publish revenue forecasts."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll import milestones
from tillroll.functions.dates import month_end, truncate_to_month
from tillroll.functions.money import round_to_whole
from tillroll.operators import annual, changes, next_month, sales
from tillroll.operators.buyers import buyer_months
from tillroll.operators.periods import month_spine
from tillroll.sources.orders import (
    ARCHIVE_GAP,
    DEFAULT_RETAIL_SOURCE,
    RetailOrderSource,
    read_corrected_archive,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Warehouse
from tillroll.steps import run_concurrently


def next_month_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = milestones.FORECAST_MONTH,
    uplift: Decimal | None = None,
    rules: next_month.ActivityRules = next_month.DEFAULT_ACTIVITY_RULES,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Forecast a month's revenue from light and frequent buyers, and compare it with actual revenue.

    Publishes the preceding 13 months of orders as ``forecast_history``, and ``light_buyers`` derived from them.
    """
    warehouse = Warehouse(spark, output_dir)
    orders = retail.orders(spark, data_dir).filter(
        col("order_date") <= month_end(month)
    )
    recent_orders = orders.filter(
        col("order_date").between(*next_month.history_span(month))
    )
    history = warehouse.replace("forecast_history", recent_orders)
    light_buyers = warehouse.replace(
        "light_buyers", next_month.light_buyers(history, month, rules)
    )
    flagged = next_month.mark_listed_light_buyers(buyer_months(orders), light_buyers)
    return next_month.rounded_forecast(
        next_month.forecast_inputs(flagged, month, 1, rules), uplift
    ).drop("month_start")


def annual_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = milestones.PLAN_YEAR,
) -> DataFrame:
    """Publish a year's monthly damped-growth forecast, export it with the history and compare it to the prior year."""
    warehouse = Warehouse(spark, output_dir)
    null_forecast = lit(None).cast("bigint").alias("forecast")
    calendar = month_spine(spark, date(year, 1, 1), 12).select(
        "month_start", null_forecast
    )
    daily, _ = run_concurrently(
        spark,
        lambda: materialize(sales.daily_sales(read_corrected_archive(spark, data_dir))),
        lambda: warehouse.replace("annual_forecast", calendar),
    )
    monthly = sales.roll_up(
        annual.append_gap_estimate(daily, ARCHIVE_GAP), truncate_to_month("order_date")
    )
    monthly = warehouse.replace("monthly_history", monthly)
    updates = annual.damped_forecast(monthly, year)
    forecast = warehouse.rewrite(
        "annual_forecast", lambda df: changes.update_from(df, updates, "month_start")
    )

    history = monthly.select("month_start", round_to_whole("revenue").alias("revenue"))
    timeline = history.unionByName(forecast, allowMissingColumns=True)
    warehouse.export("history_and_forecast", timeline.orderBy("month_start"))
    return annual.compare_to_prior_year(forecast, monthly)
