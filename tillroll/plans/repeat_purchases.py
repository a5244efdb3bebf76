"""Reports on repeat purchases and on new versus returning buyers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tillroll import milestones
from tillroll.operators import buyers, new_buyers, repeat
from tillroll.operators.skew import lookup_join
from tillroll.plans.buyers import known_buyers
from tillroll.plans.inspection import orders_of_month
from tillroll.sources.orders import (
    DEFAULT_RETAIL_SOURCE,
    RetailOrderSource,
    read_archived_orders,
    logged_orders,
)


def purchase_history(
    spark: SparkSession, data_dir: str, min_orders: int = 2, max_orders: int = 10
) -> DataFrame:
    """List the order dates of every buyer with between ``min_orders`` and ``max_orders`` orders."""
    return repeat.purchase_history(
        logged_orders(spark, data_dir), min_orders, max_orders
    )


def days_to_second_order(
    spark: SparkSession, data_dir: str, max_orders: int = 49
) -> DataFrame:
    """Compute the days between the first and second order of each repeat buyer in the order log."""
    return repeat.days_to_second_order(logged_orders(spark, data_dir), max_orders)


def second_order_stats(
    spark: SparkSession, data_dir: str, max_orders: int = 49
) -> DataFrame:
    """Summarise how long repeat buyers take to place their second order."""
    return repeat.gap_statistics(days_to_second_order(spark, data_dir, max_orders))


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative probability of a second purchase by days since the first."""
    return repeat.second_purchase_curve(logged_orders(spark, data_dir))


def long_term_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative probability of a second purchase by week, over the archive's six years."""
    daily_curve = repeat.second_purchase_curve(read_archived_orders(spark, data_dir))
    return daily_curve.groupBy(
        floor(col("gap_days") / 7).cast("int").alias("gap_weeks")
    ).agg(F.sum("users").alias("users"), F.max("share_within").alias("share_within"))


def order_number_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many buyers reach their second, third and later orders, and the mean days between orders."""
    return repeat.order_number_funnel(logged_orders(spark, data_dir))


def buying_spells(
    spark: SparkSession, data_dir: str, max_inactive_days: int = 90
) -> DataFrame:
    """Sessionise each buyer's orders, starting a new session after a gap of more than ``max_inactive_days``."""
    return repeat.buying_spells(logged_orders(spark, data_dir), max_inactive_days)


def returning_orders(
    spark: SparkSession,
    data_dir: str,
    month: date = milestones.FORECAST_MONTH,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Flag each of one month's retail orders as placed by a returning or a new buyer."""
    return new_buyers.mark_returning(
        retail.priced_orders(spark, data_dir), month, retail.order_limit
    )


def _join_month_orders_to_known_buyers(
    spark: SparkSession, data_dir: str, month: date, how: str
) -> DataFrame:
    existing_buyers = known_buyers(spark, data_dir, month.replace(day=1))
    return lookup_join(
        orders_of_month(spark, data_dir, month), existing_buyers, "user_id", how
    )


def orders_of_returning_buyers(
    spark: SparkSession, data_dir: str, month: date = milestones.FORECAST_MONTH
) -> DataFrame:
    """List one month's orders by buyers who had ordered before that month, including bulk accounts."""
    return _join_month_orders_to_known_buyers(spark, data_dir, month, "left_semi")


def orders_of_new_buyers(
    spark: SparkSession, data_dir: str, month: date = milestones.FORECAST_MONTH
) -> DataFrame:
    """List one month's orders by buyers who had not ordered before that month."""
    return _join_month_orders_to_known_buyers(spark, data_dir, month, "left_anti")


def new_buyer_monthly(
    spark: SparkSession,
    data_dir: str,
    start: date = milestones.NEW_BUYER_START,
    months: int = milestones.NEW_BUYER_MONTHS,
) -> DataFrame:
    """Report the archive's monthly orders and revenue for all buyers and for new buyers."""
    return new_buyers.monthly_statistics(
        buyers.buyer_months(read_archived_orders(spark, data_dir)), start, months
    )


def new_buyer_trend(
    spark: SparkSession,
    data_dir: str,
    start: date = milestones.NEW_BUYER_START,
    months: int = milestones.NEW_BUYER_MONTHS,
) -> DataFrame:
    """Report monthly changes in orders and revenue for all, new and returning buyers, with new-buyer shares."""
    return new_buyers.monthly_trend(new_buyer_monthly(spark, data_dir, start, months))


def new_buyer_quarterly(
    spark: SparkSession,
    data_dir: str,
    start: date = milestones.NEW_BUYER_START,
    months: int = milestones.NEW_BUYER_MONTHS,
) -> DataFrame:
    """Average the monthly new-buyer shares per quarter and fit a linear trend."""
    return new_buyers.quarterly_shares(new_buyer_trend(spark, data_dir, start, months))
