"""Machine learning predictions, reported alongside actual outcomes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillroll import milestones
from tillroll.models import buyer_behaviour, clusters, daily_orders
from tillroll.operators.sales import daily_sales
from tillroll.plans.segments import rfm_scores
from tillroll.sources.orders import (
    ARCHIVE_GAP,
    DEFAULT_RETAIL_SOURCE,
    RetailOrderSource,
    read_archived_orders,
    logged_orders,
)


def churn_model(
    spark: SparkSession,
    data_dir: str,
    train_as_of: date = date(2016, 12, 31),
    score_as_of: date = date(2017, 6, 30),
) -> DataFrame:
    """Train a churn model and score every buyer. Churn is defined as no orders for 180 days."""
    return buyer_behaviour.predict_churn(
        logged_orders(spark, data_dir), train_as_of, score_as_of
    )


def second_purchase_model(
    spark: SparkSession, data_dir: str, year: int = milestones.LOG_END.year
) -> DataFrame:
    """Predict a repeat purchase within 90 days from each buyer's first-day orders, training on the prior year."""
    train_period, score_period = (
        (date(y, 1, 1), date(y, 9, 30)) for y in (year - 1, year)
    )
    return buyer_behaviour.predict_repeat_purchase(
        logged_orders(spark, data_dir), train_period, score_period
    )


def future_spend_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2017, 6, 30),
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Predict each existing retail buyer's spend over the next 90 days."""
    orders = retail.priced_orders(spark, data_dir)
    return buyer_behaviour.predict_spend(orders, as_of, max_orders=retail.order_limit)


def rfm_clusters(
    spark: SparkSession,
    data_dir: str,
    as_of: date = milestones.LOG_END,
    num_clusters: int = 5,
) -> DataFrame:
    """Segment buyers by clustering on recency, frequency and spend instead of using fixed thresholds."""
    return clusters.cluster_buyers(
        rfm_scores(spark, data_dir, as_of).drop("rfm_code", "status"), num_clusters
    )


def daily_orders_model(
    spark: SparkSession,
    data_dir: str,
    train_end: date = date(2017, 12, 31),
    forecast_end: date = ARCHIVE_GAP.first - timedelta(days=1),
) -> DataFrame:
    """Fit trend, seasonality and weekday effects on the archive and forecast daily orders through ``forecast_end``."""
    daily_totals = daily_sales(read_archived_orders(spark, data_dir))
    return daily_orders.predict_daily_orders(
        daily_totals, milestones.ARCHIVE_START, train_end, forecast_end
    )
