"""Reports on buyer activity, spend and churn."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    col,
    collect_set,
    count_distinct,
    lit,
    sort_array,
    trim,
)

from tillroll import milestones
from tillroll.functions.dates import month_key, truncate_to_month
from tillroll.functions.money import percent
from tillroll.functions.parsing import ZERO_DATE, parse_date
from tillroll.operators import buyers, changes, cleaning, repeat
from tillroll.sources.orders import (
    DEFAULT_RETAIL_SOURCE,
    read_archived_orders,
    logged_orders,
)
from tillroll.sources.tables import read_table


def known_buyers(
    spark: SparkSession, data_dir: str, cutoff: date = milestones.FORECAST_MONTH
) -> DataFrame:
    """Return the distinct buyers who placed an order before the cutoff date."""
    return (
        logged_orders(spark, data_dir)
        .filter(col("order_date") < cutoff)
        .select("user_id")
        .distinct()
    )


def monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct buyer count per month."""
    orders = logged_orders(spark, data_dir)
    return orders.groupBy(truncate_to_month("order_date")).agg(
        count_distinct("user_id").alias("users")
    )


def buyer_totals_view(
    spark: SparkSession, data_dir: str, view_name: str = "buyer_totals"
) -> DataFrame:
    """Register and return a temp view of each buyer's order count, spend, and first and last order dates."""
    buyers.buyer_totals(logged_orders(spark, data_dir)).createOrReplaceTempView(
        view_name
    )
    return spark.table(view_name)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buyers by descending order count."""
    return buyers.activity_ranking(logged_orders(spark, data_dir))


def most_active_buyers(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` buyers in the order log by order count."""
    return buyers.most_active(logged_orders(spark, data_dir), top_n)


def top_accounts_by_year(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Break down the most active accounts by year, to distinguish marketplaces from spikes caused by bad data."""
    return buyers.top_accounts_by_year(read_archived_orders(spark, data_dir), top_n)


def buyer_order_history(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return a buyer's archive rows with raw prices, newest first. Defaults to the most active buyer.

    Empty orders, identified by the zero date, are excluded. Rows with the same date share a ``position``, and rows
    with a null or invalid date sort last.
    """
    archive = read_table(spark, data_dir, "order_archive").filter(
        col("user_id").isNotNull()
    )
    orders = changes.delete_where(archive, trim("o_date") == ZERO_DATE)
    target_user_id = (
        buyers.most_active(orders, 1).select("user_id").scalar()
        if user_id is None
        else lit(user_id)
    )
    order_date = parse_date("o_date").alias("order_date")
    buyer_orders = orders.filter(col("user_id") == target_user_id).select(
        "user_id", "id_o", "price", order_date
    )
    return buyers.rank_by_recency(buyer_orders)


def revenue_bridge(
    spark: SparkSession,
    data_dir: str,
    first_year: int = milestones.ARCHIVE_START.year,
    last_year: int = milestones.ARCHIVE_END.year,
) -> DataFrame:
    """Break down the year-over-year revenue change by new, reactivated, retained and churned buyers."""
    return buyers.revenue_bridge(
        read_archived_orders(spark, data_dir), first_year, last_year
    )


def bulk_accounts(
    spark: SparkSession,
    data_dir: str,
    max_orders: int = DEFAULT_RETAIL_SOURCE.max_orders,
) -> DataFrame:
    """Return the accounts excluded from retail analyses for exceeding ``max_orders``."""
    return cleaning.bulk_accounts(
        DEFAULT_RETAIL_SOURCE.priced_orders(spark, data_dir), max_orders
    )


def buyers_by_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of buyers by order count."""
    return repeat.buyers_by_order_count(logged_orders(spark, data_dir))


def buyer_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's spend as a percentage of total revenue, which is computed once in a scalar subquery."""
    orders = logged_orders(spark, data_dir)
    total_revenue = orders.agg(F.sum("price")).scalar()
    return buyers.buyer_totals(orders).select(
        "user_id", "spend", percent("spend", total_revenue, 4).alias("revenue_pct")
    )


def spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into spend deciles to measure revenue concentration."""
    return buyers.spend_quantiles(logged_orders(spark, data_dir), 10, "decile")


def first_order_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record of each buyer's first order."""
    return buyers.first_orders(logged_orders(spark, data_dir))


def buyer_follow_up_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's follow-up dates: three months after the last order and one year after the first."""
    return buyers.buyer_totals(logged_orders(spark, data_dir)).select(
        "user_id",
        add_months("last_date", 3).alias("reminder_date"),
        add_months("first_date", 12).alias("anniversary"),
    )


def buyer_active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's distinct order months as a comma-separated string in ascending order."""
    months = array_join(sort_array(collect_set(month_key("order_date"))), ", ")
    return buyers.aggregate_by_buyer(
        logged_orders(spark, data_dir), months.alias("active_months")
    )


def churned_users(
    spark: SparkSession, data_dir: str, year: int = milestones.LOG_START.year
) -> DataFrame:
    """Count the buyers who ordered in ``year`` but not in the following year."""
    return buyers.churn_summary(logged_orders(spark, data_dir), year)
