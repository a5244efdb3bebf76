"""Sales reports: summary metrics, revenue by period, seasonality and growth."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_format,
    dayofmonth,
    lag,
    month,
    struct,
    trunc,
    year,
)

from tillroll import milestones
from tillroll.functions.dates import truncate_to_month
from tillroll.functions.money import (
    MONEY_TYPE,
    money_sum,
    percent,
    percent_change,
    rounded_ratio,
    round_to_whole,
    rounded_integer_ratio,
)
from tillroll.operators import annual, cleaning, periods, ranking, sales
from tillroll.sources.orders import (
    ARCHIVE_GAP,
    VALID_PRICE_BAND,
    read_archived_orders,
    logged_orders,
    read_raw_order_log,
)


def _load_archive_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales(read_archived_orders(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics for the order log: orders, buyers, revenue and orders per buyer."""
    return sales.summary_metrics(
        read_raw_order_log(spark, data_dir), cleaning.is_valid_order(VALID_PRICE_BAND)
    )


def price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, minimum, maximum and mean of prices in the order log."""
    return logged_orders(spark, data_dir).agg(
        *sales.sales_measures(),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        rounded_ratio(F.sum("price"), count("*"), 2).alias("mean_price"),
    )


def price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket orders into ascending price quartiles, with each quartile's price range and revenue."""
    quartiles = ranking.ntile_totals(logged_orders(spark, data_dir), "price", 4)
    return quartiles.toDF("quartile", "orders", "revenue", "min_price", "max_price")


def sales_above_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly order counts and revenue for orders priced above the order log's overall mean."""
    orders = logged_orders(spark, data_dir)
    totals = orders.agg(struct(*sales.sales_measures())).scalar()
    is_above_mean = (
        col("price") * totals["orders"].cast("decimal(19,0)") > totals["revenue"]
    )
    return sales.monthly_sales(orders.filter(is_above_mean))


def yearly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order log's volume, daily revenue, mean order value, orders per buyer and top buyer by year."""
    return sales.yearly_kpis(logged_orders(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily order counts and exact revenue from the order log."""
    return sales.daily_sales(logged_orders(spark, data_dir))


def rounded_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round daily sales for display: revenue to whole units, mean order value to cents, plus percent of annual revenue."""
    year_revenue = F.sum("revenue").over(Window.partitionBy(year("order_date")))
    return daily_sales(spark, data_dir).select(
        "order_date",
        round_to_whole("revenue").alias("revenue"),
        rounded_ratio("revenue", "orders", 2).alias("mean_order"),
        percent("revenue", year_revenue, 3).alias("year_pct"),
    )


def daily_orders_vs_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's order count with the mean over that month's trading days."""
    month_mean_orders = avg("orders").over(
        Window.partitionBy(trunc("order_date", "month"))
    )
    return daily_sales(spark, data_dir).select(
        "order_date", "orders", month_mean_orders.alias("month_mean_orders")
    )


def mean_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's number of trading days and its mean and maximum daily revenue."""
    return (
        daily_sales(spark, data_dir)
        .groupBy(truncate_to_month("order_date"))
        .agg(
            count("*").alias("trading_days"),
            rounded_ratio(F.sum("revenue"), count("*"), 2).alias("mean_revenue"),
            F.max("revenue").alias("best_revenue"),
        )
    )


def month_end_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each month's revenue is booked on its last day."""
    last_day = F.last_day("order_date")
    return (
        daily_sales(spark, data_dir)
        .groupBy(last_day.alias("month_end"))
        .agg(
            money_sum("revenue").alias("revenue"),
            money_sum("revenue", col("order_date") == last_day).alias(
                "last_day_revenue"
            ),
        )
    )


def sales_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived orders by month and day across years, to show recurring holiday peaks and dips."""
    daily = sales.daily_sales(read_archived_orders(spark, data_dir))
    return daily.groupBy(
        month("order_date").alias("calendar_month"),
        dayofmonth("order_date").alias("day_of_month"),
    ).agg(
        F.min(year("order_date")).alias("first_year"),
        count("*").alias("years"),
        F.sum("orders").alias("orders"),
    )


def sales_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged orders by two-digit day of the month, with the first and last month that has orders on that day."""
    year_month = date_format("order_date", "yyyyMM")
    return (
        daily_sales(spark, data_dir)
        .groupBy(date_format("order_date", "dd").alias("day_key"))
        .agg(
            F.sum("orders").alias("orders"),
            F.min(year_month).alias("first_month"),
            F.max(year_month).alias("last_month"),
        )
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive's revenue and mean order value per month, with the year's mean monthly revenue."""
    return sales.monthly_revenue_report(_load_archive_monthly_sales(spark, data_dir))


def monthly_and_running_sales(
    spark: SparkSession,
    data_dir: str,
    start: date = milestones.LOG_START,
    months: int = 36,
    anchor_day: int = 31,
) -> DataFrame:
    """Report the order log's monthly sales and cumulative revenue over a date range, including months with no orders.

    Cumulative revenue covers every order up to the month's ``anchor_day``, or up to the end of a shorter month.
    """
    return sales.running_sales(
        sales.daily_sales(logged_orders(spark, data_dir)), start, months, anchor_day
    )


def month_share_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive month's revenue, the annual total and the month's percentage of that total."""
    year_revenue = (
        F.sum("revenue").over(Window.partitionBy(year("month_start"))).cast(MONEY_TYPE)
    )
    return _load_archive_monthly_sales(spark, data_dir).select(
        "month_start",
        "revenue",
        year_revenue.alias("year_revenue"),
        percent("revenue", year_revenue).alias("year_pct"),
    )


def quarterly_revenue_vs_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archive quarter's revenue with that year's mean quarterly revenue."""
    quarterly = sales.roll_up(
        _load_archive_monthly_sales(spark, data_dir),
        trunc("month_start", "quarter").alias("quarter_start"),
    )
    year_window = Window.partitionBy(year("quarter_start"))
    return quarterly.withColumn(
        "mean_quarter",
        rounded_integer_ratio(
            F.sum("revenue").over(year_window), count("*").over(year_window)
        ),
    )


def month_on_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-on-month percentage change in archive revenue, skipping months with no orders."""
    previous_revenue = lag("revenue").over(Window.orderBy("month_start"))
    return _load_archive_monthly_sales(spark, data_dir).select(
        "month_start",
        "revenue",
        percent_change("revenue", previous_revenue).alias("change_pct"),
    )


def monthly_sales_vs_prior_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's logged orders and revenue with the prior calendar month's (null if it has no orders)."""
    monthly = sales.monthly_sales(logged_orders(spark, data_dir))
    return periods.join_prior_period(monthly, monthly, 1, "left")


def monthly_sales_vs_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archive month's sales to those of the same month in the prior year."""
    monthly = _load_archive_monthly_sales(spark, data_dir)
    return periods.join_prior_period(monthly, monthly, 12)


def year_end_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue for the last four days of the year across three years."""
    return annual.gap_history(
        sales.daily_sales(read_archived_orders(spark, data_dir)), ARCHIVE_GAP
    )


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal revenue coefficient for each calendar month."""
    return sales.seasonal_coefficients(_load_archive_monthly_sales(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-on-year growth in revenue and mean order value, by year and by month."""
    return sales.year_on_year(_load_archive_monthly_sales(spark, data_dir))
