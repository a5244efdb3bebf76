"""Sales metrics by day, month and year.

The ``daily`` and ``monthly`` parameters take the output of :func:`daily_sales` and :func:`monthly_sales`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    dayofyear,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    month,
    posexplode,
    sort_array,
    struct,
    trunc,
    when,
)

from tillroll.functions.dates import truncate_to_month
from tillroll.functions.money import (
    MONEY_TYPE,
    PERCENT_TYPE,
    count_sum,
    fraction,
    money_sum,
    percent_change,
    rounded_ratio,
    round_to_whole,
    rounded_integer_ratio,
)
from tillroll.operators.buyers import buyer_months
from tillroll.operators.periods import fill_missing_months, month_lag_window


def sales_measures() -> list[Column]:
    """Return aggregate expressions for the order count (``orders``) and unrounded ``revenue``."""
    return [count("*").alias("orders"), money_sum("price").alias("revenue")]


def roll_up(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``orders`` and ``revenue`` to a coarser grain."""
    return sales.groupBy(*keys).agg(
        count_sum("orders").alias("orders"), money_sum("revenue").alias("revenue")
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Return the order count and revenue for each ``order_date`` that has orders."""
    return orders.groupBy("order_date").agg(*sales_measures())


def monthly_sales(orders: DataFrame, max_orders: int | None = None) -> DataFrame:
    """Return the order count and revenue per ``month_start`` with orders, excluding buyers above ``max_orders``."""
    if max_orders is None:
        return orders.groupBy(truncate_to_month("order_date")).agg(*sales_measures())
    return roll_up(buyer_months(orders, max_orders), "month_start")


def year_and_month() -> list[Column]:
    """Extract ``order_year`` and ``order_month`` from ``month_start``."""
    return [
        F.year("month_start").alias("order_year"),
        month("month_start").alias("order_month"),
    ]


def summary_metrics(df: DataFrame, is_valid_order: Column) -> DataFrame:
    """Return a single row with the raw row count and the count, buyers, revenue and date range of valid orders."""
    masked = df.select(
        [
            when(is_valid_order, col(c)).alias(c)
            for c in ("user_id", "price", "order_date")
        ]
    )
    buyers = masked.groupBy("user_id").agg(
        count("*").alias("rows"),
        F.sum("price").alias("spend"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    order_count = count_sum("rows", col("user_id").isNotNull())
    user_count = count("user_id")
    return buyers.agg(
        count_sum("rows").alias("raw_rows"),
        order_count.alias("orders"),
        user_count.alias("users"),
        F.sum("spend").cast(MONEY_TYPE).alias("revenue"),
        rounded_ratio(order_count, user_count, 2)
        .cast(PERCENT_TYPE)
        .alias("orders_per_user"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def monthly_sales_and_ids(orders: DataFrame) -> DataFrame:
    """Return monthly sales with ``distinct_ids`` and ``first_ids``, the number of order ids first seen that month.

    Order ids are shuffled only once.
    """
    by_id = orders.groupBy("order_id").agg(
        sort_array(collect_set(truncate_to_month("order_date"))).alias("months")
    )
    id_counts = (
        by_id.select(posexplode("months").alias("turn", "month_start"))
        .groupBy("month_start")
        .agg(
            count("*").alias("distinct_ids"),
            count_if(col("turn") == 0).alias("first_ids"),
        )
    )
    return monthly_sales(orders).join(broadcast(id_counts), "month_start")


def id_uniqueness(monthly: DataFrame) -> DataFrame:
    """Summarize :func:`monthly_sales_and_ids` as one row with the order count, distinct ids and a uniqueness flag."""
    totals = monthly.agg(
        count_sum("orders").alias("row_count"),
        count_sum("first_ids").alias("distinct_ids"),
    )
    return totals.withColumn("ids_unique", col("row_count") == col("distinct_ids"))


def monthly_order_report(monthly: DataFrame) -> DataFrame:
    """Report orders, distinct ids, average order value and revenue from :func:`monthly_sales_and_ids`.

    Amounts are rounded to whole units.
    """
    return monthly.select(
        *year_and_month(),
        "orders",
        "distinct_ids",
        rounded_integer_ratio("revenue", "orders").alias("mean_order"),
        round_to_whole("revenue").alias("revenue"),
    ).orderBy("order_year", "order_month")


def monthly_revenue_report(monthly: DataFrame) -> DataFrame:
    """Report monthly average order value and revenue in whole units, with the year's average monthly revenue."""
    year_window = Window.partitionBy(F.year("month_start"))
    return monthly.select(
        *year_and_month(),
        rounded_integer_ratio("revenue", "orders").alias("mean_order"),
        round_to_whole("revenue").alias("revenue"),
        rounded_ratio(
            F.sum("revenue").over(year_window), count("*").over(year_window), 2
        ).alias("year_monthly_mean"),
    ).orderBy("order_year", "order_month")


def running_sales(
    daily: DataFrame, start: date, num_months: int, anchor_day: int = 31
) -> DataFrame:
    """Return sales and cumulative revenue for ``num_months`` months from ``start``.

    Cumulative revenue covers all history through each month's ``anchor_day``, or the month end if that is earlier.
    """
    in_range = col("order_date") >= start.replace(day=1)
    monthly = daily.groupBy(
        greatest(truncate_to_month("order_date"), lit(start.replace(day=1))).alias(
            "month_start"
        )
    ).agg(
        count_sum("orders", in_range).alias("orders"),
        money_sum("revenue", in_range).alias("revenue"),
        money_sum("revenue").alias("with_earlier"),
        money_sum("revenue", in_range & (dayofmonth("order_date") > anchor_day)).alias(
            "after_anchor"
        ),
    )
    cumulative = F.sum("with_earlier").over(Window.orderBy("month_no")).cast(
        MONEY_TYPE
    ) - col("after_anchor")
    series = fill_missing_months(monthly, start, num_months).withColumn(
        "revenue_so_far", cumulative.cast(MONEY_TYPE)
    )
    return series.drop("with_earlier", "after_anchor")


def yearly_kpis(orders: DataFrame) -> DataFrame:
    """Compute yearly volume, revenue per trading day and per order id, orders per buyer and the top buyer."""
    year = F.year("order_date").alias("order_year")
    # Track each year's trading days in a bitmap of six bigints, which saves a scan and two shuffles.
    day = dayofyear("order_date")
    day_bit = call_function("shiftleft", lit(1).cast("bigint"), day % 64)
    day_bitmasks = {
        f"days_{n}": when(floor(day / 64) == n, day_bit).otherwise(0) for n in range(6)
    }
    yearly_totals = (
        orders.groupBy(year, "user_id")
        .agg(
            *sales_measures(),
            *(bit_or(bitmask).alias(name) for name, bitmask in day_bitmasks.items()),
        )
        .groupBy("order_year")
        .agg(
            F.sum("orders").alias("orders"),
            count("*").alias("users"),
            round_to_whole(F.sum("revenue")).alias("revenue"),
            min_by("user_id", struct(-col("orders"), "user_id")).alias("top_user_id"),
            sum(bit_count(bit_or(name)) for name in day_bitmasks).alias("days"),
        )
    )
    id_counts = orders.groupBy(year).agg(count_distinct("order_id").alias("ids"))
    return (
        yearly_totals.join(id_counts, "order_year")
        .select(
            "order_year",
            "orders",
            "users",
            "revenue",
            rounded_integer_ratio("revenue", "days").alias("daily_revenue"),
            rounded_integer_ratio("revenue", "ids").alias("mean_order"),
            rounded_ratio("orders", "users", 2)
            .cast(PERCENT_TYPE)
            .alias("orders_per_user"),
            "top_user_id",
        )
        .orderBy("order_year")
    )


def seasonal_coefficients(monthly: DataFrame) -> DataFrame:
    """Compute each calendar month's revenue relative to its year's monthly average, using only complete years."""
    year_window = Window.partitionBy(F.year("month_start"))
    ratios = monthly.select(
        month("month_start").alias("calendar_month"),
        (12 * fraction("revenue", F.sum("revenue").over(year_window))).alias("ratio"),
        count("*").over(year_window).alias("months"),
    )
    return (
        ratios.filter(col("months") == 12)
        .groupBy("calendar_month")
        .agg(
            count("*").cast("int").alias("years"),
            avg("ratio").alias("coefficient"),
            F.min("ratio").alias("min_ratio"),
            F.max("ratio").alias("max_ratio"),
        )
        .orderBy("calendar_month")
    )


def year_on_year(monthly: DataFrame) -> DataFrame:
    """Compute year-over-year growth in revenue and average order value at yearly and monthly grain."""
    grains = [
        struct(
            lit(grain).alias("grain"), trunc("month_start", grain).alias("period_start")
        )
        for grain in ("year", "month")
    ]
    periods = roll_up(
        monthly.select(inline(array(grains)), "orders", "revenue"),
        "grain",
        "period_start",
    )
    prior_year_window = month_lag_window(12, "period_start", "grain")
    orders = col("orders")
    revenue = col("revenue")
    prior_orders = F.max(orders).over(prior_year_window)
    prior_revenue = F.max(revenue).over(prior_year_window)
    # Cross-multiply to compare the two averages without rounding either one.
    avg_order_growth = percent_change(revenue * prior_orders, prior_revenue * orders)
    return periods.select(
        "grain",
        "period_start",
        "revenue",
        percent_change(revenue, prior_revenue)
        .cast(PERCENT_TYPE)
        .alias("revenue_growth_pct"),
        avg_order_growth.cast(PERCENT_TYPE).alias("mean_order_growth_pct"),
    ).orderBy("grain", "period_start")
