"""Aggregate orders by buyer, the first step of nearly every analysis.

Orders are partially aggregated before the shuffle, so even a marketplace account with a third of all rows
shuffles only one row per task and period. Buyer windows then hold one row per period, never one per order.

Functions that take ``max_orders`` exclude buyers with more orders than that across the whole input.
The count is computed in the same aggregation, which avoids an extra scan and join to filter them beforehand.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    first,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from tillroll.functions.dates import truncate_to_month
from tillroll.functions.money import MONEY_TYPE, fraction, money_sum, percent
from tillroll.operators.periods import unpartitioned_window
from tillroll.operators.ranking import ntile_totals, add_row_number


def aggregate_by_buyer(
    orders_df: DataFrame, *measures: Column, max_orders: int | None = None
) -> DataFrame:
    """Return one row per buyer with the given aggregates."""
    buyers_df = orders_df.groupBy("user_id").agg(
        F.count("*").alias("_all_orders"), *measures
    )
    if max_orders is not None:
        buyers_df = buyers_df.filter(col("_all_orders") <= max_orders)
    return buyers_df.drop("_all_orders")


def buyer_running_window(period_col: str) -> WindowSpec:
    """Return a window over a buyer's periods up to and including the current one."""
    return Window.partitionBy("user_id").orderBy(period_col)


def buyer_history_window(period_col: str) -> WindowSpec:
    """Return a window over all of a buyer's periods. It shares its sort with :func:`buyer_running_window`."""
    return buyer_running_window(period_col).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def aggregate_by_buyer_period(
    orders_df: DataFrame,
    name: str,
    period: Column,
    *measures: Column,
    max_orders: int | None = None,
) -> DataFrame:
    """Return ``orders``, ``revenue`` and any extra aggregates for each buyer and period with orders."""
    periods_df = orders_df.groupBy("user_id", period.alias(name)).agg(
        F.count("*").alias("orders"),
        F.sum("price").cast(MONEY_TYPE).alias("revenue"),
        *measures,
    )
    if max_orders is None:
        return periods_df
    counted_df = periods_df.withColumn(
        "_all_orders", F.sum("orders").over(buyer_history_window(name))
    )
    return counted_df.filter(col("_all_orders") <= max_orders).drop("_all_orders")


def buyer_days(orders_df: DataFrame, max_orders: int | None = None) -> DataFrame:
    """Return ``orders`` and ``revenue`` per buyer and ``order_date``."""
    return aggregate_by_buyer_period(
        orders_df, "order_date", col("order_date"), max_orders=max_orders
    )


def with_first_month(months: DataFrame) -> DataFrame:
    """Add ``first_month``, the month of the buyer's first order. Expects one row per buyer and month."""
    return months.withColumn(
        "first_month", F.min("month_start").over(buyer_history_window("month_start"))
    )


def date_range_measures() -> list[Column]:
    """Return aggregate expressions for the ``first_date`` and ``last_date`` of the orders."""
    return [
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    ]


def buyer_months(orders_df: DataFrame, max_orders: int | None = None) -> DataFrame:
    """Return orders, revenue, first and last date per buyer and ``month_start``, plus the buyer's first month."""
    month = truncate_to_month("order_date")
    date_aggs = date_range_measures()
    return with_first_month(
        aggregate_by_buyer_period(
            orders_df, "month_start", month, *date_aggs, max_orders=max_orders
        )
    )


def total_measures(
    as_of: date | None = None, prefix: str = "", since: date | None = None
) -> list[Column]:
    """Return ``orders``, ``spend``, ``first_date`` and ``last_date`` aggregates from ``since`` through ``as_of``."""
    in_range = lit(True) if as_of is None else col("order_date") <= as_of
    if since is not None:
        in_range &= col("order_date") >= since
    order_date = when(in_range, col("order_date"))
    return [
        F.count(order_date).alias(f"{prefix}orders"),
        money_sum("price", in_range).alias(f"{prefix}spend"),
        F.min(order_date).alias(f"{prefix}first_date"),
        F.max(order_date).alias(f"{prefix}last_date"),
    ]


def buyer_totals(
    orders_df: DataFrame, as_of: date | None = None, max_orders: int | None = None
) -> DataFrame:
    """Return each buyer's order count, spend, and first and last date. Orders after ``as_of`` are ignored."""
    return aggregate_by_buyer(
        orders_df, *total_measures(as_of), max_orders=max_orders
    ).filter(col("orders") > 0)


def combine_totals(totals: DataFrame) -> DataFrame:
    """Merge :func:`buyer_totals` rows computed over disjoint sets of orders into one row per buyer."""
    return totals.groupBy("user_id").agg(
        F.sum("orders").alias("orders"),
        money_sum("spend").alias("spend"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def order_sort_key() -> Column:
    """Return a struct that sorts orders by date, then id, then price."""
    return struct("order_date", "order_id", "price")


def first_orders(orders_df: DataFrame) -> DataFrame:
    """Return the full row of each buyer's first order."""
    first_orders_df = orders_df.groupBy("user_id").agg(
        F.min(order_sort_key()).alias("first")
    )
    return first_orders_df.select(
        "user_id", "first.order_id", "first.price", "first.order_date"
    )


def snapshot_index(dates: Sequence[date]) -> Column:
    """Return the index of the first of the ascending ``dates`` on or after the order date, else ``len(dates)``."""
    if not dates or list(dates) != sorted(set(dates)):
        raise ValueError("snapshot dates must be given in ascending order, each once")
    index = when(col("order_date") <= dates[0], 0)
    for position, as_of in enumerate(dates[1:], start=1):
        index = index.when(col("order_date") <= as_of, position)
    return index.otherwise(len(dates))


def buyer_snapshots(
    orders_df: DataFrame, dates: Sequence[date], max_orders: int | None = None
) -> DataFrame:
    """Return cumulative totals and the first order's price for each buyer who has ordered by each ``as_of`` date.

    Orders are scanned once regardless of the number of dates. Rows are exploded only after the last shuffle,
    when a buyer's running totals are forward-filled across the snapshot dates before their next order.
    """
    periods_df = aggregate_by_buyer_period(
        orders_df,
        "step",
        snapshot_index(dates),
        F.min(order_sort_key()).alias("first"),
        F.max("order_date").alias("last_date"),
        max_orders=max_orders,
    )
    running_window = buyer_running_window("step")
    running_df = periods_df.filter(col("step") < len(dates)).select(
        "user_id",
        sequence("step", lead("step", 1, len(dates)).over(running_window) - 1).alias(
            "steps"
        ),
        F.sum("orders").over(running_window).alias("orders"),
        F.sum("revenue").over(running_window).cast(MONEY_TYPE).alias("spend"),
        first("first.order_date").over(running_window).alias("first_date"),
        "last_date",
        first("first.price").over(running_window).alias("first_price"),
    )
    exploded_df = running_df.withColumn("step", explode("steps"))
    return exploded_df.withColumn("as_of", lit(list(dates))[col("step")]).drop(
        "step", "steps"
    )


def order_counts(orders_df: DataFrame) -> DataFrame:
    """Return the number of ``orders`` per buyer."""
    return orders_df.groupBy("user_id").agg(F.count("*").alias("orders"))


def _activity_ordering() -> list[Column]:
    return [desc("orders"), asc("user_id")]


def activity_ranking(orders_df: DataFrame) -> DataFrame:
    """Rank buyers by descending order count and add their percentage of all orders."""
    ranked_df = add_row_number(
        order_counts(orders_df), _activity_ordering(), "position"
    )
    total_orders = ranked_df.agg(F.sum("orders")).scalar()
    orders_pct = (100 * fraction("orders", total_orders)).alias("orders_pct")
    return ranked_df.select("user_id", "orders", orders_pct, "position")


def most_active(orders_df: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` buyers by order count with their ``position``, breaking ties by lowest id."""
    top_buyers_df = order_counts(orders_df).orderBy(_activity_ordering()).limit(count)
    return top_buyers_df.withColumn(
        "position", row_number().over(Window.orderBy(_activity_ordering()))
    )


def top_accounts_by_year(orders_df: DataFrame, count: int = 10) -> DataFrame:
    """Return orders, revenue and active days per year for the ``count`` most active buyers."""
    top_buyers_df = most_active(orders_df, count).select("user_id", "position")
    by_year = orders_df.join(broadcast(top_buyers_df), "user_id").groupBy(
        "user_id", F.year("order_date").alias("order_year"), "position"
    )
    return by_year.agg(
        F.count("*").alias("orders"),
        money_sum("price").alias("revenue"),
        count_distinct("order_date").cast("int").alias("active_days"),
    )


def rank_by_recency(df: DataFrame) -> DataFrame:
    """Sort by descending ``order_date`` and add a ``position`` equal to 1 plus the number of later rows.

    Only the daily counts, whose size is bounded by the date range, are ranked and broadcast.
    """
    date_desc = desc_nulls_last("day")
    daily_df = df.groupBy(col("order_date").alias("day")).agg(
        F.count("*").alias("rows")
    )
    ranks_df = daily_df.select(
        "day",
        (F.sum("rows").over(Window.orderBy(date_desc)) - col("rows") + 1).alias(
            "position"
        ),
    )
    same_day = col("order_date").eqNullSafe(col("day"))
    return df.join(broadcast(ranks_df), same_day).drop("day").orderBy("position")


def revenue_bridge(orders_df: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Split each year's revenue change into new, won-back, expansion, contraction and lost revenue.

    A buyer's spend counts towards its own year, and as lost revenue in the next if they do not order then.
    """
    buyer_years_df = aggregate_by_buyer_period(
        orders_df, "order_year", F.year("order_date")
    )
    window = buyer_running_window("order_year")
    year = col("order_year")
    spend = col("revenue")
    changes_df = buyer_years_df.select(
        year,
        spend,
        (year - lag(year).over(window)).alias("years_away"),
        (spend - lag(spend).over(window)).alias("change"),
        (lead(year).over(window) - year).eqNullSafe(1).alias("stays"),
    )
    is_order_year = col("booked_in") == year
    year_gap = col("years_away")
    change = col("change")
    exploded_df = changes_df.withColumn("booked_in", explode(array(year, year + 1)))
    year_spine_df = orders_df.sparkSession.range(
        first_year, last_year + 1, numPartitions=1
    ).toDF("booked_in")
    bridge_df = (
        exploded_df.unionByName(year_spine_df, allowMissingColumns=True)
        .groupBy("booked_in")
        .agg(
            money_sum(spend, ~is_order_year).alias("prior_revenue"),
            money_sum(spend, is_order_year & year_gap.isNull()).alias("new_revenue"),
            money_sum(spend, is_order_year & (year_gap > 1)).alias("won_back_revenue"),
            money_sum(change, is_order_year & (year_gap == 1) & (change > 0)).alias(
                "expansion"
            ),
            money_sum(-change, is_order_year & (year_gap == 1) & (change < 0)).alias(
                "contraction"
            ),
            money_sum(spend, ~is_order_year & ~col("stays")).alias("lost_revenue"),
            money_sum(spend, is_order_year).alias("revenue"),
        )
    )
    in_range_df = bridge_df.filter(col("booked_in").between(first_year, last_year))
    return in_range_df.select(
        col("booked_in").cast("int").alias("order_year"), *bridge_df.columns[1:]
    ).orderBy("order_year")


def churn_summary(orders_df: DataFrame, year: int) -> DataFrame:
    """Return one row counting buyers who ordered in ``year`` but not the next, with their percent of all buyers."""
    order_year = F.year("order_date")
    buyers_df = aggregate_by_buyer(
        orders_df,
        bool_or(order_year == year).alias("bought"),
        bool_or(order_year == year + 1).alias("stayed"),
    )
    counts_df = buyers_df.agg(
        lit(year).alias("base_year"),
        F.count("*").alias("all_users"),
        count_if("bought").alias("base_users"),
        count_if(col("bought") & ~col("stayed")).alias("churned_users"),
    )
    return counts_df.withColumn(
        "churned_pct", percent("churned_users", "all_users", 0).cast("int")
    )


def spend_quantiles(orders_df: DataFrame, num_quantiles: int, name: str) -> DataFrame:
    """Split buyers into quantiles by descending spend and return each one's revenue and cumulative share."""
    quantiles_df = ntile_totals(
        buyer_totals(orders_df), "spend", num_quantiles, descending=True
    )
    summary_df = quantiles_df.select(
        "group", "rows", "lowest", "highest", "total"
    ).toDF(name, "users", "min_spend", "max_spend", "revenue")
    share = fraction(
        F.sum("revenue").over(Window.orderBy(name)),
        F.sum("revenue").over(unpartitioned_window()),
    )
    return summary_df.withColumn("cumulative_share", share)
