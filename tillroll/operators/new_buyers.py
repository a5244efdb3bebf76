"""New and returning buyer metrics.

A buyer counts as new for the whole month of their first order, so pass the full order history, not just the
reporting months.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    floor,
    inline,
    lag,
    lit,
    struct,
    trunc,
)

from tillroll.functions.dates import month_end, truncate_to_month, months_since
from tillroll.functions.money import (
    PERCENT_TYPE,
    count_sum,
    money_sum,
    percent,
    percent_change,
    round_to_whole,
)
from tillroll.operators.buyers import aggregate_by_buyer
from tillroll.operators.periods import fill_missing_months
from tillroll.operators.skew import lookup_join
from tillroll.operators.trend import fit_linear_trend

MEASURES = ("orders", "revenue")


def mark_returning(
    orders: DataFrame, month: date | None = None, max_orders: int | None = None
) -> DataFrame:
    """Add ``is_returning``, true if the buyer ordered in an earlier month. Optionally filter to ``month``."""
    first_order_dates = aggregate_by_buyer(
        orders, F.min("order_date").alias("first_date"), max_orders=max_orders
    )
    if month is not None:
        orders = orders.filter(
            col("order_date").between(month.replace(day=1), month_end(month))
        )
    joined_df = lookup_join(orders, first_order_dates, "user_id")
    return joined_df.withColumn(
        "is_returning", col("first_date") < truncate_to_month("order_date")
    ).drop("first_date")


def new_buyer_months(months: DataFrame) -> DataFrame:
    """Aggregate buyer-month rows into unrounded monthly orders and revenue for all buyers and new buyers."""
    is_new = col("month_start") == col("first_month")
    return months.groupBy("month_start").agg(
        count_sum("orders").alias("all_orders"),
        money_sum("revenue").alias("all_revenue"),
        count_sum("orders", is_new).alias("new_orders"),
        money_sum("revenue", is_new).alias("new_revenue"),
        count_if(is_new).alias("new_users"),
    )


def monthly_statistics(months: DataFrame, start: date, num_months: int) -> DataFrame:
    """Return total and new-buyer orders and revenue for ``num_months`` months, with revenue in whole units."""
    return fill_missing_months(new_buyer_months(months), start, num_months).select(
        "month_start",
        "all_orders",
        round_to_whole("all_revenue").alias("all_revenue"),
        "new_orders",
        round_to_whole("new_revenue").alias("new_revenue"),
    )


def statistics_by_group(monthly_stats: DataFrame) -> DataFrame:
    """Unpivot monthly statistics into two rows per month, with ``buyers`` set to 'all' or 'new'."""
    group_structs = [
        struct(
            lit(group).alias("buyers"),
            *(col(f"{group}_{m}").alias(m) for m in MEASURES),
        )
        for group in ("all", "new")
    ]
    return monthly_stats.select("month_start", inline(array(group_structs)))


def statistics_by_month(group_stats: DataFrame) -> DataFrame:
    """Pivot the output of :func:`statistics_by_group` back to one row per month."""
    pivoted = group_stats.groupBy("month_start").pivot("buyers", ["all", "new"])
    return pivoted.agg(*(F.sum(measure).alias(measure) for measure in MEASURES))


def _quarter_number(first_month: Column) -> Column:
    return (
        floor(months_since("month_start", trunc(first_month, "quarter")) / 3) + 1
    ).cast("int")


def monthly_trend(monthly_stats: DataFrame) -> DataFrame:
    """Add returning ("old") buyer measures, month-over-month percent changes and new-buyer shares."""
    month_window = Window.orderBy("month_start")
    columns = [
        col("month_start"),
        _quarter_number(F.min("month_start").over(month_window)).alias("quarter_no"),
    ]
    for name in (
        f"{group}_{measure}" for group in ("all", "new", "old") for measure in MEASURES
    ):
        pct_change = percent_change(name, lag(name).over(month_window))
        columns += [col(name), pct_change.cast(PERCENT_TYPE).alias(f"{name}_pct")]
    returning_cols = {f"old_{m}": col(f"all_{m}") - col(f"new_{m}") for m in MEASURES}
    return monthly_stats.withColumns(returning_cols).select(
        *columns,
        percent("new_orders", "all_orders")
        .cast("decimal(9,2)")
        .alias("new_order_share"),
        percent("new_revenue", "all_revenue")
        .cast("decimal(9,2)")
        .alias("new_revenue_share"),
    )


def quarterly_shares(trend_df: DataFrame) -> DataFrame:
    """Average the monthly new-buyer shares per quarter and fit a linear trend to each share."""
    share_cols = ("order_share", "revenue_share")
    quarterly_df = (
        trend_df.filter(col("all_orders") > 0)
        .groupBy("quarter_no")
        .agg(
            *(
                avg(col(f"new_{share}").cast("double")).alias(share)
                for share in share_cols
            )
        )
    )
    return quarterly_df.withColumns(
        {f"{s}_trend": fit_linear_trend(col(s), col("quarter_no")) for s in share_cols}
    )
