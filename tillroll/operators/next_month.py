"""Forecast a month's revenue from the previous month's buyers.

The forecast is ``(light + frequent) * (1 + uplift)``: the run rate of active buyers with one or two orders,
the revenue of frequent buyers, and the new-buyer revenue share for the same period last year.

``buyer_months_df`` is the output of :func:`tillroll.operators.buyers.buyer_months`. A single pass over it is
enough to forecast any number of months.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count_if,
    datediff,
    dayofmonth,
    lag,
    lit,
    try_divide,
    when,
)

from tillroll.functions.dates import truncate_to_month, shift_month
from tillroll.functions.money import (
    MONEY_TYPE,
    PERCENT_TYPE,
    fraction,
    money_sum,
    null_to_zero,
    percent,
    rounded_ratio,
)
from tillroll.operators.buyers import (
    buyer_running_window,
    aggregate_by_buyer,
    total_measures,
)
from tillroll.operators.periods import fill_missing_months

HISTORY_MONTHS = 13
DAYS_PER_MONTH = 30
MEAN_PRICE = "decimal(22,6)"


@dataclass(frozen=True)
class ActivityRules:
    """Thresholds for classifying active light buyers and frequent buyers."""

    single_order_months: int = 6
    two_order_months: int = 7
    gap_under_days: int = 60
    frequent_orders: int = 3

    def is_light(
        self, month: Column, order_count: Column, first_date: Column, last_date: Column
    ) -> Column:
        """Check whether the history before ``month`` has exactly one recent order, or two in quick succession."""
        has_one_recent = (order_count == 1) & (
            first_date >= add_months(month, -self.single_order_months)
        )
        has_two_recent = (order_count == 2) & (
            first_date >= add_months(month, -self.two_order_months)
        )
        return has_one_recent | (
            has_two_recent & (datediff(last_date, first_date) < self.gap_under_days)
        )


DEFAULT_ACTIVITY_RULES = ActivityRules()


def history_span(month: date) -> tuple[date, date]:
    """Return the first and last day of the lookback period used to forecast ``month``."""
    return shift_month(month, -HISTORY_MONTHS), month.replace(day=1) - timedelta(days=1)


def light_buyers(
    orders: DataFrame,
    month: date,
    rules: ActivityRules = DEFAULT_ACTIVITY_RULES,
    max_orders: int | None = None,
) -> DataFrame:
    """Return the active light buyers before ``month``, with their order count, mean price and last order date."""
    start, end = history_span(month)
    buyers = aggregate_by_buyer(
        orders, *total_measures(end, since=start), max_orders=max_orders
    )
    is_light = rules.is_light(
        lit(month.replace(day=1)), col("orders"), col("first_date"), col("last_date")
    )
    mean_price = (col("spend") / col("orders")).cast(MEAN_PRICE).alias("avg_price")
    return buyers.filter(is_light).select(
        "user_id", col("orders").cast("int"), mean_price, "last_date"
    )


def mark_listed_light_buyers(
    buyer_months_df: DataFrame, light_buyers_df: DataFrame
) -> DataFrame:
    """Join ``avg_price`` from the output of :func:`light_buyers` onto the month of each buyer's last order."""
    last_order_months = light_buyers_df.select(
        "user_id", truncate_to_month("last_date"), "avg_price"
    )
    return buyer_months_df.join(last_order_months, ["user_id", "month_start"], "left")


def mark_light_buyers(
    buyer_months_df: DataFrame, rules: ActivityRules = DEFAULT_ACTIVITY_RULES
) -> DataFrame:
    """Add ``avg_price`` to each row where the buyer is an active light buyer at month end.

    Looking back two rows is sufficient: three months with orders already imply more than two orders.
    """
    next_month = add_months("month_start", 1)
    buyer_window = buyer_running_window("month_start")

    def lag_if_recent(name: str, offset: int) -> Column:
        is_recent = lag("month_start", offset).over(buyer_window) >= add_months(
            next_month, -HISTORY_MONTHS
        )
        return when(is_recent, lag(name, offset).over(buyer_window))

    history_cols = {
        "_orders": col("orders")
        + null_to_zero(lag_if_recent("orders", 1))
        + null_to_zero(lag_if_recent("orders", 2)),
        "_spend": col("revenue") + null_to_zero(lag_if_recent("revenue", 1)),
        "_since": coalesce(lag_if_recent("first_date", 1), "first_date"),
    }
    is_light = rules.is_light(
        next_month, col("_orders"), col("_since"), col("last_date")
    )
    mean_price = when(is_light, (col("_spend") / col("_orders")).cast(MEAN_PRICE))
    return (
        buyer_months_df.withColumns(history_cols)
        .withColumn("avg_price", mean_price)
        .drop(*history_cols)
    )


def _light_measures() -> list[Column]:
    """Return aggregates over light buyers: the sum of mean prices and the count of distinct last-order days."""
    day_bit = call_function("shiftleft", lit(1), dayofmonth("last_date") - 1)
    # A month's days fit in one integer bitmask, which avoids the extra shuffle of a distinct count.
    distinct_days = bit_count(bit_or(when(col("avg_price").isNotNull(), day_bit)))
    return [F.sum("avg_price").alias("light_sum"), distinct_days.alias("light_days")]


def inputs_for_month(
    orders: DataFrame,
    month: date,
    rules: ActivityRules = DEFAULT_ACTIVITY_RULES,
    max_orders: int | None = None,
) -> DataFrame:
    """Compute :func:`forecast_inputs` for one month directly from orders, in a single shuffle by buyer."""
    start, end = history_span(month)
    month_filters = {
        n: truncate_to_month("order_date") == shift_month(month, -n)
        for n in (0, 1, 12, 13)
    }
    buyers = aggregate_by_buyer(
        orders,
        *total_measures(end, since=start),
        *(
            money_sum("price", in_month).alias(f"revenue_{n}")
            for n, in_month in month_filters.items()
        ),
        count_if(month_filters[1]).alias("recent_orders"),
        F.min("order_date").alias("first_ever"),
        max_orders=max_orders,
    )
    first_day = lit(month.replace(day=1))
    recent_orders = col("recent_orders")
    is_light = rules.is_light(
        first_day, col("orders"), col("first_date"), col("last_date")
    ) & (recent_orders > 0)
    mean_price = when(is_light, try_divide("spend", "orders").cast(MEAN_PRICE))
    return buyers.withColumn("avg_price", mean_price).agg(
        first_day.alias("month_start"),
        money_sum("revenue_0").alias("actual"),
        *_light_measures(),
        money_sum("revenue_1", recent_orders >= rules.frequent_orders).alias(
            "frequent_revenue"
        ),
        *(money_sum(f"revenue_{n}").alias(f"revenue_{n}") for n in (12, 13)),
        *(
            money_sum(
                f"revenue_{n}", col("first_ever") >= shift_month(month, -n)
            ).alias(f"new_revenue_{n}")
            for n in (12, 13)
        ),
    )


def forecast_inputs(
    marked_months: DataFrame,
    start: date,
    num_months: int = 1,
    rules: ActivityRules = DEFAULT_ACTIVITY_RULES,
) -> DataFrame:
    """Compute unrounded forecast inputs for ``num_months`` months from buyer-month rows with light buyers marked."""
    monthly_df = marked_months.groupBy("month_start").agg(
        money_sum("revenue").alias("revenue"),
        money_sum("revenue", col("month_start") == col("first_month")).alias(
            "new_revenue"
        ),
        money_sum("revenue", col("orders") >= rules.frequent_orders).alias(
            "frequent_revenue"
        ),
        *_light_measures(),
    )
    window = Window.orderBy("month_start")
    inputs = fill_missing_months(
        monthly_df, shift_month(start, -HISTORY_MONTHS), HISTORY_MONTHS + num_months
    ).select(
        "month_start",
        col("revenue").alias("actual"),
        *(
            lag(name).over(window).alias(name)
            for name in ("light_sum", "light_days", "frequent_revenue")
        ),
        *(
            lag(name, n).over(window).alias(f"{name}_{n}")
            for name in ("revenue", "new_revenue")
            for n in (12, 13)
        ),
    )
    return inputs.filter(col("month_start") >= start.replace(day=1))


def rounded_forecast(inputs: DataFrame, uplift: Decimal | None = None) -> DataFrame:
    """Compute the reported forecast, rounding each component before it is used in the next step.

    If provided, ``uplift`` overrides last year's new-buyer revenue share.
    """
    shares = [rounded_ratio(f"new_revenue_{n}", f"revenue_{n}", 2) for n in (12, 13)]
    uplift_col = (
        ((shares[0] + shares[1]) / 2).cast("decimal(4,3)")
        if uplift is None
        else lit(Decimal(str(uplift)))
    )
    light_revenue = (
        null_to_zero(rounded_ratio("light_sum", "light_days", 2)) * DAYS_PER_MONTH
    )
    components = {"light_revenue": light_revenue.cast(MONEY_TYPE), "uplift": uplift_col}
    forecast = (
        (col("light_revenue") + col("frequent_revenue")) * (1 + col("uplift"))
    ).cast(MONEY_TYPE)
    return inputs.withColumns(components).select(
        "month_start",
        "light_revenue",
        "frequent_revenue",
        "uplift",
        forecast.alias("forecast"),
        "actual",
        percent(forecast, "actual").cast(PERCENT_TYPE).alias("forecast_pct"),
    )


def unrounded_forecast(inputs: DataFrame) -> DataFrame:
    """Compute the unrounded forecast alongside actual revenue, for backtesting."""
    uplift = (
        fraction("new_revenue_12", "revenue_12")
        + fraction("new_revenue_13", "revenue_13")
    ) / 2
    light_revenue = null_to_zero(fraction("light_sum", "light_days")) * DAYS_PER_MONTH
    forecast = (light_revenue + col("frequent_revenue")) * (1 + uplift)
    forecast_pct = (100 * fraction(forecast, "actual")).alias("forecast_pct")
    return inputs.select(
        "month_start", forecast.alias("forecast"), "actual", forecast_pct
    )
