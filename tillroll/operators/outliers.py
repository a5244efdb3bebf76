"""Detect price outliers and days with anomalous or missing orders."""

import math
from dataclasses import astuple, dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    dayofweek,
    first,
    floor,
    get,
    lit,
    log,
    size,
    sort_array,
    when,
)

from tillroll.functions.money import PRICE_TYPE, count_sum, fraction, null_to_zero
from tillroll.functions.parsing import ZERO_DATE
from tillroll.operators.changes import delete_where
from tillroll.operators.cleaning import PriceBand
from tillroll.operators.periods import fill_missing_days
from tillroll.operators.skew import lookup_join
from tillroll.sources.literals import create_literal_df
from tillroll.sources.scratch import materialize

TRIMMING_LOG_SCHEMA = f"round_no int, rows_before bigint, rows_removed bigint, min_price {PRICE_TYPE}, max_price {PRICE_TYPE}"


def price_outliers_with_buyer_stats(
    raw_df: DataFrame, price_band: PriceBand
) -> DataFrame:
    """Return orders with non-positive or above-band prices, plus the count and mean of the buyer's in-band prices."""
    price = col("price")
    dated_df = delete_where(raw_df, col("o_date") == ZERO_DATE)
    outlier_kind = (
        when(price < 0, "negative").when(price == 0, "zero").otherwise("huge")
    )
    # Spark orders NaN above infinity, so the first condition excludes both.
    is_outlier = (F.abs(price) < math.inf) & (
        (price <= 0) | (price > price_band.highest)
    )
    outliers = dated_df.filter(is_outlier).select(
        "id_o", "user_id", "price", outlier_kind.alias("kind")
    )
    buyer_stats = (
        dated_df.filter(price_band.holds(price))
        .groupBy("user_id")
        .agg(count("*").alias("ordinary_orders"), avg(price).alias("ordinary_mean"))
    )
    return lookup_join(outliers, buyer_stats, "user_id", "left").withColumn(
        "ordinary_orders", null_to_zero("ordinary_orders")
    )


@dataclass(frozen=True)
class _Trim:
    number: int
    rows_before: int
    rows_removed: int
    min_price: Decimal
    max_price: Decimal


def _log_price_moments(
    price_counts: DataFrame, condition: Column, centre: float
) -> Row:
    """Return the row count, price range and first two log-price moments about ``centre`` for matching prices."""
    row_count = col("rows")
    offset = log("price") - centre
    return (
        price_counts.filter(condition)
        .agg(
            count_sum(row_count).alias("rows"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
            (F.sum(row_count * offset) / F.sum(row_count)).alias("offset"),
            (F.sum(row_count * offset * offset) / F.sum(row_count)).alias("square"),
        )
        .first()
    )


def trim_prices(
    orders: DataFrame, num_stddevs: float = 3.0
) -> tuple[DataFrame, DataFrame]:
    """Remove outlier orders by sigma-clipping the log price until convergence.

    Returns the remaining orders and a log with one row per iteration. Prices must be positive. The orders are
    scanned once to build a count per price. The remaining prices always form a range, so each iteration is a
    single aggregation over those counts and the query plan never grows.
    """
    if num_stddevs < 1:
        raise ValueError("fewer than one deviation could remove every order")
    price_counts = materialize(orders.groupBy("price").agg(count("*").alias("rows")))
    iterations, mean = [], 0.0
    stats = _log_price_moments(price_counts, lit(True), mean)
    while stats.rows and (not iterations or iterations[-1].rows_removed):
        mean += stats.offset
        is_inlier = col("price").between(stats.lowest, stats.highest)
        if stats.lowest < stats.highest:
            # The tolerance stops floating-point error from dropping a price exactly at the threshold.
            threshold = (
                num_stddevs * math.sqrt(max(stats.square - stats.offset**2, 0.0))
                + 1e-12
            )
            is_inlier &= F.abs(log("price") - mean) <= threshold
        prev_stats = stats
        stats = _log_price_moments(price_counts, is_inlier, mean)
        iterations.append(
            _Trim(
                len(iterations) + 1,
                prev_stats.rows,
                prev_stats.rows - stats.rows,
                stats.lowest,
                stats.highest,
            )
        )
    trimmed_df = orders.filter(
        col("price").between(lit(stats.lowest), lit(stats.highest))
    )
    return trimmed_df, create_literal_df(
        orders.sparkSession, map(astuple, iterations), TRIMMING_LOG_SCHEMA
    )


def anomalous_days(
    daily_df: DataFrame, start: date, end: date, weeks: int = 4, factor: int = 2
) -> DataFrame:
    """Find days with order counts over ``factor`` times above or below the same-weekday median of nearby weeks."""
    weekday_window = Window.partitionBy(dayofweek("order_date")).orderBy("order_date")
    preceding_counts = collect_list("orders").over(
        weekday_window.rowsBetween(-weeks, -1)
    )
    following_counts = collect_list("orders").over(weekday_window.rowsBetween(1, weeks))
    days = fill_missing_days(daily_df.select("order_date", "orders"), start, end)
    days = days.withColumn(
        "around", sort_array(concat(preceding_counts, following_counts))
    )

    mid_index = (size("around") - 1) / 2
    median = (
        get("around", floor(mid_index).cast("int"))
        + get("around", ceil(mid_index).cast("int"))
    ) / 2
    order_count = col("orders")
    direction = when(order_count > median * factor, "high").when(
        order_count * factor < median, "low"
    )
    flagged_df = days.select(
        "order_date",
        "orders",
        median.alias("usual_orders"),
        direction.alias("direction"),
    )
    return flagged_df.filter((col("usual_orders") > 0) & col("direction").isNotNull())


def missing_days(
    daily_df: DataFrame, start: date, end: date, lookback_days: int = 28
) -> DataFrame:
    """Return each day without orders, with its ``gap_start`` and the trading-day averages before the gap.

    ``usual_orders`` and ``usual_revenue`` are null if there were no orders in the preceding ``lookback_days``.
    """
    days = fill_missing_days(daily_df, start - timedelta(days=lookback_days), end)
    date_window = Window.orderBy("order_date")
    lookback = date_window.rowsBetween(-lookback_days, -1)
    has_orders = col("orders") > 0
    baseline_df = days.select(
        "order_date",
        "orders",
        count_if(has_orders).over(date_window).alias("run"),
        *(
            fraction(
                F.sum(measure).over(lookback), count_if(has_orders).over(lookback)
            ).alias(f"usual_{measure}")
            for measure in ("orders", "revenue")
        ),
    )
    gap_window = Window.partitionBy("run").orderBy("order_date")
    return baseline_df.filter(~has_orders & (col("order_date") >= start)).select(
        "order_date",
        first("order_date").over(gap_window).alias("gap_start"),
        first("usual_orders").over(gap_window).alias("usual_orders"),
        first("usual_revenue").over(gap_window).alias("usual_revenue"),
    )


def missing_ranges(
    daily_df: DataFrame, start: date, end: date, lookback_days: int = 28
) -> DataFrame:
    """Return each range of days without orders, with revenue estimated from the preceding trading-day average."""
    return (
        missing_days(daily_df, start, end, lookback_days)
        .groupBy("gap_start")
        .agg(
            F.max("order_date").alias("gap_end"),
            count("*").cast("int").alias("gap_days"),
            (count("*") * F.max("usual_revenue")).alias("estimated_revenue"),
        )
    )
