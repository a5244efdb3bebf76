"""Repeat purchase metrics: how many buyers order again, and how soon.

All metrics start from a buyer's first few orders or from one row per buyer and day, which keeps per-buyer state small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    floor,
    lag,
    lead,
    row_number,
    sort_array,
    unix_date,
    when,
)

from tillroll.functions.money import fraction, null_to_zero
from tillroll.operators.buyers import (
    buyer_days,
    date_range_measures,
    buyer_running_window,
    order_counts,
    aggregate_by_buyer_period,
    buyer_history_window,
)
from tillroll.operators.periods import unpartitioned_window
from tillroll.operators.ranking import expand_ranges


def _days_since_previous() -> Column:
    return datediff(
        "order_date", lag("order_date").over(buyer_running_window("order_date"))
    )


def _earliest_dates(orders: DataFrame, min_orders: int, max_orders: int) -> DataFrame:
    """Return the ``orders`` count and sorted ``dates`` for buyers with ``min_orders`` to ``max_orders`` orders.

    ``max_orders + 1`` rows are enough to exclude a buyer, so each task drops the rest before the shuffle.
    """
    numbered = orders.withColumn(
        "order_no", row_number().over(buyer_running_window("order_date"))
    )
    return (
        numbered.filter(col("order_no") <= max_orders + 1)
        .groupBy("user_id")
        .agg(
            count("*").alias("orders"),
            sort_array(collect_list("order_date")).alias("dates"),
        )
        .filter(col("orders").between(min_orders, max_orders))
    )


def purchase_history(
    orders: DataFrame, min_orders: int = 2, max_orders: int = 10
) -> DataFrame:
    """Return the order count and sorted, comma-separated order dates for buyers within the order count limits."""
    dates = array_join(col("dates").cast("array<string>"), ", ").alias("order_dates")
    return _earliest_dates(orders, min_orders, max_orders).select(
        "user_id", "orders", dates
    )


def _first_order_gaps(orders: DataFrame) -> DataFrame:
    """Return each buyer's ``orders`` count and ``gap_days`` from first to second order (null for one-time buyers)."""
    running_window = buyer_running_window("order_date")
    days_to_next = datediff(lead("order_date").over(running_window), "order_date")
    daily_gaps = buyer_days(orders).select(
        "user_id",
        F.sum("orders").over(buyer_history_window("order_date")).alias("orders"),
        when(col("orders") > 1, 0).otherwise(days_to_next).alias("gap_days"),
        row_number().over(running_window).alias("day_no"),
    )
    return daily_gaps.filter(col("day_no") == 1).drop("day_no")


def days_to_second_order(orders: DataFrame, max_orders: int = 49) -> DataFrame:
    """Return ``gap_days`` from first to second order (0 if same day) for buyers with 2 to ``max_orders`` orders."""
    gap = datediff(col("dates")[1], col("dates")[0]).alias("gap_days")
    return _earliest_dates(orders, 2, max_orders).select("user_id", gap)


def gap_statistics(gaps: DataFrame) -> DataFrame:
    """Return a single row with the number of gaps and their minimum, maximum and mean length."""
    return gaps.agg(
        count("*").alias("users"),
        F.min("gap_days").alias("min_days"),
        F.max("gap_days").alias("max_days"),
        avg("gap_days").alias("mean_days"),
    )


def second_purchase_curve(orders: DataFrame) -> DataFrame:
    """Return the cumulative count and share of all buyers who placed a second order within each gap length."""
    histogram = (
        _first_order_gaps(orders).groupBy("gap_days").agg(count("*").alias("users"))
    )
    cumulative_users = F.sum("users").over(Window.orderBy(asc_nulls_last("gap_days")))
    cumulative_share = fraction(
        cumulative_users, F.sum("users").over(unpartitioned_window())
    )
    curve = histogram.withColumns(
        {"users_within": cumulative_users, "share_within": cumulative_share}
    )
    return curve.filter(col("gap_days").isNotNull())


def buyers_by_order_count(orders: DataFrame) -> DataFrame:
    """Return the number of ``users`` for each ``orders`` count.

    The result is small: n orders yield fewer than sqrt(2n) distinct counts.
    """
    return order_counts(orders).groupBy("orders").agg(count("*").alias("users"))


def order_number_funnel(orders: DataFrame) -> DataFrame:
    """Return the buyers reaching each order number, the conversion from the previous step and the mean gap in days.

    Individual orders are never numbered. Only a day's first order can have a nonzero gap, and its number is derived
    from the daily counts. The buyer count is constant between two consecutive lifetime order counts.
    """
    count_window = Window.orderBy("orders")
    step_ranges = buyers_by_order_count(orders).select(
        (lag("orders", 1, 0).over(count_window) + 1).alias("from_no"),
        col("orders").alias("to_no"),
        F.sum("users").over(Window.orderBy(desc("orders"))).alias("users"),
        lag("users").over(count_window).alias("just_left"),
    )
    first_order_no = (
        F.sum("orders").over(buyer_running_window("order_date")) - col("orders") + 1
    )
    gap_totals = (
        buyer_days(orders)
        .select(first_order_no.alias("order_no"), _days_since_previous().alias("days"))
        .groupBy("order_no")
        .agg(F.sum("days").alias("days"))
    )
    steps = expand_ranges(step_ranges, "from_no", "to_no", "order_no").join(
        gap_totals, "order_no", "left"
    )
    order_no = col("order_no")
    users = col("users")
    previous_users = when(
        order_no == col("from_no"), users + col("just_left")
    ).otherwise(users)
    return steps.select(
        order_no,
        users,
        fraction(users, previous_users).alias("share_of_previous"),
        when(order_no > 1, fraction(null_to_zero("days"), users)).alias(
            "mean_gap_days"
        ),
    )


def merge_sessions(sessions: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each buyer's sessions that overlap or are at most ``max_gap_days`` apart.

    Expects the columns ``user_id, first_date, last_date, orders, revenue``. The merge is associative, so
    applying it incrementally gives the same result as a single pass.
    """
    buyer_window = Window.partitionBy("user_id").orderBy("first_date", "last_date")
    max_previous_end = F.max("last_date").over(
        buyer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "opens", datediff("first_date", max_previous_end) > max_gap_days
    )
    sessionized = flagged.withColumn("spell", count_if("opens").over(buyer_window))
    merged = sessionized.groupBy("user_id", "spell").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast(dict(sessions.dtypes)["revenue"]).alias("revenue"),
    )
    return merged.drop("spell")


def partial_sessions(orders: DataFrame, max_gap_days: int) -> DataFrame:
    """Pre-aggregate each buyer's orders into date buckets that are too short to contain a session boundary."""
    date_bucket = floor(unix_date("order_date") / (max_gap_days + 1))
    bucket_totals = aggregate_by_buyer_period(
        orders, "stretch", date_bucket, *date_range_measures()
    )
    return bucket_totals.select(
        "user_id", "first_date", "last_date", "orders", "revenue"
    )


def buying_spells(orders: DataFrame, max_gap_days: int = 90) -> DataFrame:
    """Sessionize each buyer's orders, starting a new session after a gap of more than ``max_gap_days``."""
    return merge_sessions(partial_sessions(orders, max_gap_days), max_gap_days)
