"""Lifecycle segmentation: each buyer belongs to exactly one segment on any given date."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lag,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from tillroll.functions.money import MONEY_TYPE, PERCENT_TYPE, money_sum, null_to_zero
from tillroll.operators.buyers import (
    buyer_snapshots,
    buyer_running_window,
    order_sort_key,
    aggregate_by_buyer,
    aggregate_by_buyer_period,
    snapshot_index,
    total_measures,
)

UNCLASSIFIED = "unclassified"
SEGMENTS = ("new", "regular", "lost", "vip", "supervip", UNCLASSIFIED)
NO_SEGMENT = "none"


@dataclass(frozen=True)
class LifecycleRules:
    """Segmentation thresholds: inactivity limits, plus the first-order price and order pace for VIP status."""

    new_days: int = 90
    regular_days: int = 120
    vip_price: int = 50_000
    vip_pace_days: int = 61

    def segment(self, as_of: Column) -> Column:
        """Derive a buyer's segment from ``orders``, ``first_price``, ``first_date`` and ``last_date``.

        Pace is the days since the first order divided by the order count, minus one, rounded half up. A repeat
        buyer exactly at the VIP price or pace threshold matches no segment and is 'unclassified'.
        """
        order_count = col("orders")
        first_price = col("first_price")
        days_inactive = datediff(as_of, "last_date")
        pace_days = (
            call_function(
                "div", 2 * datediff(as_of, "first_date") + order_count, 2 * order_count
            )
            - 1
        )
        above_vip_price = first_price > self.vip_price
        return (
            when(
                order_count == 1,
                when(days_inactive <= self.new_days, "new").otherwise("lost"),
            )
            .when(
                first_price < self.vip_price,
                when(days_inactive <= self.regular_days, "regular").otherwise("lost"),
            )
            .when(above_vip_price & (pace_days > self.vip_pace_days), "vip")
            .when(above_vip_price & (pace_days < self.vip_pace_days), "supervip")
            .otherwise(UNCLASSIFIED)
            .alias("segment")
        )


DEFAULT_LIFECYCLE_RULES = LifecycleRules()
_TOTALS = ("orders", "spend", "first_date", "last_date")


def segments_as_of(
    orders: DataFrame,
    as_of: date,
    rules: LifecycleRules = DEFAULT_LIFECYCLE_RULES,
    max_orders: int | None = None,
) -> DataFrame:
    """Return the segment and totals of each buyer with an order on or before ``as_of``, in a single shuffle."""
    first_order = F.min(when(col("order_date") <= as_of, order_sort_key()))
    buyers = aggregate_by_buyer(
        orders,
        *total_measures(as_of),
        first_order["price"].alias("first_price"),
        max_orders=max_orders,
    )
    return buyers.filter(col("orders") > 0).select(
        "user_id", rules.segment(lit(as_of)), *_TOTALS
    )


def segment_snapshots(
    orders: DataFrame,
    dates: Sequence[date],
    rules: LifecycleRules = DEFAULT_LIFECYCLE_RULES,
    max_orders: int | None = None,
) -> DataFrame:
    """Compute :func:`segments_as_of` for several ascending dates in one scan, adding an ``as_of`` column."""
    buyers = buyer_snapshots(orders, dates, max_orders)
    return buyers.select("as_of", "user_id", rules.segment(col("as_of")), *_TOTALS)


def segment_counts(
    orders: DataFrame,
    dates: Sequence[date],
    rules: LifecycleRules = DEFAULT_LIFECYCLE_RULES,
    max_orders: int | None = None,
) -> DataFrame:
    """Count ``users`` per date and segment, using a single shuffle of two small values per buyer and date."""
    order_dates = {
        as_of: when(col("order_date") <= as_of, col("order_date")) for as_of in dates
    }
    states = [
        struct(
            lit(as_of).alias("as_of"),
            count(order_date).alias("orders"),
            F.max(order_date).alias("last_date"),
        )
        for as_of, order_date in order_dates.items()
    ]
    first_order = F.min(order_sort_key())
    first_order_cols = first_order["order_date"].alias("first_date"), first_order[
        "price"
    ].alias("first_price")
    buyers = aggregate_by_buyer(
        orders, *first_order_cols, array(states).alias("states"), max_orders=max_orders
    )
    snapshots = buyers.select("first_date", "first_price", inline("states")).filter(
        col("orders") > 0
    )
    return snapshots.groupBy("as_of", rules.segment(col("as_of"))).agg(
        count("*").alias("users")
    )


def segment_totals(snapshots: DataFrame) -> DataFrame:
    """Aggregate ``users`` and their cumulative ``revenue`` per date and segment."""
    return snapshots.groupBy("as_of", "segment").agg(
        count("*").alias("users"), money_sum("spend").alias("revenue")
    )


def source_totals(
    orders: DataFrame, dates: Sequence[date], max_orders: int | None = None
) -> DataFrame:
    """Compute cumulative ``users`` and ``revenue`` per date without segmenting, to reconcile segment totals."""
    buyer_periods = aggregate_by_buyer_period(
        orders, "step", snapshot_index(dates), max_orders=max_orders
    )
    period_totals = (
        buyer_periods.withColumn(
            "is_first", row_number().over(buyer_running_window("step")) == 1
        )
        .groupBy("step")
        .agg(count_if("is_first").alias("users"), money_sum("revenue").alias("revenue"))
    )
    single_row_df = orders.sparkSession.range(1, numPartitions=1)
    date_spine = single_row_df.select(
        posexplode(lit(list(dates))).alias("step", "as_of")
    )
    running_window = Window.orderBy("step")
    return date_spine.join(broadcast(period_totals), "step", "left").select(
        "as_of",
        null_to_zero(F.sum("users").over(running_window)).alias("users"),
        null_to_zero(F.sum("revenue").over(running_window))
        .cast(MONEY_TYPE)
        .alias("revenue"),
    )


def segment_trend(totals: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Pivot each segment's user counts by date and add the mean percent change between consecutive dates.

    Columns are named like ``users_jan``, or like ``users_20170131`` if month names would collide. A segment
    that is empty on any of the dates has no mean change and is dropped.
    """
    if len(dates) < 2:
        raise ValueError("a trend needs at least two dates")
    date_by_col = {f"users_{day:%b}".lower(): day for day in dates}
    if len(date_by_col) < len(dates):
        date_by_col = {f"users_{day:%Y%m%d}": day for day in dates}
    counts = [
        F.sum(when(col("as_of") == day, col("users"))).alias(name)
        for name, day in date_by_col.items()
    ]
    pivoted_df = totals.groupBy("segment").agg(*counts).dropna()
    pct_changes = [
        (100 * (col(current) - col(previous))).cast("decimal(38,22)")
        / col(previous).cast("decimal(14,0)")
        for previous, current in pairwise(date_by_col)
    ]
    total = aggregate(
        array(pct_changes), lit(0).cast("decimal(38,22)"), _add_preserving_scale
    )
    # Repeating decimals can sum to an exact rounding tie; rounding to 18 places first restores that tie.
    mean_change = F.round(F.round(total / len(pct_changes), 18), 2)
    return pivoted_df.withColumn("mean_change_pct", mean_change.cast(PERCENT_TYPE))


def _add_preserving_scale(total: Column, term: Column) -> Column:
    return (total + term).cast("decimal(38,22)")


def buyer_transitions(snapshots: DataFrame, first_date: date) -> DataFrame:
    """Return each buyer's previous ('none' if new) and current segment for every date after ``first_date``."""
    from_segment = (
        lag("segment", 1, NO_SEGMENT)
        .over(buyer_running_window("as_of"))
        .alias("from_segment")
    )
    transitions = snapshots.select(
        "as_of", "user_id", from_segment, col("segment").alias("to_segment")
    )
    return transitions.filter(col("as_of") > first_date)


def count_transitions(transitions: DataFrame) -> DataFrame:
    """Count ``users`` per date and segment transition, including buyers whose segment did not change."""
    return transitions.groupBy("as_of", "from_segment", "to_segment").agg(
        count("*").alias("users")
    )


def project_segments(transition_counts: DataFrame, steps: int = 12) -> DataFrame:
    """Project segment sizes by repeatedly applying one period's transition rates and first-time buyer counts.

    A segment that was empty at the start of that period is treated as absorbing: its members never leave.
    """
    segments = lit(list(SEGMENTS))

    def get_count(src: Column, dst: Column) -> Column:
        return null_to_zero(try_element_at("moves", array(src, dst)))

    def sum_segments(term: Callable[[Column], Column]) -> Column:
        return aggregate(segments, lit(0.0), lambda acc, segment: acc + term(segment))

    def get_transition_rate(src: Column, dst: Column) -> Column:
        rate = try_divide(
            get_count(src, dst), sum_segments(lambda segment: get_count(src, segment))
        )
        return coalesce(rate, (src == dst).cast("double"))

    def compute_sizes(flow: Callable[[Column, Column], Column]) -> Column:
        sizes = transform(
            segments,
            lambda dst: get_count(lit(NO_SEGMENT), dst)
            + sum_segments(lambda src: flow(src, dst)),
        )
        return map_from_arrays(segments, sizes)

    def apply_transitions(sizes: Column, _: Column) -> Column:
        return compute_sizes(
            lambda src, dst: sizes[src] * get_transition_rate(src, dst)
        )

    entries = collect_list(struct(array("from_segment", "to_segment"), "users"))
    projection_df = transition_counts.agg(map_from_entries(entries).alias("moves"))
    projection_df = projection_df.withColumn(
        "step", explode(sequence(lit(1), lit(steps)))
    )
    expected_sizes = aggregate(
        sequence(lit(1), "step"), compute_sizes(get_count), apply_transitions
    )
    return projection_df.select(
        "step", explode(expected_sizes).alias("segment", "expected_users")
    )
