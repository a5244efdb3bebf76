"""Approximate aggregations using bounded-size sketches. The input is scanned once and only sketches are shuffled."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    spark_partition_id,
)

from tillroll.functions.dates import truncate_to_month
from tillroll.functions.money import MONEY_TYPE
from tillroll.operators.rfm import recency_days

# HyperLogLog with 2^15 registers: at most 32 KB and a standard error of 0.6 percent.
DISTINCT_LOG_SIZE = 15
# KLL sketch size: rank error below 0.0002 with 99 percent confidence, in about 400 KB.
QUANTILE_SIZE = 16_384
# Top-k sketch capacity: count error is at most 0.022 percent of the total row count.
TRACKED_ITEMS = 10_000

# Every task builds a sketch for every group. Sketches are merged into this many buckets before the final merge,
# so that no single task receives the sketches of all the others.
MERGE_BUCKETS = 256


def _add_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % MERGE_BUCKETS)


def build_monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return each month's exact order count and a mergeable HLL ``sketch`` of its distinct buyers."""
    partial_sketches = (
        _add_merge_bucket(orders.select(truncate_to_month("order_date"), "user_id"))
        .groupBy("month_start", "lane")
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("user_id", DISTINCT_LOG_SIZE).alias("sketch"),
        )
    )
    return partial_sketches.groupBy("month_start").agg(
        F.sum("orders").alias("orders"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into order counts and estimated distinct buyers per month, per year and for 'all'."""
    month = date_format("month_start", "yyyy-MM")
    year = date_format("month_start", "yyyy")
    periods = sketches.withColumn("period", explode(array(month, year, lit("all"))))
    return periods.groupBy("period").agg(
        F.sum("orders").alias("orders"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("users_estimate"),
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, amount_col: str, ranks: Mapping[int, float]
) -> DataFrame:
    """Return the exact ``rows`` count and a quantile ``estimate`` for each group and each ``label`` in ``ranks``.

    Amounts are sketched as integer cents, so every estimate is an amount that occurs in the group.
    """
    cents = (col(amount_col) * 100).cast("bigint").alias("cents")
    partial_sketches = (
        _add_merge_bucket(df.select(group_col, cents).dropna())
        .groupBy(group_col, "lane")
        .agg(
            count("*").alias("rows"),
            kll_sketch_agg_bigint("cents", QUANTILE_SIZE).alias("sketch"),
        )
    )
    merged_sketch = kll_merge_agg_bigint("sketch", QUANTILE_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(merged_sketch, lit(list(ranks.values())))
    groups = partial_sketches.groupBy(group_col).agg(
        F.sum("rows").alias("rows"), quantiles.alias("found")
    )
    labelled = explode(map_from_arrays(lit(list(ranks)), "found")).alias(
        "label", "cents"
    )
    estimate = (col("cents").cast("decimal(20,0)") / 100).cast(
        dict(df.dtypes)[amount_col]
    )
    return groups.select(group_col, "rows", labelled).select(
        group_col, "label", "rows", estimate.alias("estimate")
    )


def estimate_rfm_thresholds(
    totals: DataFrame, as_of: date, num_bands: int = 3
) -> DataFrame:
    """Estimate the thresholds that split buyer totals into equal-sized recency, frequency and spend bands."""
    measures = totals.select(
        recency_days(as_of).cast(MONEY_TYPE).alias("recency"),
        col("orders").cast(MONEY_TYPE).alias("frequency"),
        "spend",
    )
    unpivoted = measures.unpivot([], measures.columns, "measure", "value")
    thresholds = estimate_quantiles(
        unpivoted, "measure", "value", {i: i / num_bands for i in range(1, num_bands)}
    )
    return thresholds.toDF("measure", "cut_no", "users", "threshold")


def find_frequent_buyers(df: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Find heavy hitters: buyers with roughly ``1 / share_denominator`` of the rows or more.

    Returns each buyer's estimated count and the exact total.
    """
    if share_denominator > TRACKED_ITEMS // 10:
        raise ValueError(
            f"shares below one in {TRACKED_ITEMS // 10} are lost in the sketch's error"
        )

    def call_top_k(operation: str, size: int) -> Column:
        return call_function(
            f"approx_top_k_{operation}", col("items"), lit(size)
        ).alias("items")

    buyers = _add_merge_bucket(df.select(col("user_id").alias("items")).dropna())
    partial_sketches = buyers.groupBy("lane").agg(
        count("*").alias("rows"), call_top_k("accumulate", TRACKED_ITEMS)
    )
    # Combining zero sketches fails. Grouping by a constant avoids this, because empty input produces no groups.
    single_group = partial_sketches.groupBy(lit("all"))
    merged = single_group.agg(
        F.sum("rows").alias("total_orders"), call_top_k("combine", TRACKED_ITEMS)
    )
    # Counts may be slightly overestimated, so more than share_denominator buyers can reach the threshold.
    candidates = merged.select(
        inline(call_top_k("estimate", 2 * share_denominator)), "total_orders"
    )
    frequent = candidates.filter(
        col("count") * share_denominator >= col("total_orders")
    )
    return frequent.toDF("user_id", "orders_estimate", "total_orders")
