"""RFM, cohort and lifecycle segment reports. Reports based on the order log cover retail buyers only."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count

from tillroll import milestones
from tillroll.functions.dates import month_end, month_ends, shift_month
from tillroll.operators import buyers, cohorts, lifecycle, profiling, rfm, sketches
from tillroll.sources.orders import (
    DEFAULT_RETAIL_SOURCE,
    RetailOrderSource,
    read_archived_orders,
)


def rfm_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: date = milestones.LOG_END,
    bands: rfm.RfmBands = rfm.STANDARD_BANDS,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Compute recency, frequency, spend, three-digit RFM code and status for each buyer."""
    return rfm.rfm_scores(
        retail.priced_orders(spark, data_dir), as_of, bands, retail.order_limit
    )


def rfm_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = milestones.LOG_END,
    bands: rfm.RfmBands = rfm.STANDARD_BANDS,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Aggregate buyer counts, revenue and their shares of the total by RFM code and status."""
    return rfm.rfm_summary(
        rfm.code_totals(rfm_scores(spark, data_dir, as_of, bands, retail))
    )


def rfm_migration(
    spark: SparkSession,
    data_dir: str,
    as_of: date = milestones.LOG_END,
    bands: rfm.RfmBands = rfm.STANDARD_BANDS,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Report buyer and revenue migration between RFM statuses since the same month end a year earlier."""
    prior_year_as_of = month_end(shift_month(as_of, -12))
    return rfm.status_migration(
        retail.priced_orders(spark, data_dir),
        prior_year_as_of,
        as_of,
        bands,
        retail.order_limit,
    )


def approx_rfm_thresholds(
    spark: SparkSession,
    data_dir: str,
    as_of: date = milestones.LOG_END,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Estimate RFM band thresholds that split buyers into tertiles."""
    buyer_totals_df = buyers.buyer_totals(
        retail.priced_orders(spark, data_dir), as_of, retail.order_limit
    )
    return sketches.estimate_rfm_thresholds(buyer_totals_df, as_of)


def _load_cohort_cells(
    spark: SparkSession, data_dir: str, retail: RetailOrderSource
) -> DataFrame:
    return cohorts.cohort_cells(
        retail.priced_orders(spark, data_dir), retail.order_limit
    )


def cohort_revenue(
    spark: SparkSession,
    data_dir: str,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Report revenue by cohort (month of first order) and cohort age in months."""
    return cohorts.cohort_revenue(_load_cohort_cells(spark, data_dir, retail))


def cohort_matrix(
    spark: SparkSession,
    data_dir: str,
    last_month: date = milestones.LOG_END,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Build the cohort matrix: revenue in each of a cohort's first twelve months relative to its first month."""
    return cohorts.cohort_matrix(
        _load_cohort_cells(spark, data_dir, retail), last_month
    )


def cohort_age_coefficients(
    spark: SparkSession,
    data_dir: str,
    last_month: date = milestones.LOG_END,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Compute the typical revenue coefficient by cohort age for the first twelve months."""
    return cohorts.age_coefficients(
        _load_cohort_cells(spark, data_dir, retail), last_month
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's retention rate and cumulative revenue per buyer from archived orders."""
    return cohorts.retention(
        cohorts.cohort_cells(read_archived_orders(spark, data_dir))
    )


def _load_segment_snapshots(
    spark: SparkSession,
    data_dir: str,
    dates: Sequence[date],
    rules: lifecycle.LifecycleRules,
    retail: RetailOrderSource,
) -> DataFrame:
    return lifecycle.segment_snapshots(
        retail.priced_orders(spark, data_dir), dates, rules, retail.order_limit
    )


def lifecycle_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = milestones.LIFECYCLE_END,
    rules: lifecycle.LifecycleRules = lifecycle.DEFAULT_LIFECYCLE_RULES,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Classify each buyer as new, regular, lost, vip or supervip as of the given date."""
    return lifecycle.segments_as_of(
        retail.priced_orders(spark, data_dir), as_of, rules, retail.order_limit
    )


def lifecycle_counts(
    spark: SparkSession,
    data_dir: str,
    start: date = milestones.LIFECYCLE_START,
    months: int = 6,
    rules: lifecycle.LifecycleRules = lifecycle.DEFAULT_LIFECYCLE_RULES,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Count the buyers in each lifecycle segment at consecutive month ends."""
    orders_df = retail.priced_orders(spark, data_dir)
    return lifecycle.segment_counts(
        orders_df, month_ends(start, months), rules, retail.order_limit
    )


def lifecycle_trend(
    spark: SparkSession,
    data_dir: str,
    start: date = milestones.LIFECYCLE_START,
    months: int = 6,
    rules: lifecycle.LifecycleRules = lifecycle.DEFAULT_LIFECYCLE_RULES,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Pivot each segment's month-end buyer counts into columns and add the mean monthly change."""
    counts_df = lifecycle_counts(spark, data_dir, start, months, rules, retail)
    return lifecycle.segment_trend(counts_df, month_ends(start, months))


def lifecycle_reconciliation(
    spark: SparkSession,
    data_dir: str,
    start: date = milestones.LOG_START,
    months: int = 24,
    rules: lifecycle.LifecycleRules = lifecycle.DEFAULT_LIFECYCLE_RULES,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Reconcile buyer and revenue totals across the five classified segments with the source at each month end."""
    dates = month_ends(start, months)
    source_totals_df = lifecycle.source_totals(
        retail.priced_orders(spark, data_dir), dates, retail.order_limit
    )
    classified_df = _load_segment_snapshots(
        spark, data_dir, dates, rules, retail
    ).filter(col("segment") != lifecycle.UNCLASSIFIED)
    segmented_totals_df = classified_df.groupBy("as_of").agg(
        count("*").alias("users"), F.sum("spend").alias("revenue")
    )
    rounded_dfs = (
        df.withColumn("revenue", ceil("revenue").cast("bigint"))
        for df in (source_totals_df, segmented_totals_df)
    )
    return profiling.reconcile(*rounded_dfs, "as_of").withColumnsRenamed(
        {"derived_users": "segmented_users", "derived_revenue": "segmented_revenue"}
    )


def _load_monthly_transitions(
    spark: SparkSession,
    data_dir: str,
    start: date,
    months: int,
    rules: lifecycle.LifecycleRules,
    retail: RetailOrderSource,
) -> DataFrame:
    dates = [shift_month(start, offset) for offset in range(months + 1)]
    return lifecycle.buyer_transitions(
        _load_segment_snapshots(spark, data_dir, dates, rules, retail), dates[0]
    )


def lifecycle_movers(
    spark: SparkSession,
    data_dir: str,
    start: date = milestones.LIFECYCLE_START,
    months: int = 2,
    rules: lifecycle.LifecycleRules = lifecycle.DEFAULT_LIFECYCLE_RULES,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Return the buyers whose lifecycle segment changed between consecutive month starts."""
    transitions_df = _load_monthly_transitions(
        spark, data_dir, start, months, rules, retail
    )
    return transitions_df.filter(col("from_segment") != col("to_segment"))


def lifecycle_transitions(
    spark: SparkSession,
    data_dir: str,
    start: date = milestones.LIFECYCLE_START,
    months: int = 2,
    rules: lifecycle.LifecycleRules = lifecycle.DEFAULT_LIFECYCLE_RULES,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Count buyer transitions into and out of each lifecycle segment between consecutive month starts."""
    return lifecycle.count_transitions(
        _load_monthly_transitions(spark, data_dir, start, months, rules, retail)
    )


def lifecycle_projection(
    spark: SparkSession,
    data_dir: str,
    month: date = milestones.LIFECYCLE_END,
    steps: int = 12,
    rules: lifecycle.LifecycleRules = lifecycle.DEFAULT_LIFECYCLE_RULES,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Project segment sizes ``steps`` months ahead by repeatedly applying one month's segment transitions."""
    dates = month_ends(shift_month(month, -1), 2)
    transitions_df = lifecycle.buyer_transitions(
        _load_segment_snapshots(spark, data_dir, dates, rules, retail), dates[0]
    )
    return lifecycle.project_segments(
        lifecycle.count_transitions(transitions_df), steps
    )
