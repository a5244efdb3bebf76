"""Jobs that report on RFM codes, cohorts and lifecycle segments of retail buyers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll import milestones
from tillroll.functions.dates import month_ends
from tillroll.operators import cohorts, lifecycle, profiling, rfm
from tillroll.sources.orders import DEFAULT_RETAIL_SOURCE, RetailOrderSource
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Warehouse
from tillroll.steps import run_concurrently, expect_empty


def _source_totals(
    orders: DataFrame, dates: Sequence[date], retail: RetailOrderSource
) -> DataFrame:
    return materialize(lifecycle.source_totals(orders, dates, retail.order_limit))


def _expect_same_totals(
    label: str, source: DataFrame, derived: DataFrame, *keys: str
) -> None:
    reconciliation = profiling.reconcile(source, derived, *keys)
    expect_empty(
        f"{label} do not add up to the source",
        reconciliation.filter("not (users_match and revenue_match)"),
    )


def rfm_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = milestones.LOG_END,
    bands: rfm.RfmBands = rfm.STANDARD_BANDS,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Export and return buyer counts and revenue per RFM code and status, reconciled against the source."""
    warehouse = Warehouse(spark, output_dir)
    orders = retail.priced_orders(spark, data_dir)
    scores = rfm.rfm_scores(orders, as_of, bands, retail.order_limit)
    code_totals, source_totals = run_concurrently(
        spark,
        lambda: warehouse.replace("rfm_code_totals", rfm.code_totals(scores)),
        lambda: _source_totals(orders, [as_of], retail),
    )
    _expect_same_totals("the RFM codes", source_totals, code_totals)
    report = rfm.rfm_summary(code_totals)
    warehouse.export("rfm_report", report)
    return report


def cohort_revenue_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Publish and export revenue by monthly cohort and activity month."""
    warehouse = Warehouse(spark, output_dir)
    cohort_activity = cohorts.cohort_cells(
        retail.priced_orders(spark, data_dir), retail.order_limit
    )
    report = warehouse.replace(
        "cohort_revenue", cohorts.cohort_revenue(cohort_activity)
    )
    warehouse.export("cohort_revenue", report.orderBy("cohort", "activity_month"))
    return report


def lifecycle_map_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = milestones.LIFECYCLE_START,
    months: int = 6,
    rules: lifecycle.LifecycleRules = lifecycle.DEFAULT_LIFECYCLE_RULES,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Segment buyers at consecutive month ends, write the totals to a history table and return segment trends.

    The latest snapshot is published as ``lifecycle_users``, and each of its segments is registered as a
    temporary view, such as ``vip_users``.
    """
    warehouse = Warehouse(spark, output_dir)
    orders = retail.priced_orders(spark, data_dir)
    dates = month_ends(start, months)
    snapshots = lifecycle.segment_snapshots(orders, dates, rules, retail.order_limit)
    segment_totals, source_totals = run_concurrently(
        spark,
        lambda: materialize(lifecycle.segment_totals(snapshots)),
        lambda: _source_totals(orders, dates, retail),
    )
    _expect_same_totals("the segments", source_totals, segment_totals, "as_of")

    latest_snapshot = lifecycle.segments_as_of(
        orders, dates[-1], rules, retail.order_limit
    )
    users, history = run_concurrently(
        spark,
        lambda: warehouse.replace("lifecycle_users", latest_snapshot),
        lambda: warehouse.replace_where(
            "lifecycle_history", segment_totals, col("as_of").isin(*dates)
        ),
    )
    for segment in lifecycle.SEGMENTS:
        users.filter(col("segment") == segment).createOrReplaceTempView(
            f"{segment}_users"
        )
    return lifecycle.segment_trend(history, dates)


def win_back_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = milestones.LIFECYCLE_END,
    rules: lifecycle.LifecycleRules = lifecycle.DEFAULT_LIFECYCLE_RULES,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Append buyers in the ``lost`` segment on ``as_of`` to the win-back table. Idempotent for each date."""
    warehouse = Warehouse(spark, output_dir)
    segments = lifecycle.segments_as_of(
        retail.priced_orders(spark, data_dir), as_of, rules, retail.order_limit
    )
    lost_buyers = segments.filter(col("segment") == "lost")
    entries = lost_buyers.select(
        lit(as_of).alias("as_of"), "user_id", "orders", "spend", "last_date"
    )
    warehouse.ensure(
        "win_back_list",
        entries.schema,
        "Lost buyers, by the date on which they were listed",
    )
    warehouse.append("win_back_list", entries, batch=as_of.isoformat())
    return warehouse.read("win_back_list")
