"""Job that cleans the order log once and builds all buyer reports from the published table."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tillroll import milestones
from tillroll.functions.dates import month_key
from tillroll.functions.money import money_sum
from tillroll.operators import cohorts, lifecycle, next_month, rfm
from tillroll.sources.orders import DEFAULT_RETAIL_SOURCE, RetailOrderSource
from tillroll.sources.warehouse import Warehouse
from tillroll.steps import run_concurrently, expect_equal

# Thresholds (stricter than the defaults) and planning uplift for the year-end review.
REVIEW_BANDS = replace(rfm.STANDARD_BANDS, best_recency_days=30, fair_recency_days=59)
REVIEW_RULES = replace(lifecycle.DEFAULT_LIFECYCLE_RULES, regular_days=90)
REVIEW_UPLIFT = Decimal("0.635")


def published_reports_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    view: str = "clean_orders",
    as_of: date = milestones.LOG_END,
    forecast_month: date = milestones.FORECAST_MONTH,
    uplift: Decimal | None = REVIEW_UPLIFT,
    bands: rfm.RfmBands = REVIEW_BANDS,
    rules: lifecycle.LifecycleRules = REVIEW_RULES,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Publish the clean orders, register them as ``view``, write four reports and return the buyer profiles.

    The reports are ``rfm_report``, ``cohort_revenue``, ``lifecycle_counts`` and ``next_month_forecast``. If
    ``uplift`` is None, it is estimated from the prior year.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace("clean_orders", retail.orders(spark, data_dir))
    orders = warehouse.register("clean_orders", view)
    scored = rfm.score(lifecycle.segments_as_of(orders, as_of, rules), as_of, bands)
    profiles = warehouse.replace(
        "buyer_profiles", scored.withColumn("cohort", month_key("first_date"))
    )

    source_totals = orders.filter(col("order_date") <= as_of).agg(
        count_distinct("user_id"), money_sum("price")
    )
    actual, expected = run_concurrently(
        spark, profiles.agg(count("*"), money_sum("spend")).first, source_totals.first
    )
    expect_equal(
        "buyers and spend of the profiles against the published orders",
        tuple(actual),
        tuple(expected),
    )
    forecast = next_month.rounded_forecast(
        next_month.inputs_for_month(orders, forecast_month), uplift
    )
    reports = {
        "rfm_report": rfm.rfm_summary(rfm.code_totals(profiles)),
        "cohort_revenue": cohorts.cohort_revenue(cohorts.cohort_cells(orders)),
        "lifecycle_counts": lifecycle.segment_totals(
            profiles.withColumn("as_of", lit(as_of))
        ),
        "next_month_forecast": forecast,
    }
    run_concurrently(
        spark, *(partial(warehouse.replace, name, df) for name, df in reports.items())
    )
    return profiles.select(
        "user_id", "orders", "spend", "cohort", "rfm_code", "segment"
    )
