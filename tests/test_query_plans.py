"""Tests that report query plans for large inputs minimize scans and shuffles and avoid Python UDFs."""

import re

import pytest

from tillroll.jobs.order_log import publish_orders_by_buyer, publish_orders_by_month
from tillroll.milestones import LIFECYCLE_END, LOG_END
from tillroll.operators import (
    cleaning,
    cohorts,
    components,
    lifecycle,
    ranking,
    repeat,
    rfm,
)
from tillroll.plans import (
    buyers,
    cards,
    forecasts,
    inspection,
    quality,
    repeat_purchases,
    sales,
    segments,
)
from tillroll.sources.orders import RetailOrderSource, logged_orders
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import get_source_row_id

pytestmark = pytest.mark.usefixtures("cluster_like")


def get_query_plan(df) -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


@pytest.fixture
def stored_tables(monkeypatch):
    """Record the tables that ranking and connected components materialize to scratch storage, in write order."""
    tables = []

    def materialize_spy(df):
        tables.append(materialize(df))
        return tables[-1]

    for module in (ranking, components):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return tables


@pytest.mark.parametrize(
    "report, scans, buyer_shuffles",
    [
        (sales.dataset_summary, 1, 1),
        (sales.yoy_growth, 1, 0),
        (sales.yearly_kpis, 2, 1),
        (buyers.revenue_bridge, 1, 2),
        (buyers.churned_users, 1, 1),
        (segments.rfm_summary, 1, 1),
        (segments.rfm_migration, 1, 1),
        (segments.lifecycle_segments, 1, 1),
        (segments.lifecycle_trend, 1, 1),
        (segments.lifecycle_projection, 1, 2),
        (segments.cohort_matrix, 1, 2),
        (segments.cohort_retention, 1, 2),
        (repeat_purchases.purchase_history, 1, 1),
        (repeat_purchases.days_to_second_order, 1, 1),
        (repeat_purchases.second_purchase_curve, 1, 2),
        (repeat_purchases.new_buyer_quarterly, 1, 2),
        (forecasts.active_light_buyers, 1, 1),
        (forecasts.next_month_forecast, 1, 1),
        (forecasts.next_month_forecast_backtest, 1, 2),
        (forecasts.annual_forecast_backtest, 1, 0),
        (quality.approx_bulk_accounts, 1, 0),
    ],
)
def test_scan_and_buyer_shuffle_counts(spark, data_dir, report, scans, buyer_shuffles):
    plan = get_query_plan(report(spark, data_dir))
    assert count_plan_nodes(plan, "Scan parquet") == scans
    assert plan.count("hashpartitioning(user_id") <= buyer_shuffles
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "report",
    [
        segments.lifecycle_reconciliation,
        forecasts.next_month_forecast_backtest,
        sales.monthly_and_running_sales,
    ],
)
def test_more_months_add_no_scans_or_shuffles(spark, data_dir, report):
    base_plan, year_plan = (
        get_query_plan(report(spark, data_dir, months=months)) for months in (2, 12)
    )
    assert all(
        count_plan_nodes(base_plan, name) == count_plan_nodes(year_plan, name) > 0
        for name in ("Scan parquet", "Exchange")
    )


def test_date_and_price_filters_are_pushed_down(spark, data_dir):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", get_query_plan(inspection.orders_of_month(spark, data_dir))
    )
    assert (
        "GreaterThanOrEqual(price,50.00)" in pushed_filters
        and "LessThanOrEqual(o_date,2017-05-31)" in pushed_filters
    )


def test_archive_price_filter_is_pushed_down_before_cast(spark, data_dir):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*",
        get_query_plan(repeat_purchases.new_buyer_trend(spark, data_dir)),
    )
    assert (
        "GreaterThanOrEqual(price,49.0)" in pushed_filters
        and "IsNotNull(user_id)" in pushed_filters
    )


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir):
    assert re.search(
        r"row_number\(\), 50, Partial",
        get_query_plan(repeat_purchases.days_to_second_order(spark, data_dir)),
    )


def test_unused_columns_are_pruned(spark, data_dir):
    plan = get_query_plan(cards.limit_utilization(spark, data_dir))
    assert "ReadSchema: struct<id_client:bigint,transaction_sum:bigint>" in plan


def test_date_strings_are_parsed_once(spark, data_dir):
    assert get_query_plan(sales.monthly_revenue(spark, data_dir)).count("RLIKE") == 1


def test_drop_highest_priced_avoids_shuffle(spark, data_dir):
    plan = get_query_plan(
        cleaning.drop_highest_priced(
            logged_orders(spark, data_dir), get_source_row_id()
        )
    )
    assert (
        count_plan_nodes(plan, "TakeOrderedAndProject"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 0)


@pytest.mark.parametrize("report", [sales.price_quartiles, buyers.spend_deciles])
def test_quantile_reports_sort_and_materialize_only_distinct_amounts(
    spark, data_dir, stored_tables, report
):
    result_df = report(spark, data_dir)
    (counts_df,) = stored_tables
    assert (
        counts_df.count()
        == counts_df.select("amount").distinct().count()
        < sum(row[1] for row in result_df.collect())
    )
    assert "order_log" not in get_query_plan(result_df)


def test_connected_components_reuses_materialized_leaders_from_each_iteration(
    spark, stored_tables
):
    result_df = components.connected_components(
        spark.range(12).selectExpr("id", "id + 1")
    )
    leader_dfs = [table for table in stored_tables if "leader" in table.columns]
    assert (
        1
        < len(leader_dfs)
        == count_plan_nodes(get_query_plan(result_df), "Scan parquet")
        and len(stored_tables) == 2 * len(leader_dfs) + 1
    )
    assert "Aggregate" not in get_query_plan(result_df)


def test_month_filter_uses_partition_pruning(spark, odd_data_dir):
    may_df = publish_orders_by_month(spark, odd_data_dir).where(
        "month_start = DATE '2017-05-01'"
    )
    assert re.search(
        r"PartitionFilters: .*month_start#\d+ = 2017-05-01", get_query_plan(may_df)
    )


def test_bucketing_by_buyer_avoids_buyer_shuffle(spark, odd_data_dir):
    orders_df = publish_orders_by_buyer(spark, odd_data_dir, table="bucketed_for_plans")
    reports = (
        segments.rfm_summary,
        segments.cohort_revenue,
        segments.lifecycle_trend,
        forecasts.next_month_forecast,
    )
    result_dfs = (
        *(
            report(
                spark,
                "nowhere",
                retail=RetailOrderSource(clean_table="bucketed_for_plans"),
            )
            for report in reports
        ),
        rfm.rfm_scores(orders_df, LOG_END),
        cohorts.cohort_cells(orders_df),
        lifecycle.segment_snapshots(orders_df, [LIFECYCLE_END, LOG_END]),
        repeat.days_to_second_order(orders_df),
    )
    assert not any(
        "hashpartitioning(user_id" in get_query_plan(df) for df in result_dfs
    )
