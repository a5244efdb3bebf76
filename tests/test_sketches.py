"""Tests that sketch estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tests.comparing import run_sql
from tests.rows import create_df, collect_sorted
from tillroll.jobs.order_log import approx_distinct_buyers
from tillroll.operators import sketches
from tillroll.plans import quality, segments, segments_sql
from tillroll.sources.orders_sql import LOGGED_ORDERS
from tillroll.sources.warehouse import Warehouse


@pytest.fixture(params=["odd_data_dir", "large_data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_sql_as_dict(sql: str, data_dir: str) -> dict:
    """Run a two-column query and return a dict keyed by the first column."""
    keys, values = run_sql(sql, data_dir).to_pydict().values()
    return dict(zip(keys, values, strict=True))


def assert_is_quantile(
    estimate, sorted_values: list, probability: float, tolerance: float
):
    count_below = bisect_left(sorted_values, estimate)
    count_at_or_below = bisect_right(sorted_values, estimate)
    assert count_below < count_at_or_below
    assert count_below / len(sorted_values) <= probability + tolerance
    assert count_at_or_below / len(sorted_values) >= probability - tolerance


def test_approx_distinct_buyers(spark, folder, tmp_path):
    sql = f"""
    SELECT period, [count(*), count(DISTINCT user_id)] FROM (
        SELECT user_id, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
        FROM {LOGGED_ORDERS})
    GROUP BY 1"""
    expected = run_sql_as_dict(sql, folder)
    actual = collect_sorted(approx_distinct_buyers(spark, folder, str(tmp_path)))
    assert [period for period, _, _ in actual] == sorted(expected)
    for period, orders, users in actual:
        assert [orders, users] == [
            expected[period][0],
            pytest.approx(expected[period][1], rel=0.05, abs=3),
        ]
    stored_sketches = collect_sorted(
        Warehouse(spark, str(tmp_path)).read("buyer_sketches"), "sketch"
    )
    assert max(len(sketch) for (sketch,) in stored_sketches) < 40_000


def test_approx_price_quantiles(spark, folder):
    sql = "SELECT year(o_date), list(price ORDER BY price) FROM order_log WHERE price + year(o_date) NOTNULL GROUP BY 1"
    prices = run_sql_as_dict(sql, folder)
    actual = collect_sorted(quality.approx_price_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (year, n) for year in sorted(prices) for n in quality.PRICE_QUANTILES_PER_MILLE
    ]
    for year, per_mille, order_count, estimate in actual:
        assert order_count == len(prices[year])
        assert_is_quantile(estimate, prices[year], per_mille / 1000, 0.001)


def test_quantiles_preserve_precision_of_large_decimals(spark):
    amount = Decimal("9999999999999999.99")
    df = create_df(
        spark,
        "year int, price decimal(18,2)",
        [(1, amount), (1, -amount), (1, None), (None, 1)],
    )
    quantiles_df = sketches.estimate_quantiles(df, "year", "price", {1: 0.1, 9: 0.9})
    assert collect_sorted(quantiles_df) == [(1, 1, 2, -amount), (1, 9, 2, amount)]


def test_approx_rfm_thresholds(spark, folder):
    scores = run_sql(segments_sql.RFM_SCORES, folder).to_pydict()
    measures = {
        "frequency": scores["orders"],
        "recency": scores["recency_days"],
        "spend": scores["spend"],
    }
    actual = collect_sorted(segments.approx_rfm_thresholds(spark, folder))
    assert [row[:3] for row in actual] == [
        (name, cut, len(scores["orders"])) for name in measures for cut in (1, 2)
    ]
    for measure, cut, _, threshold in actual:
        assert_is_quantile(threshold, sorted(measures[measure]), cut / 3, 0.005)


def test_approx_bulk_accounts(spark, folder):
    counts = run_sql_as_dict(
        "SELECT user_id, count(*) FROM order_log WHERE user_id IS NOT NULL GROUP BY 1",
        folder,
    )
    total = sum(counts.values())
    actual = collect_sorted(quality.approx_bulk_accounts(spark, folder))
    assert {user for user, count in counts.items() if count >= 0.0015 * total} <= {
        user for user, _, _ in actual
    }
    for user, estimate, total_orders in actual:
        assert total_orders == total
        assert counts[user] >= 0.0005 * total
        assert abs(estimate - counts[user]) <= 0.001 * total
