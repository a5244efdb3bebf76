"""Tests for sales reports on small inputs with hand-calculated expected results."""

from decimal import Decimal

from tests.rows import day, create_orders_df, collect_sorted, write_tables
from tillroll.operators.buyers import revenue_bridge
from tillroll.plans import buyers, sales


def test_cumulative_revenue_includes_orders_before_date_range(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, order_log=[(1, 1, 100, "2016-01-20"), (2, 1, "100.01", "2017-01-20")]
    )
    jan_revenue = Decimal("100.01")
    total = Decimal("200.01")
    for anchor_day, jan_cumulative in [(31, total), (20, total), (19, 100)]:
        report_df = sales.monthly_and_running_sales(
            spark, input_dir, day("2017-01-01"), 2, anchor_day
        )
        assert collect_sorted(report_df.drop("month_start")) == [
            (1, 1, jan_revenue, jan_cumulative),
            (2, 0, 0, total),
        ]


def test_prices_are_compared_with_unrounded_mean(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, order_log=[(1, 1, 100, "2016-01-20"), (2, 1, "100.01", "2017-01-20")]
    )
    assert collect_sorted(sales.sales_above_mean_price(spark, input_dir)) == [
        (day("2017-01-01"), 1, Decimal("100.01"))
    ]


def test_revenue_bridge(spark):
    spends = {
        1: {2014: 100, 2015: 130},
        2: {2014: 50, 2015: 45},
        3: {2012: 9, 2015: 20},
        4: {2014: 7},
        5: {2015: 1},
    }
    rows = [
        (buyer, price, f"{year}-06-01")
        for buyer in spends
        for year, price in spends[buyer].items()
    ]
    orders_df = create_orders_df(spark, *rows)
    assert collect_sorted(revenue_bridge(orders_df, 2015, 2017)) == [
        (2015, 157, 1, 20, 30, 5, 7, 196),
        (2016, 196, 0, 0, 0, 0, 196, 0),
        (2017, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_buyer_order_history_is_sorted_by_date_descending(spark, tmp_path):
    dates = ["01.02.2016", "soon", "3.2.2016", "03.02.2016", "00.00.0000"]
    rows = [(n, 7, -1.0, date_str) for n, date_str in enumerate(dates)] + [
        (9, 8, 1.0, "01.01.2016")
    ] * 9
    history = buyers.buyer_order_history(
        spark, write_tables(tmp_path, order_archive=rows), user_id=7
    ).collect()
    assert [(row.order_date, row.position) for row in history] == [
        (day("2016-02-03"), 1),
        (day("2016-02-03"), 1),
        (day("2016-02-01"), 3),
        (None, 4),
    ]
