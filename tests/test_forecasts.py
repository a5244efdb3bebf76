"""Tests for forecast formulas on worked examples and for the annual plan on a held-out year."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.rows import day, create_df, collect_as_dict, create_orders_df, collect_sorted
from tillroll.operators import annual, next_month, sales, trend
from tillroll.operators.annual_plan import adjusted_plan
from tillroll.operators.buyers import buyer_months
from tillroll.plans.forecasts import annual_plan_backtest
from tillroll.sources.orders import ARCHIVE_GAP, logged_orders

MAY = day("2017-05-01")


def create_three_year_orders(
    spark, revenues: tuple, first_year: int, month_and_day: str
):
    order_rows = (
        (1, revenue, f"{first_year + n}-{month_and_day}")
        for n, revenue in enumerate(revenues)
        if revenue
    )
    return create_orders_df(spark, *order_rows)


@pytest.mark.parametrize(
    "revenues, expected",
    [
        ((1000, 1500, 1800), 2016),
        ((1000, 1100, 1430), 572),
        ((1000, 1000, 1200), None),
        ((0, 1000, 1200), None),
    ],
)
def test_damped_growth(spark, revenues, expected):
    monthly_df = sales.monthly_sales(
        create_three_year_orders(spark, revenues, 2016, "03-15")
    )
    forecast = collect_as_dict(
        annual.damped_forecast(monthly_df, 2019), "month_start", "forecast"
    )
    assert list(forecast.values()) == [None, None, expected] + [None] * 9


@pytest.mark.parametrize(
    "revenues, expected", [((1000, 1450, 1740), [(1935,)]), ((1000, 1004, 1740), [])]
)
def test_imputes_revenue_for_missing_days(spark, revenues, expected):
    daily_df = sales.daily_sales(
        create_three_year_orders(spark, revenues, 2015, "12-28")
    )
    assert (
        collect_sorted(annual.impute_gap_order(daily_df, ARCHIVE_GAP), "price")
        == expected
    )


def test_light_buyer_boundaries(spark):
    order_dates_by_user = {
        1: ["2016-11-01"],
        2: ["2016-10-31"],
        3: ["2016-10-01", day("2016-10-01", 59)],
        4: ["2016-10-01", day("2016-10-01", 60)],
        5: ["2016-09-30", "2016-10-02"],
        6: ["2016-03-31", "2017-04-30", "2017-05-01"],
        7: ["2017-04-01"] * 3,
    }
    orders_df = create_orders_df(
        spark,
        *(
            (user_id, 100, order_date)
            for user_id, dates in order_dates_by_user.items()
            for order_date in dates
        ),
    )
    assert collect_as_dict(
        next_month.light_buyers(orders_df, MAY), "user_id", "orders"
    ) == {1: 1, 3: 2, 6: 1}


def test_mark_light_buyers_matches_single_month_result(spark, data_dir):
    orders_df = logged_orders(spark, data_dir)
    in_april = col("last_date").between("2017-04-01", "2017-04-30")
    marked_df = (
        next_month.mark_light_buyers(buyer_months(orders_df)).filter(in_april).dropna()
    )
    expected_df = next_month.light_buyers(orders_df, MAY).filter(in_april)
    assert (
        collect_as_dict(marked_df, "user_id", "avg_price")
        == collect_as_dict(expected_df, "user_id", "avg_price")
        != {}
    )


def test_next_month_forecast_from_known_aggregates(spark):
    aggregates = {
        "light_sum": 3228581.11,
        "frequent_revenue": 36632136.8,
        "actual": 215094052.6,
    }
    aggregates |= {
        "new_revenue_13": 66,
        "revenue_13": 100,
        "new_revenue_12": 61,
        "revenue_12": 100,
    }
    schema = ", ".join(
        [
            "month_start date",
            "light_days bigint",
            *(f"{name} decimal(28,2)" for name in aggregates),
        ]
    )
    forecast_df = next_month.rounded_forecast(
        create_df(spark, schema, [(MAY, 1, *aggregates.values())])
    )
    expected = tuple(map(Decimal, ("0.635", "218255447.11", "101.47")))
    assert collect_sorted(forecast_df, "uplift", "forecast", "forecast_pct") == [
        expected
    ]


def test_linear_trend_is_fitted_to_training_months_only(spark):
    orders_df = create_orders_df(
        spark, (1, 100, "2017-02-01"), (1, 200, "2017-03-01"), (1, 9999, "2017-04-01")
    )
    trend_rows = collect_sorted(
        trend.forecast_linear_trend(
            sales.monthly_sales(orders_df), day("2017-01-01"), months=3, horizon=1
        )
    )
    assert [revenue for _, revenue, _, _ in trend_rows] == [0, 100, 200, None]
    assert [fitted for _, _, fitted, _ in trend_rows] == pytest.approx(
        [0, 100, 200, 300]
    )


def test_annual_plan_keeps_constant_revenue_despite_data_gap(spark):
    all_dates = (day("2016-01-01", n) for n in range(1096))
    order_dates = [
        order_date
        for order_date in all_dates
        if not day("2018-03-10") <= order_date <= day("2018-04-30")
    ]
    plan_df = adjusted_plan(
        create_orders_df(
            spark,
            *(
                (user_id, 100, order_date)
                for user_id, order_date in enumerate(order_dates)
            ),
        ),
        2019,
    )
    months = plan_df.orderBy("month_start").collect()
    assert [month.hole_correction for month in months] == [0, 0, 2200, 3000] + [0] * 8
    assert [month.planned_revenue for month in months[:5]] == [
        3100,
        2800,
        3100,
        3000,
        3100,
    ]
    assert {(month.price_correction, month.new_order_share) for month in months} == {
        (0, 1)
    }


def test_annual_plan_extrapolates_price_growth(spark):
    order_dates = [day("2013-01-01", n) for n in range(1095)]
    orders_df = create_orders_df(
        spark,
        *(
            (user_id, 100 * 2 ** (d.year - 2013), d)
            for user_id, d in enumerate(order_dates)
        ),
    )
    january = adjusted_plan(orders_df, 2016).orderBy("month_start").first()
    assert (
        january.last_year_revenue,
        january.price_correction,
        january.planned_revenue,
    ) == (12400, 12400, 24800)


def test_annual_plan_backtest_outperforms_prior_year_baseline(spark, large_data_dir):
    backtest_df = annual_plan_backtest(spark, large_data_dir)
    mape_exprs = (
        avg(F.abs(name)) for name in ("plan_error_pct", "last_year_error_pct")
    )
    plan_mape, baseline_mape = (
        backtest_df.filter(F.month("month_start") < 12).agg(*mape_exprs).first()
    )
    assert plan_mape < baseline_mape
