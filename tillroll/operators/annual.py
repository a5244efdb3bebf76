"""Forecast a year, or impute a few missing days, from the same period of the previous three years."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, broadcast, col, lag, lit, when

from tillroll.functions.growth import (
    damped_growth_percent,
    apply_growth,
    growth_percents,
    coarse_damped_growth_percent,
    unrounded_damped_forecast,
)
from tillroll.functions.money import (
    MONEY_TYPE,
    fraction,
    percent_change,
    round_to_whole,
)
from tillroll.operators.periods import (
    join_prior_period,
    fill_missing_months,
    month_spine,
)
from tillroll.operators.trend import fit_linear_trend

_YEARS_BACK = {"latest": 1, "earlier": 2, "earliest": 3}


@dataclass(frozen=True)
class Gap:
    """A date range missing from the data, and the unused ids to assign to its imputed order."""

    first: date
    last: date
    order_id: int
    user_id: int


def gap_history(daily_df: DataFrame, gap: Gap) -> DataFrame:
    """Return one row with the revenue for the gap's dates one, two and three years earlier, or null if none."""

    def prior_revenue(years_back: int) -> Column:
        start_date, end_date = (
            add_months(lit(day), -12 * years_back) for day in (gap.first, gap.last)
        )
        return F.sum(
            when(col("order_date").between(start_date, end_date), col("revenue"))
        ).cast(MONEY_TYPE)

    return daily_df.agg(
        *(
            prior_revenue(years_back).alias(name)
            for name, years_back in _YEARS_BACK.items()
        )
    )


def impute_gap_order(daily_df: DataFrame, gap: Gap) -> DataFrame:
    """Return the gap's estimated revenue as one order on its last day, or no rows if it cannot be estimated."""
    history_df = gap_history(daily_df, gap).withColumns(
        growth_percents(*map(col, _YEARS_BACK), places=0)
    )
    damped_df = history_df.withColumn(
        "next", coarse_damped_growth_percent(col("growth"), col("prior_growth"))
    )
    estimate_df = damped_df.select(
        lit(gap.order_id).cast("bigint").alias("order_id"),
        lit(gap.user_id).cast("bigint").alias("user_id"),
        apply_growth(col("latest"), col("next")).cast(MONEY_TYPE).alias("price"),
        lit(gap.last).alias("order_date"),
    )
    return estimate_df.filter(col("price").isNotNull())


def with_imputed_flag(orders_df: DataFrame, is_imputed: bool) -> DataFrame:
    """Add ``is_imputed`` and widen the price type to fit an estimate of several days' revenue."""
    return orders_df.withColumns(
        {"price": col("price").cast(MONEY_TYPE), "is_imputed": lit(is_imputed)}
    )


def append_gap_estimate(daily_df: DataFrame, gap: Gap) -> DataFrame:
    """Append a row for the gap's imputed order to a daily series."""
    order_count = lit(1).cast("bigint").alias("orders")
    return daily_df.unionByName(
        impute_gap_order(daily_df, gap).select(
            "order_date", order_count, col("price").alias("revenue")
        )
    )


def _with_lagged_revenue(monthly_df: DataFrame) -> DataFrame:
    """Add revenue lagged by one, two and three years. The series must have a row for every month."""
    window = Window.orderBy("month_start")
    return monthly_df.withColumns(
        {name: lag("revenue", 12 * n).over(window) for name, n in _YEARS_BACK.items()}
    )


def damped_forecast(monthly_df: DataFrame, year: int) -> DataFrame:
    """Return the ``forecast`` for each month of ``year`` in whole units, or null if damped growth is undefined."""
    actuals_df = monthly_df.select(
        "month_start", round_to_whole("revenue").alias("revenue")
    )
    spine_df = month_spine(monthly_df.sparkSession, date(year - 3, 1, 1), 48)
    history_df = _with_lagged_revenue(
        spine_df.join(broadcast(actuals_df), "month_start", "left")
    )
    rates_df = history_df.filter(col("month_no") > 36).withColumns(
        growth_percents(*map(col, _YEARS_BACK), places=2)
    )
    damped_df = rates_df.withColumn(
        "next", damped_growth_percent(col("growth"), col("prior_growth"))
    )
    return damped_df.select(
        "month_start",
        apply_growth(col("latest"), col("next")).try_cast("bigint").alias("forecast"),
    )


def compare_to_prior_year(forecast_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Return each month's forecast with its prior-year revenue and the implied percent growth."""
    actuals_df = monthly_df.select(
        "month_start", round_to_whole("revenue").alias("revenue")
    )
    return join_prior_period(forecast_df, actuals_df, 12, "left").select(
        "month_start",
        "prior_revenue",
        "forecast",
        percent_change("forecast", "prior_revenue").alias("growth_pct"),
    )


def compare_methods(
    monthly_df: DataFrame, year: int, num_months: int = 12
) -> DataFrame:
    """Backtest three forecast methods on the first ``num_months`` of ``year`` and report their percent errors."""
    series_df = fill_missing_months(
        monthly_df.select("month_start", "revenue"),
        date(year - 3, 1, 1),
        36 + num_months,
    )
    is_holdout = col("month_no") > 36
    forecasts_df = _with_lagged_revenue(series_df).withColumns(
        {
            "last_year": col("latest").cast("double"),
            "damped": unrounded_damped_forecast(*map(col, _YEARS_BACK)),
            "linear": fit_linear_trend(
                when(~is_holdout, col("revenue")), col("month_no")
            ),
        }
    )
    by_method_df = forecasts_df.filter(is_holdout).unpivot(
        ["month_start", "revenue"],
        ["last_year", "damped", "linear"],
        "method",
        "forecast",
    )
    error_pct = 100 * (fraction("forecast", "revenue") - 1)
    return by_method_df.select(
        "method",
        "month_start",
        "forecast",
        col("revenue").alias("actual"),
        error_pct.alias("error_pct"),
    )
