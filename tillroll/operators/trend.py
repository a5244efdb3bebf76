"""Linear trend fitting and forecasting for short time series."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regr_intercept, regr_slope, when

from tillroll.operators.periods import fill_missing_months, unpartitioned_window


def fit_linear_trend(value: Column, time: Column) -> Column:
    """Fit a least-squares line to the non-null values and evaluate it at each row's ``time``."""
    window = unpartitioned_window()
    return (
        regr_intercept(value, time).over(window)
        + regr_slope(value, time).over(window) * time
    )


def forecast_linear_trend(
    monthly: DataFrame, start: date, months: int, horizon: int
) -> DataFrame:
    """Fit a linear trend to ``months`` of revenue, treating missing months as 0, and forecast ``horizon`` months."""
    is_forecast = col("month_no") > months
    actual_revenue = when(~is_forecast, col("revenue"))
    return fill_missing_months(
        monthly.select("month_start", "revenue"), start, months + horizon
    ).select(
        "month_start",
        actual_revenue.alias("revenue"),
        fit_linear_trend(actual_revenue, col("month_no")).alias("trend"),
        is_forecast.alias("is_forecast"),
    )
