"""Forecast daily order counts with multiplicative trend, month, weekday and calendar-day effects."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    dayofweek,
    exp,
    greatest,
    least,
    lit,
    month,
    when,
)

from tillroll.functions.growth import linear_decay_growth
from tillroll.functions.money import null_to_zero
from tillroll.models import linear
from tillroll.operators.periods import fill_missing_days
from tillroll.sources.scratch import materialize

DAYS_PER_YEAR = 365.25

# Pseudo-count added to observed and expected orders to shrink each calendar day's factor towards 1.
CALENDAR_PRIOR_ORDERS = 25


def _calendar_features(years_ahead: Column, years: int) -> linear.Features:
    """Build a piecewise linear trend with one slope per past year (latest first), plus month and weekday indicators."""
    trend = {
        f"growth_{n}": least(greatest(years_ahead + n, lit(-1.0)), lit(0.0))
        for n in range(years)
    }
    months = {f"month_{n}": month("order_date") == n for n in range(2, 13)}
    weekdays = {f"weekday_{n}": dayofweek("order_date") == n for n in range(2, 8)}
    return trend | months | weekdays


def predict_daily_orders(
    daily_orders: DataFrame, train_start: date, train_end: date, forecast_end: date
) -> DataFrame:
    """Train on ``train_start`` through ``train_end``, and forecast every later day through ``forecast_end``.

    A Poisson regression fits the trend, month and weekday effects. Residuals that recur on the same date every
    year, such as holidays, become a factor for that date. Beyond the training period, the growth rate continues
    its recent decay. Days without orders count as 0.
    """
    is_train = col("order_date") <= train_end
    orders = col("orders")
    days = materialize(
        fill_missing_days(
            daily_orders.select("order_date", "orders"), train_start, forecast_end
        )
    )

    years_ahead = datediff("order_date", lit(train_end)) / DAYS_PER_YEAR
    features = _calendar_features(
        years_ahead, years=max(2, round((train_end - train_start).days / DAYS_PER_YEAR))
    )
    model = linear.fit(days.filter(is_train), features, orders, "poisson", ridge=1e-4)
    days = days.withColumn("regular", model.predict(features))

    calendar_day_window = Window.partitionBy(
        month("order_date"), dayofmonth("order_date")
    )
    observed, expected = (
        null_to_zero(F.sum(when(is_train, col(col_name))).over(calendar_day_window))
        + CALENDAR_PRIOR_ORDERS
        for col_name in ("orders", "regular")
    )
    growth = linear_decay_growth(
        lit(model.weights["growth_0"]), lit(model.weights["growth_1"])
    )
    forecast = col("regular") * exp(growth * years_ahead) * observed / expected
    return days.select(
        "order_date", orders.alias("actual_orders"), forecast.alias("predicted_orders")
    ).filter(~is_train)
