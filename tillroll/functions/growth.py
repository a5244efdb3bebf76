"""Damped growth: forecast a period's revenue one year ahead by extrapolating the slowdown in growth.

Given the latest year-over-year growth ``g`` and the prior year's growth ``h``, the forecast is
``lag1 * (1 + g * (1 - g / h))``. It predicts a decline when growth has accelerated, and is null when ``h`` is zero
or a year is missing. ``lag1``, ``lag2`` and ``lag3`` are the revenues one, two and three years earlier.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit, try_divide

from tillroll.functions.money import (
    fraction,
    null_to_zero,
    percent_change,
    rounded_ratio,
)


def growth_percents(
    lag1: Column, lag2: Column, lag3: Column, places: int
) -> dict[str, Column]:
    """Return the ``growth`` (``g``) and ``prior_growth`` (``h``) columns as rounded percentages."""
    return {
        "growth": percent_change(lag1, lag2, places),
        "prior_growth": percent_change(lag2, lag3, places),
    }


def damped_growth_percent(growth: Column, prior_growth: Column) -> Column:
    """Forecast next year's growth percentage, rounding the percent change in growth to two decimal places."""
    growth_change_percent = percent_change(growth, prior_growth)
    return (-growth * growth_change_percent / 100).try_cast("decimal(26,6)")


def coarse_damped_growth_percent(growth: Column, prior_growth: Column) -> Column:
    """Forecast next year's growth percentage, rounding the ratio of the growth rates to two decimal places."""
    return (growth * (1 - rounded_ratio(growth, prior_growth, 2))).try_cast(
        "decimal(26,2)"
    )


def apply_growth(amount: Column, growth_percent: Column) -> Column:
    """Apply a growth percentage to an amount and round to whole currency units."""
    return rounded_ratio(amount * (100 + growth_percent), 100, 0)


def unrounded_damped_forecast(lag1: Column, lag2: Column, lag3: Column) -> Column:
    """Compute the damped forecast without rounding, for comparing forecast methods."""
    growth = fraction(lag1 - lag2, lag2)
    prior_growth = fraction(lag2 - lag3, lag3)
    return lag1.cast("double") * (1 + growth * (1 - try_divide(growth, prior_growth)))


def geometric_decay_growth(growth: Column, prior_growth: Column) -> Column:
    """Forecast next year's growth rate by reapplying the latest decay factor.

    Growth never accelerates. The result is zero if growth has just changed sign or either rate is null.
    """
    decay_factor = least(greatest(try_divide(growth, prior_growth), lit(0.0)), lit(1.0))
    return null_to_zero(growth * decay_factor)


def linear_decay_growth(growth: Column, prior_growth: Column) -> Column:
    """Forecast next year's growth rate by repeating the latest percentage-point change.

    This is more conservative than :func:`geometric_decay_growth` and can reach zero. The result is clamped
    so that growth neither accelerates nor changes sign. It equals ``growth`` if only ``prior_growth`` is
    null, and is zero if ``growth`` is null.
    """
    extrapolated = 2 * growth - coalesce(prior_growth, growth)
    lower_bound = least(growth, lit(0.0))
    upper_bound = greatest(growth, lit(0.0))
    return greatest(least(extrapolated, upper_bound), lower_bound)
