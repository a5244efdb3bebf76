"""Exact arithmetic on monetary amounts and counts.

Amounts are decimals, so totals do not depend on partitioning or row order. Values are rounded half away
from zero, and division by zero returns null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod, when

PRICE_TYPE = "decimal(18,2)"
MONEY_TYPE = "decimal(28,2)"
PERCENT_TYPE = "decimal(18,2)"

Operand = Column | str | int | Decimal


def _to_column(value: Operand) -> Column:
    return col(value) if isinstance(value, str) else lit(value)


def rounded_ratio(numerator: Operand, denominator: Operand, places: int) -> Column:
    """Divide two integers or decimals and round the exact quotient to ``places`` decimal places (at most five).

    Spark rounds the quotient of high-precision decimals to six places, so rounding it again can give the
    wrong result. Truncating to ``places + 1`` decimal places first avoids this double rounding error.
    """
    if not 0 <= places <= 5:
        raise ValueError(f"places must be between 0 and 5, not {places}")
    scale_factor = lit(Decimal(10 ** (places + 1)))
    divisor = _to_column(denominator)
    scaled = _to_column(numerator) * scale_factor
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor)
    return F.round(truncated / scale_factor, places).try_cast(
        f"decimal({26 + places},{places})"
    )


def round_to_whole(amount: Operand) -> Column:
    """Round an amount to whole currency units."""
    return F.round(_to_column(amount)).cast("bigint")


def rounded_integer_ratio(numerator: Operand, denominator: Operand) -> Column:
    """Return the exact quotient rounded to the nearest integer."""
    return rounded_ratio(numerator, denominator, 0).try_cast("bigint")


def percent(part: Operand, base: Operand, places: int = 2) -> Column:
    """Return ``part`` as a rounded percentage of ``base``."""
    return rounded_ratio(_to_column(part) * Decimal(100), base, places)


def percent_change(current: Operand, previous: Operand, places: int = 2) -> Column:
    """Return the rounded percent change from ``previous`` to ``current``."""
    return percent(_to_column(current) - _to_column(previous), previous, places)


def fraction(numerator: Operand, denominator: Operand) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def null_to_zero(value: Operand) -> Column:
    """Replace null with 0."""
    return coalesce(_to_column(value), lit(0))


def money_sum(amount: Operand, condition: Column | None = None) -> Column:
    """Sum amounts exactly, optionally filtered by ``condition``. Return 0 if there are no values."""
    filtered_amount = (
        _to_column(amount) if condition is None else when(condition, _to_column(amount))
    )
    return null_to_zero(F.sum(filtered_amount)).cast(MONEY_TYPE)


def count_sum(count: Operand, condition: Column | None = None) -> Column:
    """Sum partial counts, optionally filtered by ``condition``. Return 0 if there are no values."""
    filtered_count = (
        _to_column(count) if condition is None else when(condition, _to_column(count))
    )
    return null_to_zero(F.sum(filtered_count))
