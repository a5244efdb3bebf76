"""Date arithmetic for job parameters, and period keys and labels for date columns."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    element_at,
    lit,
    localtimestamp,
    lpad,
    trunc,
)

# Russian month names (January to December) and the word for "year", as used in day labels.
MONTH_NAMES = (
    "январь",
    "февраль",
    "март",
    "апрель",
    "май",
    "июнь",
    "июль",
    "август",
    "сентябрь",
    "октябрь",
    "ноябрь",
    "декабрь",
)
YEAR_WORD = "год"


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return shift_month(day, 1) - timedelta(days=1)


def month_ends(start: date, num_months: int) -> tuple[date, ...]:
    """Return ``num_months`` consecutive month-end dates, beginning with the month of ``start``."""
    return tuple(month_end(shift_month(start, offset)) for offset in range(num_months))


def truncate_to_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return trunc(day, "month").alias("month_start")


def months_since(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_key(day: Column | str) -> Column:
    """Format a date as a six-digit yyyyMM string."""
    return lpad((F.year(day) * 100 + F.month(day)).cast("string"), 6, "0")


def day_label(day: Column | str) -> Column:
    """A date as people read it in reports, such as ``5, март, 2016 год``."""
    month_name = element_at(lit(list(MONTH_NAMES)), F.month(day))
    separator = lit(", ")
    return concat(
        dayofmonth(day),
        separator,
        month_name,
        separator,
        F.year(day),
        lit(f" {YEAR_WORD}"),
    )


def job_timestamp(now: datetime | None = None) -> Column:
    """Return ``now`` as a timestamp without time zone, defaulting to the local time of the query."""
    return (
        localtimestamp() if now is None else lit(now.isoformat()).cast("timestamp_ntz")
    )
