"""Strict parsers for manually entered values. Each trims surrounding spaces and returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    floor,
    lit,
    replace,
    substring_index,
    trim,
    try_make_timestamp_ntz,
    when,
)

from tillroll.functions.money import PRICE_TYPE

# Sentinel value that the shop's source system writes for a missing date.
ZERO_DATE = "00.00.0000"

# Accepted formats. Anchored with \z because $ would also match before a trailing newline.
PRICE_PATTERN = r"\A-?[0-9]{1,12}(?:[.,][0-9]+)?\z"
MEASURE_PATTERN = r"\A[0-9]{1,9}(?:\.[0-9]{1,6})?\z"
DATE_PATTERN = r"\A(?:0?[1-9]|[12][0-9]|3[01])\.(?:0?[1-9]|1[0-2])\.(?!0000)[0-9]{4}\z"

MEASURE_TYPE = "decimal(15,6)"


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def normalize_decimal_separator(text: Column | str) -> Column:
    """Replace the decimal comma in a numeric string with a decimal point."""
    return replace(text, lit(","), lit("."))


def parse_price(text: Column | str) -> Column:
    """Parse a price with a decimal comma or point, such as ``1899,500``, and round it to cents."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(PRICE_PATTERN),
        normalize_decimal_separator(trimmed).try_cast(PRICE_TYPE),
    )


def parse_measure(text: Column | str) -> Column:
    """Parse a weight or length with no sign or unit, such as ``2.8``."""
    trimmed = trim(text)
    return when(trimmed.rlike(MEASURE_PATTERN), trimmed.try_cast(MEASURE_TYPE))


def split_date_parts(text: Column | str) -> tuple[Column, Column, Column]:
    """Split a day-first date into day, month and year strings without validating them."""
    trimmed = trim(text)
    month = substring_index(substring_index(trimmed, ".", 2), ".", -1)
    return substring_index(trimmed, ".", 1), month, substring_index(trimmed, ".", -1)


def parse_date(text: Column | str) -> Column:
    """Parse a valid day-first date with a four-digit year, such as ``07.04.2016`` or ``7.4.2016``."""
    day, month, year = split_date_parts(text)
    return when(
        trim(text).rlike(DATE_PATTERN),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def parse_timestamp(yyyymmdd: Column, hhmm: Column) -> Column:
    """Build a timestamp from an integer-encoded date and time, such as 20171011 and 5 for 2017-10-11 00:05."""
    in_range = yyyymmdd.between(10000101, 99991231) & hhmm.between(0, 2359)
    parts = (
        floor(yyyymmdd / 10000),
        floor(yyyymmdd / 100) % 100,
        yyyymmdd % 100,
        floor(hhmm / 100),
        hhmm % 100,
    )
    return when(
        in_range,
        try_make_timestamp_ntz(*(part.try_cast("int") for part in parts), lit(0)),
    )
