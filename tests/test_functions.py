"""Tests for rounding, parsing, date and growth expressions. Malformed inputs are synthetic."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests.rows import day, create_df, collect_as_dict
from tillroll.functions import dates, growth, money, parsing


def evaluate(spark, data_type: str, column_fn, values) -> dict:
    df = create_df(spark, f"given {data_type}", [(value,) for value in values])
    return collect_as_dict(
        df.withColumn("result", column_fn(col("given"))), "given", "result"
    )


def round_half_up(value: Fraction, places: int) -> Fraction:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**places)


@pytest.mark.parametrize("places", [0, 2, 5])
def test_rounded_ratio_matches_exact_arithmetic(spark, places):
    rng = random.Random(places)
    random_pairs = [
        (rng.randrange(-(10**24), 10**24), rng.randrange(1, 10 ** rng.randrange(1, 20)))
        for _ in range(200)
    ]
    boundary_pairs = [
        (sign * (5 * 10**12 + offset), 10 ** (13 + places))
        for offset in (-1, 0, 1)
        for sign in (1, -1)
    ]
    amounts = [
        (Decimal(n) / 100, Decimal(sign * d) / 100)
        for n, d in random_pairs + boundary_pairs
        for sign in (1, -1)
    ]
    df = create_df(spark, "n decimal(28,2), d decimal(28,2)", amounts)
    for n, d, actual in df.select(
        "n", "d", money.rounded_ratio("n", "d", places)
    ).collect():
        assert actual == round_half_up(Fraction(n) / Fraction(d), places)


def test_division_by_zero_returns_null(spark):
    quotients = (
        money.rounded_ratio(1, 0, 2),
        money.percent_change(1, 0),
        money.fraction(1, 0),
    )
    assert tuple(spark.range(1).select(*quotients).first()) == (None, None, None)


def test_prices_are_parsed_strictly(spark):
    valid = {
        "1234,567": "1234.57",
        " 12.5 ": "12.50",
        "-0,005": "-0.01",
        "7": "7",
        "1," + "4" * 50: "1.44",
    }
    invalid = [
        "",
        "1e3",
        "+1",
        "1,",
        ",5",
        "1 000",
        "1" * 13,
        "12\n",
        "\t12",
        "１２",
        "NaN",
        None,
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, "string", parsing.parse_price, expected) == expected


def test_dates_are_parsed_strictly(spark):
    valid = {
        "05.03.2016": day("2016-03-05"),
        " 5.3.2016 ": day("2016-03-05"),
        "29.02.2016": day("2016-02-29"),
    }
    invalid = [
        "00.00.0000",
        "29.02.2017",
        "5.3.16",
        "2016-03-05",
        "05.03.2016 14:05",
        "05.03.2016\n",
        "1.1.0000",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, "string", parsing.parse_date, expected) == expected


def test_card_times_are_parsed_without_zero_padding(spark):
    valid = {5: datetime(2017, 10, 11, 0, 5), 922: datetime(2017, 10, 11, 9, 22)}
    expected = valid | dict.fromkeys([60, 2400, -1, 120000, None])
    assert (
        evaluate(
            spark,
            "bigint",
            lambda time_col: parsing.parse_timestamp(lit(20171011), time_col),
            expected,
        )
        == expected
    )


def test_day_label(spark):
    assert evaluate(spark, "date", dates.day_label, ["2016-03-05"]) == {
        day("2016-03-05"): "5, март, 2016 год"
    }


def test_month_ends_do_not_drift_after_february():
    assert dates.month_ends(date(2017, 1, 31), 3) == (
        date(2017, 1, 31),
        date(2017, 2, 28),
        date(2017, 3, 31),
    )
    assert dates.shift_month(date(2017, 5, 20), -13) == date(2016, 4, 1)


@pytest.mark.parametrize(
    "latest, prior, expected",
    [
        (0.3, 0.6, 0.15),
        (0.3, 0.1, 0.3),
        (-0.2, 0.3, 0),
        (0.2, 0, 0),
        (0.2, None, 0),
        (None, None, 0),
    ],
)
def test_geometric_decay_slows_growth_by_constant_factor(
    spark, latest, prior, expected
):
    rate = growth.geometric_decay_growth(
        lit(latest).cast("double"), lit(prior).cast("double")
    )
    assert spark.range(1).select(rate).first()[0] == pytest.approx(expected)


@pytest.mark.parametrize(
    "latest, prior, expected",
    [
        (0.3, 0.5, 0.1),
        (0.1, 0.5, 0),
        (0.3, 0.1, 0.3),
        (-0.2, -0.3, -0.1),
        (0.2, None, 0.2),
        (None, None, 0),
    ],
)
def test_linear_decay_growth_never_accelerates_or_changes_sign(
    spark, latest, prior, expected
):
    rate = growth.linear_decay_growth(
        lit(latest).cast("double"), lit(prior).cast("double")
    )
    assert spark.range(1).select(rate).first()[0] == pytest.approx(expected)
