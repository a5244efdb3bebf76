"""Shared DuckDB SQL fragments for exact rounding and strict parsing."""


def ratio(
    numerator: str, denominator: str, places: int, precision: int | None = None
) -> str:
    """Build SQL for a quotient rounded half away from zero using integer arithmetic.

    The result is a BIGINT if ``places`` is 0, otherwise a DECIMAL with the given ``precision``.
    """
    n, d = (
        f"CAST(CAST({value} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
        for value in (numerator, denominator)
    )
    unscaled = f"sign({n}) * sign({d}) * ((2 * abs({n}) * {10**places} + abs({d})) // nullif(2 * abs({d}), 0))"
    if places == 0:
        return f"CAST({unscaled} AS BIGINT)"
    scale_factor = f"{10**-places:.{places}f}"
    return f"CAST(CAST({unscaled} AS DECIMAL(30,0)) * {scale_factor} AS DECIMAL({precision or 26 + places},{places}))"


def change_pct(
    current: str, previous: str, places: int = 2, precision: int | None = None
) -> str:
    """Build SQL for the rounded percent change from ``previous`` to ``current``."""
    return ratio(f"100 * (({current}) - ({previous}))", previous, places, precision)


def money_sql(amount: str) -> str:
    """Build SQL that casts an amount to the decimal type used for totals, treating null as 0."""
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(28,2))"


def parse_price_sql(expr: str) -> str:
    """Build SQL that parses a price string and rounds it to cents, returning null if invalid."""
    number_sql = rf"regexp_extract(replace(trim({expr}, ' '), ',', '.'), '-?[0-9]+(\.[0-9]{{1,3}})?')"
    return f"""CASE WHEN regexp_full_match({expr}, ' *-?[0-9]{{1,12}}([.,][0-9]+)? *')
        THEN CAST(round(TRY_CAST({number_sql} AS DECIMAL(18,3)), 2) AS DECIMAL(18,2)) END"""


def parse_measure_sql(expr: str) -> str:
    """Build SQL that parses a weight or length string as a decimal, returning null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[0-9]{{1,9}}(\.[0-9]{{1,6}})? *')
        THEN TRY_CAST(trim({expr}, ' ') AS DECIMAL(15,6)) END"""


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a day-first date string, returning null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[0-9]{{1,2}}\.[0-9]{{1,2}}\.[0-9]{{4}} *')
        AND {expr} NOT LIKE '%.0000%' THEN CAST(try_strptime(trim({expr}, ' '), '%d.%m.%Y') AS DATE) END"""


def months(start_date: str, num_months: int) -> str:
    """Build a subquery with ``month_start`` and ``month_no`` for consecutive months."""
    return f"""(SELECT CAST(DATE '{start_date}' + to_months(CAST(i AS INT)) AS DATE) AS month_start,
        CAST(i + 1 AS INT) AS month_no FROM range({num_months}) t(i))"""


def days(start_date: str, end_date: str) -> str:
    """Build a date spine subquery with one ``order_date`` per day in the inclusive range."""
    series = f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)"
    return f"(SELECT CAST(d AS DATE) AS order_date FROM {series} t(d))"


MONTH = "CAST(date_trunc('month', order_date) AS DATE)"
YEAR = "CAST(year(order_date) AS INT)"
