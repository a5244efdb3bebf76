"""DuckDB SQL queries for the individual cleaning steps."""

from tillroll.functions.fragments_sql import (
    change_pct,
    parse_date_sql,
    parse_price_sql,
    ratio,
)
from tillroll.sources.orders_sql import (
    REQUIRED_FIELDS_NOT_NULL,
    CORRECTED_ARCHIVE,
    FIXED_ARCHIVE_ROWS,
    LOGGED_ORDERS,
    EXCLUDE_HIGHEST_PRICED_ORDER,
    RETAIL_ORDERS,
)

TYPED_EXPORT = f"""
SELECT * FROM (
    SELECT id_o AS order_id, user_id, {parse_price_sql("price")} AS price, {parse_date_sql("o_date")} AS order_date
    FROM order_export WHERE trim(order_export.price, ' ') NOT LIKE '0,%')
WHERE {REQUIRED_FIELDS_NOT_NULL}"""

ARCHIVE_WITHOUT_ZERO_DATES = (
    "SELECT * FROM order_archive WHERE trim(o_date, ' ') IS DISTINCT FROM '00.00.0000'"
)

ARCHIVE_WITH_FIXED_PRICES = f"SELECT * FROM {FIXED_ARCHIVE_ROWS}"

ARCHIVE_WITHIN_PRICE_BAND = f"SELECT * FROM {CORRECTED_ARCHIVE}"

ARCHIVE_WITH_GAP_FILLED = f"""
WITH clean AS {CORRECTED_ARCHIVE},
year_ends AS (
    SELECT sum(price) FILTER (year(order_date) = 2017) AS a, sum(price) FILTER (year(order_date) = 2016) AS b,
        sum(price) FILTER (year(order_date) = 2015) AS c
    FROM clean WHERE month(order_date) = 12 AND day(order_date) >= 28),
growths AS (SELECT a, {change_pct("a", "b", 0)} AS g, {change_pct("b", "c", 0)} AS h FROM year_ends),
damping AS (SELECT a, g, {ratio("g", "h", 2, 18)} AS d FROM growths)
SELECT order_id, user_id, CAST(price AS DECIMAL(28,2)) AS price, order_date, false AS is_imputed FROM clean
UNION ALL
SELECT 10985369, 9900290, CAST({ratio("a * (100 + g * (1 - d))", "100", 0)} AS DECIMAL(28,2)), DATE '2018-12-31', true
FROM damping WHERE d IS NOT NULL"""

LOG_WITHOUT_HIGHEST_PRICES = (
    f"SELECT * FROM {LOGGED_ORDERS} QUALIFY {EXCLUDE_HIGHEST_PRICED_ORDER}"
)

LOG_WITHOUT_BULK_ACCOUNTS = f"SELECT * FROM {RETAIL_ORDERS}"
