"""DuckDB SQL queries for row-level inspection of raw order data."""

from tillroll.functions.fragments_sql import MONTH, parse_date_sql, parse_price_sql
from tillroll.sources.orders_sql import (
    ARCHIVE_ROWS,
    ARCHIVED_ORDERS,
    EXPORT_ROWS,
    LOGGED_ORDERS,
    RAW_LOG_ROWS,
)

ORDER_LOG_ROWS = "SELECT * FROM order_log"

ALL_ORDER_ROWS = f"""
SELECT 'order_log' AS table_name, * FROM {RAW_LOG_ROWS}
UNION ALL SELECT 'order_export', * FROM {EXPORT_ROWS}
UNION ALL SELECT 'order_archive', * FROM {ARCHIVE_ROWS}"""

ORDERS_WITH_PERIOD_KEYS = f"""
SELECT *, strftime(order_date, '%Y%m') AS month_key, CAST(day(order_date) AS INT) AS day_of_month
FROM {ARCHIVED_ORDERS}"""

ORDERS_OF_MONTH = f"SELECT * FROM {LOGGED_ORDERS} WHERE {MONTH} = DATE '2017-05-01'"

IMPLAUSIBLE_LOG_ROWS = f"SELECT * FROM {RAW_LOG_ROWS} WHERE price NOT BETWEEN 50 AND 150000 OR year(order_date) > 2017"

PRICE_CLASSES = """
SELECT CASE WHEN price > 150000 THEN 'large' WHEN price >= 100 THEN 'retail' WHEN price >= 50 THEN 'small'
        WHEN price > 0 THEN 'tiny' WHEN price <= 0 THEN 'not_positive' ELSE 'missing' END AS price_class,
    count(*) AS row_count, min(price) AS min_price, max(price) AS max_price
FROM order_log GROUP BY 1"""

PLACEHOLDER_EXPORT_ROWS = """
SELECT * FROM order_export WHERE starts_with(ltrim(price, ' '), '0,') OR contains(o_date, '00.00.0000')"""

INCOMPLETE_ARCHIVE_ROWS = """
SELECT * FROM order_archive
WHERE id_o IS NULL OR user_id IS NULL OR price IS NULL OR coalesce(trim(o_date, ' '), '') = ''"""

ARCHIVE_LATEST_FIRST = f"SELECT * FROM {ARCHIVED_ORDERS} ORDER BY order_date DESC, price DESC, order_id, user_id"

HIGHEST_PRICED_ARCHIVE_ROWS = f"""
SELECT id_o AS order_id, user_id, price, {parse_date_sql("o_date")} AS order_date FROM order_archive
ORDER BY isnan(price) NULLS LAST, price DESC, order_id NULLS FIRST, user_id NULLS FIRST, order_date NULLS FIRST
LIMIT 100"""

FIRST_ORDER_OF_EACH_MONTH = f"""
SELECT {MONTH} AS month_start, order_date, order_id, user_id, price FROM {ARCHIVED_ORDERS}
QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY order_date, order_id, user_id, price) = 1"""

PARSED_EXPORT_PRICES = f"""
SELECT price, count(*) AS row_count, replace(price, ',', '.') AS with_point, {parse_price_sql("price")} AS amount
FROM order_export GROUP BY price"""

EXPORT_DATE_FIELDS = """
SELECT o_date, row_count, fields[1] AS day_text, coalesce(fields[2], fields[1]) AS month_text, fields[-1] AS year_text
FROM (SELECT o_date, count(*) AS row_count, string_split(trim(o_date, ' '), '.') AS fields
    FROM order_export GROUP BY o_date)"""

PARSED_ARCHIVE_DATES = f"""
SELECT o_date, count(*) AS row_count, {parse_date_sql("o_date")} AS order_date FROM order_archive GROUP BY o_date"""
