"""DuckDB subqueries for the cleaned order logs, each returning ``order_id, user_id, price, order_date``."""

from tillroll.functions.fragments_sql import parse_date_sql, parse_price_sql

REQUIRED_FIELDS_NOT_NULL = "order_id IS NOT NULL AND user_id IS NOT NULL AND price IS NOT NULL AND order_date IS NOT NULL"
EXCLUDE_HIGHEST_PRICED_ORDER = (
    "row_number() OVER (ORDER BY price DESC, order_id, user_id, order_date) > 1"
)

RAW_LOG_ROWS = (
    "(SELECT id_o AS order_id, user_id, price, o_date AS order_date FROM order_log)"
)
LOGGED_ORDERS = (
    f"(SELECT * FROM {RAW_LOG_ROWS} WHERE {REQUIRED_FIELDS_NOT_NULL} AND price >= 50)"
)
RETAIL_PRICED_ORDERS = f"(SELECT * FROM {RAW_LOG_ROWS} WHERE {REQUIRED_FIELDS_NOT_NULL} AND price BETWEEN 100 AND 150000)"
RETAIL_ORDERS = f"(SELECT * FROM {RETAIL_PRICED_ORDERS} QUALIFY count(*) OVER (PARTITION BY user_id) <= 2000)"

EXPORT_ROWS = f"""(
    SELECT id_o AS order_id, user_id, {parse_price_sql("price")} AS price, {parse_date_sql("o_date")} AS order_date
    FROM order_export)"""
EXPORT_PRICED_ORDERS = (
    f"(SELECT * FROM {EXPORT_ROWS} WHERE {REQUIRED_FIELDS_NOT_NULL} AND price >= 50)"
)
EXPORT_ORDERS = (
    f"(SELECT * FROM {EXPORT_PRICED_ORDERS} QUALIFY {EXCLUDE_HIGHEST_PRICED_ORDER})"
)

ARCHIVE_ROWS = f"""(
    SELECT id_o AS order_id, user_id, TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)) AS price,
        {parse_date_sql("o_date")} AS order_date
    FROM order_archive)"""
FIXED_ARCHIVE_ROWS = f"""(
    SELECT * REPLACE (CAST(if(order_id = 1155915, 2086, price) AS DECIMAL(18,2)) AS price) FROM {ARCHIVE_ROWS})"""
ARCHIVED_ORDERS = f"(SELECT * FROM {ARCHIVE_ROWS} WHERE {REQUIRED_FIELDS_NOT_NULL} AND price BETWEEN 50 AND 1000000)"
CORRECTED_ARCHIVE = f"(SELECT * FROM {FIXED_ARCHIVE_ROWS} WHERE {REQUIRED_FIELDS_NOT_NULL} AND price BETWEEN 50 AND 1000000)"
