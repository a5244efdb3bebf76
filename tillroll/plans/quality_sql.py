"""Data quality audits of the order tables in DuckDB SQL."""

from tillroll.functions.fragments_sql import (
    MONTH,
    YEAR,
    parse_date_sql,
    days,
    money_sql,
    parse_price_sql,
)
from tillroll.sources.orders_sql import ARCHIVED_ORDERS, LOGGED_ORDERS, RAW_LOG_ROWS

_ORDER_TABLES = ("order_log", "order_export", "order_archive")


def build_table_profile_sql(table: str, columns: list[str]) -> str:
    """Build a query that profiles each column's data type and its row, null and blank counts."""
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
            CASE typeof(any_value({column})) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(typeof(any_value({column}))) END AS data_type,
            count(*) AS row_count, count(*) - count({column}) AS null_rows,
            count(*) FILTER (trim(CAST({column} AS VARCHAR), ' ') = '') AS blank_rows
        FROM {table}""" for position, column in enumerate(columns, start=1))


INVALID_ORDERS = f"""
SELECT * FROM (
    SELECT *, CASE
        WHEN id_o IS NULL THEN 'missing_id'
        WHEN user_id IS NULL THEN 'missing_user'
        WHEN coalesce(trim(price, ' '), '') = '' THEN 'missing_price'
        WHEN coalesce(trim(o_date, ' '), '') = '' THEN 'missing_date'
        WHEN trim(o_date, ' ') = '00.00.0000' THEN 'zero_date'
        WHEN trim(price, ' ') LIKE '0,%' THEN 'price_below_one'
        WHEN {parse_price_sql("price")} IS NULL THEN 'bad_price'
        WHEN {parse_date_sql("o_date")} IS NULL THEN 'bad_date' END AS reason
    FROM order_export)
WHERE reason IS NOT NULL"""

ORDER_TABLES_DESCRIPTION = " UNION ALL ".join(
    build_table_profile_sql(table, ["id_o", "user_id", "price", "o_date"])
    for table in _ORDER_TABLES
)

DUPLICATE_KEY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count(id_o) AS null_ids,
        count(DISTINCT id_o) AS distinct_ids,
        (SELECT count(id_o) FROM (SELECT id_o FROM {table} GROUP BY 1 HAVING count(*) > 1)) AS repeated_ids,
        (SELECT count(id_o) FROM (
            SELECT id_o FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1 HAVING count(*) > 1)) AS conflicting_ids,
        count(*) = count(DISTINCT id_o) AS ids_unique
    FROM {table}""" for table in _ORDER_TABLES)

ARCHIVE_DATE_TEXT_AUDIT = f"""
SELECT CASE WHEN coalesce(trim(o_date, ' '), '') = '' THEN 'blank'
        WHEN trim(o_date, ' ') = '00.00.0000' THEN 'zero'
        {" ".join(f"WHEN contains(o_date, '{year}') THEN '{year}'" for year in range(2013, 2019))}
        ELSE 'other' END AS label,
    count(*) AS row_count, count(*) FILTER (price = 0) AS zero_price_rows,
    count(*) FILTER (price < 0) AS negative_price_rows, min(user_id) AS min_user_id, max(user_id) AS max_user_id
FROM order_archive GROUP BY 1"""

DATE_COVERAGE = f"""
SELECT {MONTH} AS month_start, count(*) AS orders, min(order_date) AS first_date, max(order_date) AS last_date,
    CAST(count(DISTINCT order_date) AS INT) AS days_with_orders,
    CAST(day(last_day(min(order_date))) - count(DISTINCT order_date) AS INT) AS days_without_orders,
    count(*) FILTER (order_date >= DATE '2019-08-22') AS orders_from_cutoff
FROM {RAW_LOG_ROWS} WHERE order_date IS NOT NULL GROUP BY 1"""

DAILY_ORDER_COUNTS = f"""
SELECT order_date,
    day(order_date) || ', ' || ['январь', 'февраль', 'март', 'апрель', 'май', 'июнь', 'июль', 'август',
        'сентябрь', 'октябрь', 'ноябрь', 'декабрь'][month(order_date)] || ', ' || year(order_date) || ' год' AS label,
    count(*) AS orders, CAST(row_number() OVER (ORDER BY count(*), order_date) AS INT) AS position
FROM {LOGGED_ORDERS} GROUP BY order_date"""

ORDERS_RANKED_BY_PRICE = """
SELECT row_number() OVER (
    ORDER BY price DESC NULLS LAST, id_o NULLS FIRST, user_id NULLS FIRST, o_date NULLS FIRST) AS position, *
FROM order_log"""

PRICE_OUTLIER_REVIEW = """
WITH dated AS (SELECT * FROM order_archive WHERE o_date IS DISTINCT FROM '00.00.0000'),
usual AS (
    SELECT user_id, count(*) AS n, avg(price) AS mean FROM dated WHERE price BETWEEN 50 AND 1000000 GROUP BY 1)
SELECT id_o, user_id, price, CASE WHEN price < 0 THEN 'negative' WHEN price = 0 THEN 'zero' ELSE 'huge' END AS kind,
    coalesce(n, 0) AS ordinary_orders, mean AS ordinary_mean
FROM dated LEFT JOIN usual USING (user_id)
WHERE isfinite(price) AND (price <= 0 OR price > 1000000)"""

MISSING_DATE_RANGES = f"""
WITH daily AS (SELECT order_date, sum(price) AS revenue FROM {ARCHIVED_ORDERS} GROUP BY 1),
idle AS (
    SELECT order_date, order_date - CAST(row_number() OVER (ORDER BY order_date) AS INT) AS run
    FROM {days("2013-01-01", "2018-12-31")} ANTI JOIN daily USING (order_date)),
gaps AS (
    SELECT min(order_date) AS gap_start, max(order_date) AS gap_end, CAST(count(*) AS INT) AS gap_days
    FROM idle GROUP BY run)
SELECT *, gap_days * (
    SELECT avg(revenue) FROM daily WHERE order_date BETWEEN gap_start - 28 AND gap_start - 1) AS estimated_revenue
FROM gaps"""

ANOMALOUS_DAYS = f"""
WITH daily AS (
    SELECT order_date, count(price) AS orders
    FROM {days("2016-01-01", "2017-12-31")} LEFT JOIN {LOGGED_ORDERS} USING (order_date) GROUP BY 1),
compared AS (
    SELECT a.order_date, a.orders, median(b.orders) AS usual_orders
    FROM daily a JOIN daily b ON abs(a.order_date - b.order_date) IN (7, 14, 21, 28) GROUP BY 1, 2)
SELECT *, if(orders > usual_orders, 'high', 'low') AS direction
FROM compared WHERE usual_orders > 0 AND (orders > 2 * usual_orders OR orders < usual_orders / 2)"""

PRICE_BAND_LOSSES = f"""
SELECT {YEAR} AS order_year, count(DISTINCT user_id) AS source_users,
    count(DISTINCT user_id) FILTER (price BETWEEN 100 AND 150000) AS derived_users,
    source_users = derived_users AS users_match, {money_sql("sum(price)")} AS source_revenue,
    {money_sql("sum(price) FILTER (price BETWEEN 100 AND 150000)")} AS derived_revenue,
    source_revenue = derived_revenue AS revenue_match
FROM {LOGGED_ORDERS} GROUP BY 1"""
