"""DuckDB SQL equivalents of the order log jobs."""

from tillroll.functions.fragments_sql import MONTH, YEAR, ratio
from tillroll.plans.buyers_sql import BUYER_TOTALS_VIEW
from tillroll.sources.orders_sql import (
    REQUIRED_FIELDS_NOT_NULL,
    LOGGED_ORDERS,
    RAW_LOG_ROWS,
    RETAIL_ORDERS,
)


def build_monthly_report_sql(orders: str) -> str:
    """Build a query that computes monthly metrics from the ``orders`` subquery."""
    return f"""
    SELECT {YEAR} AS order_year, CAST(month(order_date) AS INT) AS order_month, count(*) AS orders,
        count(DISTINCT order_id) AS distinct_ids, {ratio("sum(price)", "count(*)", 0)} AS mean_order,
        CAST(round(sum(price)) AS BIGINT) AS revenue
    FROM {orders} GROUP BY 1, 2"""


ORDER_LOG_CLEANUP_JOB = build_monthly_report_sql(RETAIL_ORDERS)

PUBLISH_ORDERS_BY_MONTH = f"SELECT *, {MONTH} AS month_start FROM {LOGGED_ORDERS}"

PUBLISH_ORDERS_BY_BUYER = f"SELECT * FROM {RETAIL_ORDERS}"

ORDER_LOG_UPSERT = f"""
SELECT * FROM {RAW_LOG_ROWS} WHERE {REQUIRED_FIELDS_NOT_NULL}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC, price DESC, user_id DESC) = 1"""

INCREMENTAL_USER_TOTALS = BUYER_TOTALS_VIEW

ITERATIVE_PRICE_TRIMMING = f"""
WITH RECURSIVE remaining AS (
    SELECT 0 AS round_no, price, NULL::BIGINT AS rows_before FROM {RAW_LOG_ROWS} WHERE {REQUIRED_FIELDS_NOT_NULL} AND price > 0
    UNION ALL
    SELECT round_no + 1, price, count(*) OVER () FROM remaining
    QUALIFY count(*) OVER () IS DISTINCT FROM rows_before AND (min(price) OVER () = max(price) OVER ()
        OR abs(ln(price) - avg(ln(price)) OVER ()) <= 3 * stddev_pop(ln(price)) OVER ()))
SELECT round_no, rows_before, rows_before - count(*) AS rows_removed, min(price) AS min_price, max(price) AS max_price
FROM remaining WHERE round_no > 0 GROUP BY 1, 2"""
