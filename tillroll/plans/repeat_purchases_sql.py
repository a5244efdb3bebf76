"""Reports on repeat purchases and new buyers in DuckDB SQL."""

from tillroll.functions.fragments_sql import MONTH, change_pct, months, ratio
from tillroll.plans.sales_sql import SALES_AGGREGATES
from tillroll.sources.orders_sql import ARCHIVED_ORDERS, LOGGED_ORDERS, RETAIL_ORDERS


def _build_numbered_orders_sql(orders_sql: str) -> str:
    return f"""(
        SELECT *, row_number() OVER w AS order_no, count(*) OVER (PARTITION BY user_id) AS orders,
            CAST(order_date - lag(order_date) OVER w AS INT) AS gap_days
        FROM {orders_sql} WINDOW w AS (PARTITION BY user_id ORDER BY order_date))"""


def with_returning_flag(orders_sql: str) -> str:
    """Add an ``is_returning`` column to an orders subquery."""
    return f"(SELECT *, min(order_date) OVER (PARTITION BY user_id) < {MONTH} AS is_returning FROM {orders_sql})"


def _build_new_buyer_monthly_sql(orders_sql: str) -> str:
    return f"""
    SELECT month_start, count(price) AS all_orders, CAST(round(coalesce(sum(price), 0)) AS BIGINT) AS all_revenue,
        count(price) FILTER (NOT is_returning) AS new_orders,
        CAST(round(coalesce(sum(price) FILTER (NOT is_returning), 0)) AS BIGINT) AS new_revenue
    FROM {months("2016-01-01", 36)} LEFT JOIN {with_returning_flag(orders_sql)} ON month_start = {MONTH} GROUP BY 1"""


def build_new_buyer_trend_sql(orders_sql: str) -> str:
    """Build the monthly new-buyer trend query over an orders subquery."""
    measures = [
        f"{group}_{measure}"
        for group in ("all", "new", "old")
        for measure in ("orders", "revenue")
    ]
    change_columns = ", ".join(
        f"{m}, {change_pct(m, f'lag({m}) OVER w', 2, 18)} AS {m}_pct" for m in measures
    )
    return f"""
    SELECT month_start, CAST((year(month_start) - 2016) * 4 + quarter(month_start) AS INT) AS quarter_no, {change_columns},
        {ratio("100 * new_orders", "all_orders", 2, 9)} AS new_order_share,
        {ratio("100 * new_revenue", "all_revenue", 2, 9)} AS new_revenue_share
    FROM (SELECT *, all_orders - new_orders AS old_orders, all_revenue - new_revenue AS old_revenue
        FROM ({_build_new_buyer_monthly_sql(orders_sql)}))
    WINDOW w AS (ORDER BY month_start)"""


PURCHASE_HISTORY = f"""
SELECT user_id, count(*) AS orders, string_agg(CAST(order_date AS VARCHAR), ', ' ORDER BY order_date) AS order_dates
FROM {LOGGED_ORDERS} GROUP BY 1 HAVING count(*) BETWEEN 2 AND 10"""

DAYS_TO_SECOND_ORDER = f"SELECT user_id, gap_days FROM {_build_numbered_orders_sql(LOGGED_ORDERS)} WHERE order_no = 2 AND orders < 50"

SECOND_ORDER_STATS = f"""
SELECT count(*) AS users, min(gap_days) AS min_days, max(gap_days) AS max_days, avg(gap_days) AS mean_days
FROM ({DAYS_TO_SECOND_ORDER})"""

SECOND_PURCHASE_CURVE = f"""
SELECT gap_days, count(*) AS users, CAST(sum(count(*)) OVER (ORDER BY gap_days) AS BIGINT) AS users_within,
    users_within / (SELECT count(DISTINCT user_id) FROM {LOGGED_ORDERS}) AS share_within
FROM {_build_numbered_orders_sql(LOGGED_ORDERS)} WHERE order_no = 2 GROUP BY 1"""

LONG_TERM_RETURN_CURVE = f"""
SELECT gap_weeks, count(*) AS users,
    sum(count(*)) OVER (ORDER BY gap_weeks) / (SELECT count(DISTINCT user_id) FROM {ARCHIVED_ORDERS}) AS share_within
FROM (SELECT gap_days // 7 AS gap_weeks FROM {_build_numbered_orders_sql(ARCHIVED_ORDERS)} WHERE order_no = 2) GROUP BY 1"""

ORDER_NUMBER_FUNNEL = f"""
SELECT order_no, count(*) AS users, count(*) / lag(count(*)) OVER (ORDER BY order_no) AS share_of_previous,
    avg(gap_days) AS mean_gap_days
FROM {_build_numbered_orders_sql(LOGGED_ORDERS)} GROUP BY 1"""

BUYING_SPELLS = f"""
WITH waits AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS wait
    FROM {LOGGED_ORDERS}),
numbered AS (SELECT *, count(*) FILTER (wait > 90) OVER (PARTITION BY user_id ORDER BY order_date) AS spell FROM waits)
SELECT user_id, min(order_date) AS first_date, max(order_date) AS last_date, {SALES_AGGREGATES}
FROM numbered GROUP BY user_id, spell"""

RETURNING_ORDERS = f"SELECT * FROM {with_returning_flag(RETAIL_ORDERS)} WHERE {MONTH} = DATE '2017-05-01'"

_MAY_ORDERS = f"SELECT * EXCLUDE (is_returning) FROM {with_returning_flag(LOGGED_ORDERS)} WHERE {MONTH} = DATE '2017-05-01'"

ORDERS_OF_RETURNING_BUYERS = f"{_MAY_ORDERS} AND is_returning"

ORDERS_OF_NEW_BUYERS = f"{_MAY_ORDERS} AND NOT is_returning"

NEW_BUYER_MONTHLY = _build_new_buyer_monthly_sql(ARCHIVED_ORDERS)

NEW_BUYER_TREND = build_new_buyer_trend_sql(ARCHIVED_ORDERS)

NEW_BUYER_QUARTERLY = f"""
WITH quarters AS (
    SELECT quarter_no, avg(new_order_share) AS order_share, avg(new_revenue_share) AS revenue_share
    FROM ({NEW_BUYER_TREND}) WHERE all_orders > 0 GROUP BY 1),
centred AS (SELECT *, quarter_no - avg(quarter_no) OVER () AS x FROM quarters)
SELECT quarter_no, order_share, revenue_share,
    avg(order_share) OVER () + x * sum(x * order_share) OVER () / nullif(sum(x * x) OVER (), 0) AS order_share_trend,
    avg(revenue_share) OVER () + x * sum(x * revenue_share) OVER () / nullif(sum(x * x) OVER (), 0)
        AS revenue_share_trend
FROM centred"""
