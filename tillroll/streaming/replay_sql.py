"""DuckDB reference queries that compute each streaming job's final result from the full input tables."""

from tillroll.functions.fragments_sql import MONTH, money_sql, ratio
from tillroll.plans.baskets_sql import HEAVY_ORDERS
from tillroll.plans.cards_sql import LIMIT_UTILIZATION
from tillroll.plans.repeat_purchases_sql import BUYING_SPELLS, with_returning_flag
from tillroll.plans.sales_sql import SALES_AGGREGATES
from tillroll.plans.segments_sql import build_rfm_scores_sql
from tillroll.sources.orders_sql import EXPORT_PRICED_ORDERS, LOGGED_ORDERS

STREAM_EXPORT_INGEST = f"SELECT * FROM {EXPORT_PRICED_ORDERS}"

STREAM_DAILY_REVENUE = f"""
SELECT order_date, {SALES_AGGREGATES}, {ratio("sum(price)", "count(*)", 0)} AS mean_order
FROM (SELECT DISTINCT * FROM {LOGGED_ORDERS}) GROUP BY 1"""

STREAM_RFM_SCORES = f"""
SELECT user_id, DATE '2017-12-31' - recency_days AS last_date, orders, spend, rfm_code, status
FROM ({build_rfm_scores_sql("2017-12-31", LOGGED_ORDERS)})"""

STREAM_NEW_BUYER_MONTHLY = f"""
SELECT {MONTH} AS month_start, count(*) AS all_orders, {money_sql("sum(price)")} AS all_revenue,
    count(*) FILTER (NOT is_returning) AS new_orders, {money_sql("sum(price) FILTER (NOT is_returning)")} AS new_revenue,
    count(DISTINCT user_id) FILTER (NOT is_returning) AS new_users
FROM {with_returning_flag(LOGGED_ORDERS)} GROUP BY 1"""

STREAM_BUYING_SPELLS = BUYING_SPELLS

STREAM_LIMIT_ALERTS = f"SELECT id_client, spent, used_pct FROM ({LIMIT_UTILIZATION})"

STREAM_HEAVY_ORDERS = HEAVY_ORDERS
