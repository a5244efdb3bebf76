"""DuckDB SQL equivalent of the per-table totals returned by the reporting run."""

from tillroll.functions.fragments_sql import MONTH, YEAR, money_sql
from tillroll.sources.orders_sql import RETAIL_ORDERS

REPORTING_RUN_JOB = f"""
WITH o AS (SELECT *, {MONTH} AS month_start, min({MONTH}) OVER (PARTITION BY user_id) AS cohort FROM {RETAIL_ORDERS})
SELECT 'clean_orders' AS table_name, count(*) AS row_count, {money_sql("sum(price)")} AS revenue FROM o
UNION ALL SELECT 'monthly_revenue', count(DISTINCT month_start), {money_sql("sum(price)")} FROM o
UNION ALL SELECT 'forecast_history', count(*), {money_sql("sum(price)")} FROM o
    WHERE order_date BETWEEN DATE '2016-04-01' AND DATE '2017-04-30'
UNION ALL SELECT 'user_totals', count(DISTINCT user_id), {money_sql("sum(price)")} FROM o WHERE {YEAR} <= 2017
UNION ALL SELECT 'cohort_revenue', count(DISTINCT (cohort, month_start)), {money_sql("sum(price)")} FROM o"""
