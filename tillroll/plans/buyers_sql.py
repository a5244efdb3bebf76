"""DuckDB SQL queries for the buyer reports."""

from tillroll.functions.fragments_sql import (
    MONTH,
    YEAR,
    parse_date_sql,
    money_sql,
    ratio,
)
from tillroll.sources.orders_sql import (
    ARCHIVED_ORDERS,
    LOGGED_ORDERS,
    RETAIL_PRICED_ORDERS,
)

KNOWN_BUYERS = f"SELECT user_id FROM {LOGGED_ORDERS} GROUP BY 1 HAVING min(order_date) < DATE '2017-05-01'"

MONTHLY_BUYERS = f"SELECT {MONTH} AS month_start, count(DISTINCT user_id) AS users FROM {LOGGED_ORDERS} GROUP BY 1"

BUYER_TOTALS_VIEW = f"""
SELECT user_id, count(*) AS orders, {money_sql("sum(price)")} AS spend,
    min(order_date) AS first_date, max(order_date) AS last_date
FROM {LOGGED_ORDERS} GROUP BY 1"""

USER_ACTIVITY = f"""
SELECT user_id, orders, 100 * orders / sum(orders) OVER () AS orders_pct,
    row_number() OVER (ORDER BY orders DESC, user_id) AS position
FROM ({BUYER_TOTALS_VIEW})"""

MOST_ACTIVE_BUYERS = f"""
SELECT user_id, orders, CAST(position AS INT) AS position FROM ({USER_ACTIVITY}) WHERE position <= 10"""

TOP_ACCOUNTS_BY_YEAR = f"""
WITH o AS {ARCHIVED_ORDERS},
ranked AS (
    SELECT user_id, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INT) AS position FROM o GROUP BY 1)
SELECT user_id, {YEAR} AS order_year, position, count(*) AS orders, {money_sql("sum(price)")} AS revenue,
    CAST(count(DISTINCT order_date) AS INT) AS active_days
FROM o JOIN ranked USING (user_id) WHERE position <= 10 GROUP BY 1, 2, 3"""

BUYER_ORDER_HISTORY = f"""
WITH o AS (FROM order_archive WHERE user_id IS NOT NULL AND trim(o_date, ' ') IS DISTINCT FROM '00.00.0000')
SELECT user_id, id_o, price, {parse_date_sql("o_date")} AS order_date,
    rank() OVER (ORDER BY order_date DESC NULLS LAST) AS position
FROM o WHERE user_id = (SELECT user_id FROM o GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 1) ORDER BY position"""

REVENUE_BRIDGE = f"""
WITH years AS (SELECT CAST(range AS INT) AS order_year FROM range(2013, 2019)),
spends AS (
    SELECT order_year, sum(price) FILTER (year(order_date) = order_year) AS now,
        sum(price) FILTER (year(order_date) = order_year - 1) AS earlier, min(year(order_date)) AS first_year
    FROM years LEFT JOIN {ARCHIVED_ORDERS} ON year(order_date) <= order_year GROUP BY order_year, user_id)
SELECT order_year, {money_sql("sum(earlier)")} AS prior_revenue,
    {money_sql("sum(now) FILTER (first_year = order_year)")} AS new_revenue,
    {money_sql("sum(now) FILTER (first_year < order_year AND earlier IS NULL)")} AS won_back_revenue,
    {money_sql("sum(now - earlier) FILTER (now > earlier)")} AS expansion,
    {money_sql("sum(earlier - now) FILTER (now < earlier)")} AS contraction,
    {money_sql("sum(earlier) FILTER (now IS NULL)")} AS lost_revenue, {money_sql("sum(now)")} AS revenue
FROM spends GROUP BY 1 ORDER BY 1"""

BULK_ACCOUNTS = f"SELECT user_id, count(*) AS orders FROM {RETAIL_PRICED_ORDERS} GROUP BY 1 HAVING count(*) > 2000"

BUYERS_BY_ORDER_COUNT = (
    f"SELECT orders, count(*) AS users FROM ({BUYER_TOTALS_VIEW}) GROUP BY 1"
)

BUYER_REVENUE_SHARES = f"""
SELECT user_id, spend, {ratio("100 * spend", "sum(spend) OVER ()", 4)} AS revenue_pct FROM ({BUYER_TOTALS_VIEW})"""

SPEND_DECILES = f"""
SELECT decile, count(*) AS users, min(spend) AS min_spend, max(spend) AS max_spend, {money_sql("sum(spend)")} AS revenue,
    sum(sum(spend)) OVER (ORDER BY decile) / sum(sum(spend)) OVER () AS cumulative_share
FROM (SELECT spend, CAST(ntile(10) OVER (ORDER BY spend DESC, user_id) AS INT) AS decile FROM ({BUYER_TOTALS_VIEW}))
GROUP BY 1"""

FIRST_ORDER_PER_USER = f"""
SELECT user_id, order_id, price, order_date FROM {LOGGED_ORDERS}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_date, order_id, price) = 1"""

BUYER_FOLLOW_UP_DATES = f"""
SELECT user_id, CAST(last_date + INTERVAL 3 MONTH AS DATE) AS reminder_date,
    CAST(first_date + INTERVAL 1 YEAR AS DATE) AS anniversary
FROM ({BUYER_TOTALS_VIEW})"""

BUYER_ACTIVE_MONTHS = f"""
SELECT user_id, string_agg(month_key, ', ' ORDER BY month_key) AS active_months
FROM (SELECT DISTINCT user_id, strftime(order_date, '%Y%m') AS month_key FROM {LOGGED_ORDERS}) GROUP BY 1"""

CHURNED_USERS = f"""
WITH o AS {LOGGED_ORDERS},
counts AS (
    SELECT 2016 AS base_year, count(DISTINCT user_id) AS all_users,
        count(DISTINCT user_id) FILTER ({YEAR} = 2016) AS base_users,
        (SELECT count(*) FROM (
            SELECT user_id FROM o WHERE {YEAR} = 2016
            EXCEPT SELECT user_id FROM o WHERE {YEAR} = 2017)) AS churned_users
    FROM o)
SELECT *, CAST({ratio("100 * churned_users", "all_users", 0)} AS INT) AS churned_pct FROM counts"""
