"""Sales reports in DuckDB SQL."""

from tillroll.functions.fragments_sql import (
    MONTH,
    YEAR,
    change_pct,
    money_sql,
    months,
    ratio,
)
from tillroll.sources.orders_sql import ARCHIVED_ORDERS, LOGGED_ORDERS

SALES_AGGREGATES = f"count(*) AS orders, {money_sql('sum(price)')} AS revenue"
ARCHIVE_MONTHLY_SALES = f"(SELECT {MONTH} AS month_start, {SALES_AGGREGATES} FROM {ARCHIVED_ORDERS} GROUP BY 1)"
_LOG_MONTHLY_SALES = f"(SELECT {MONTH} AS month_start, {SALES_AGGREGATES} FROM {LOGGED_ORDERS} GROUP BY 1)"


def build_yearly_kpis_sql(orders_sql: str) -> str:
    """Build the yearly KPI query over an orders subquery."""
    return f"""
    WITH o AS {orders_sql},
    top AS (
        SELECT {YEAR} AS order_year, user_id AS top_user_id FROM o GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY order_year ORDER BY count(*) DESC, user_id) = 1),
    years AS (
        SELECT {YEAR} AS order_year, count(*) AS orders, count(DISTINCT user_id) AS users,
            CAST(round(sum(price)) AS BIGINT) AS revenue, count(DISTINCT order_date) AS n_days,
            count(DISTINCT order_id) AS ids
        FROM o GROUP BY 1)
    SELECT order_year, orders, users, revenue, {ratio("revenue", "n_days", 0)} AS daily_revenue,
        {ratio("revenue", "ids", 0)} AS mean_order, {ratio("orders", "users", 2, 18)} AS orders_per_user, top_user_id
    FROM years JOIN top USING (order_year)"""


DATASET_SUMMARY = f"""
SELECT (SELECT count(*) FROM order_log) AS raw_rows, count(*) AS orders, count(DISTINCT user_id) AS users,
    CAST(sum(price) AS DECIMAL(28,2)) AS revenue,
    {ratio("count(*)", "count(DISTINCT user_id)", 2, 18)} AS orders_per_user,
    min(order_date) AS first_date, max(order_date) AS last_date
FROM {LOGGED_ORDERS}"""

PRICE_STATISTICS = f"""
SELECT {SALES_AGGREGATES}, min(price) AS min_price, max(price) AS max_price, {ratio("sum(price)", "count(*)", 2)} AS mean_price
FROM {LOGGED_ORDERS}"""

PRICE_QUARTILES = f"""
SELECT quartile, {SALES_AGGREGATES}, min(price) AS min_price, max(price) AS max_price
FROM (SELECT price, CAST(ntile(4) OVER (ORDER BY price) AS INT) AS quartile FROM {LOGGED_ORDERS}) GROUP BY 1"""

SALES_ABOVE_MEAN_PRICE = f"""
SELECT {MONTH} AS month_start, {SALES_AGGREGATES} FROM {LOGGED_ORDERS}
WHERE price * (SELECT orders FROM ({PRICE_STATISTICS})) > (SELECT revenue FROM ({PRICE_STATISTICS})) GROUP BY 1"""

YEARLY_KPIS = build_yearly_kpis_sql(LOGGED_ORDERS)

DAILY_SALES = f"SELECT order_date, {SALES_AGGREGATES} FROM {LOGGED_ORDERS} GROUP BY 1"

ROUNDED_DAILY_SALES = f"""
SELECT order_date, CAST(round(d.revenue) AS BIGINT) AS revenue, {ratio("d.revenue", "orders", 2)} AS mean_order,
    {ratio("100 * d.revenue", "total", 3)} AS year_pct
FROM (SELECT *, sum(revenue) OVER (PARTITION BY year(order_date)) AS total FROM ({DAILY_SALES})) d"""

DAILY_ORDERS_VS_MONTHLY_MEAN = f"""
SELECT order_date, orders, avg(orders) OVER (PARTITION BY {MONTH}) AS month_mean_orders FROM ({DAILY_SALES})"""

MEAN_DAILY_REVENUE = f"""
SELECT {MONTH} AS month_start, count(*) AS trading_days, {ratio("sum(revenue)", "count(*)", 2)} AS mean_revenue,
    max(revenue) AS best_revenue
FROM ({DAILY_SALES}) GROUP BY 1"""

MONTH_END_SALES = f"""
SELECT last_day(order_date) AS month_end, {money_sql("sum(price)")} AS revenue,
    {money_sql("sum(price) FILTER (day(order_date + 1) = 1)")} AS last_day_revenue
FROM {LOGGED_ORDERS} GROUP BY 1"""

SALES_BY_CALENDAR_DAY = f"""
SELECT CAST(month(order_date) AS INT) AS calendar_month, CAST(day(order_date) AS INT) AS day_of_month,
    min({YEAR}) AS first_year, count(DISTINCT {YEAR}) AS years, count(*) AS orders
FROM {ARCHIVED_ORDERS} GROUP BY 1, 2"""

SALES_BY_DAY_OF_MONTH = f"""
SELECT strftime(order_date, '%d') AS day_key, count(*) AS orders,
    strftime(min(order_date), '%Y%m') AS first_month, strftime(max(order_date), '%Y%m') AS last_month
FROM {LOGGED_ORDERS} GROUP BY 1"""

MONTHLY_REVENUE = f"""
SELECT CAST(year(month_start) AS INT) AS order_year, CAST(month(month_start) AS INT) AS order_month,
    {ratio("m.revenue", "orders", 0)} AS mean_order, CAST(round(m.revenue) AS BIGINT) AS revenue,
    {ratio("sum(m.revenue) OVER y", "count(*) OVER y", 2)} AS year_monthly_mean
FROM {ARCHIVE_MONTHLY_SALES} m WINDOW y AS (PARTITION BY year(month_start))"""

MONTHLY_AND_RUNNING_SALES = f"""
SELECT month_start, month_no, coalesce(m.orders, 0) AS orders, {money_sql("m.revenue")} AS revenue,
    {money_sql(f"(SELECT sum(price) FROM {LOGGED_ORDERS} WHERE order_date <= last_day(month_start))")} AS revenue_so_far
FROM {months("2016-01-01", 36)} LEFT JOIN {_LOG_MONTHLY_SALES} m USING (month_start)"""

MONTH_SHARE_OF_YEAR = f"""
SELECT *, {ratio("100 * revenue", "year_revenue", 2)} AS year_pct FROM (
    SELECT month_start, revenue, {money_sql("sum(revenue) OVER (PARTITION BY year(month_start))")} AS year_revenue
    FROM {ARCHIVE_MONTHLY_SALES})"""

QUARTERLY_REVENUE_VS_YEARLY_MEAN = f"""
SELECT *, {ratio("sum(revenue) OVER y", "count(*) OVER y", 0)} AS mean_quarter
FROM (SELECT CAST(date_trunc('quarter', order_date) AS DATE) AS quarter_start, {SALES_AGGREGATES}
    FROM {ARCHIVED_ORDERS} GROUP BY 1)
WINDOW y AS (PARTITION BY year(quarter_start))"""

MONTH_ON_MONTH = f"""
SELECT month_start, revenue, {change_pct("revenue", "previous")} AS change_pct
FROM (SELECT *, lag(revenue) OVER (ORDER BY month_start) AS previous FROM {ARCHIVE_MONTHLY_SALES})"""

MONTHLY_SALES_VS_PRIOR_MONTH = f"""
WITH m AS {_LOG_MONTHLY_SALES}
SELECT a.*, b.orders AS prior_orders, b.revenue AS prior_revenue
FROM m a LEFT JOIN m b ON a.month_start = b.month_start + INTERVAL 1 MONTH"""

MONTHLY_SALES_VS_PRIOR_YEAR = f"""
WITH m AS {ARCHIVE_MONTHLY_SALES}
SELECT a.*, b.orders AS prior_orders, b.revenue AS prior_revenue
FROM m a JOIN m b ON a.month_start = b.month_start + INTERVAL 1 YEAR"""

YEAR_END_HISTORY = f"""
SELECT CAST(sum(price) FILTER ({YEAR} = 2017) AS DECIMAL(28,2)) AS latest,
    CAST(sum(price) FILTER ({YEAR} = 2016) AS DECIMAL(28,2)) AS earlier,
    CAST(sum(price) FILTER ({YEAR} = 2015) AS DECIMAL(28,2)) AS earliest
FROM {ARCHIVED_ORDERS} WHERE month(order_date) = 12 AND day(order_date) >= 28"""

SEASONALITY = f"""
SELECT CAST(month(month_start) AS INT) AS calendar_month, CAST(count(*) AS INT) AS years,
    avg(ratio) AS coefficient, min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM (
    SELECT month_start, revenue / avg(revenue) OVER y AS ratio FROM {ARCHIVE_MONTHLY_SALES}
    WINDOW y AS (PARTITION BY year(month_start)) QUALIFY count(*) OVER y = 12)
GROUP BY 1"""

YOY_GROWTH = f"""
WITH o AS {ARCHIVED_ORDERS},
p AS (
    SELECT 'month' AS grain, {MONTH} AS period_start, {SALES_AGGREGATES} FROM o GROUP BY 2
    UNION ALL SELECT 'year', make_date({YEAR}, 1, 1), {SALES_AGGREGATES} FROM o GROUP BY 2)
SELECT a.grain, a.period_start, a.revenue, {change_pct("a.revenue", "b.revenue", 2, 18)} AS revenue_growth_pct,
    {change_pct("a.revenue * b.orders", "b.revenue * a.orders", 2, 18)} AS mean_order_growth_pct
FROM p a LEFT JOIN p b ON a.grain = b.grain AND a.period_start = b.period_start + INTERVAL 1 YEAR"""
