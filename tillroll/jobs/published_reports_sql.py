"""DuckDB SQL equivalent of the buyer profiles returned by the published reports job."""

from tillroll.functions.fragments_sql import money_sql
from tillroll.sources.orders_sql import RETAIL_ORDERS

PUBLISHED_REPORTS_JOB = f"""
SELECT user_id, orders, spend, cohort,
    CAST(111 + 100 * ((silence <= 30)::INT + (silence < 60)::INT) + 10 * ((orders >= 5)::INT + (orders >= 2)::INT)
        + (spend > 20000)::INT + (spend >= 10000)::INT AS VARCHAR) AS rfm_code,
    CASE WHEN orders = 1 THEN if(silence <= 90, 'new', 'lost')
        WHEN first_price < 50000 THEN if(silence <= 90, 'regular', 'lost')
        WHEN first_price > 50000 AND age >= 62.5 * orders THEN 'vip'
        WHEN first_price > 50000 AND age < 61.5 * orders THEN 'supervip'
        ELSE 'unclassified' END AS segment
FROM (
    SELECT user_id, count(*) AS orders, {money_sql("sum(price)")} AS spend, strftime(min(order_date), '%Y%m') AS cohort,
        DATE '2017-12-31' - max(order_date) AS silence, DATE '2017-12-31' - min(order_date) AS age,
        first(price ORDER BY order_date, order_id, price) AS first_price
    FROM {RETAIL_ORDERS} WHERE order_date <= DATE '2017-12-31' GROUP BY 1)"""
