"""DuckDB SQL queries for the basket and order weight reports."""

from tillroll.functions.fragments_sql import MONTH, parse_measure_sql, money_sql
from tillroll.plans.repeat_purchases_sql import with_returning_flag
from tillroll.sources.orders_sql import LOGGED_ORDERS

_PROPERTY = "CASE id_prop WHEN 1 THEN 'weight_kg' WHEN 2 THEN 'colour' WHEN 3 THEN 'length_m' END"

PROPERTY_USAGE = f"""
SELECT id_prop, count(*) AS row_count, count(DISTINCT id_prod) AS products, {_PROPERTY} AS property
FROM product_values GROUP BY 1"""

CATALOGUE_NUMBERS = (
    f"SELECT *, {parse_measure_sql('prop_value')} AS number FROM product_values"
)

PRODUCT_ATTRIBUTE_TABLE = f"""
SELECT id_prod, max(number) FILTER (id_prop = 1) AS weight_kg,
    min(nullif(trim(prop_value, ' '), '')) FILTER (id_prop = 2) AS colour,
    max(number) FILTER (id_prop = 3) AS length_m,
    count(*) - count(number) FILTER (id_prop IN (1, 3))
        - count(*) FILTER (id_prop = 2 AND trim(prop_value, ' ') <> '') AS unusable_rows
FROM ({CATALOGUE_NUMBERS}) WHERE id_prod IS NOT NULL GROUP BY 1"""

PROPERTY_COVERAGE = f"""
SELECT month_start, property, count(*) AS lines
FROM basket_lines
    JOIN (SELECT order_id AS id_o, min({MONTH}) AS month_start FROM {LOGGED_ORDERS} GROUP BY 1) USING (id_o)
    JOIN (SELECT DISTINCT id_prod, {_PROPERTY} AS property FROM product_values) USING (id_prod)
WHERE property IS NOT NULL GROUP BY 1, 2"""

BASKET_VALUES = """
SELECT id_o, CAST(sum(q) AS BIGINT) AS units,
    sum(q::DECIMAL(20,0) * TRY_CAST(CAST(price_for_one AS VARCHAR) AS DECIMAL(18,2))) AS basket_value
FROM basket_lines WHERE id_o IS NOT NULL GROUP BY 1"""

ORDER_WEIGHTS = f"""
SELECT id_o, count(*) AS lines, count(*) FILTER (q IS NULL OR p.weight_kg IS NULL) AS unweighed_lines,
    sum(q::DECIMAL(20,0) * p.weight_kg) AS weight_kg
FROM basket_lines LEFT JOIN ({PRODUCT_ATTRIBUTE_TABLE}) p USING (id_prod) WHERE id_o IS NOT NULL GROUP BY 1"""

BILLABLE_WEIGHTS = f"""
SELECT id_o AS order_id, weight_kg, CAST(ceil(weight_kg) AS BIGINT) AS billable_kg
FROM ({ORDER_WEIGHTS}) WHERE weight_kg IS NOT NULL"""

HEAVY_ORDERS = f"""
SELECT DISTINCT id_o AS order_id, user_id, weight_kg FROM order_log JOIN ({ORDER_WEIGHTS}) USING (id_o)
WHERE weight_kg >= 10 AND user_id IS NOT NULL"""

HEAVY_ORDER_USERS = f"SELECT DISTINCT user_id FROM ({HEAVY_ORDERS})"

HEAVY_ORDERS_PER_BUYER = f"""
SELECT user_id, count(*) AS heavy_orders, max(weight_kg) AS max_weight_kg FROM ({HEAVY_ORDERS}) GROUP BY 1"""

HEAVY_ORDERS_BY_BUYER_TYPE = f"""
SELECT {MONTH} AS month_start, NOT is_returning AS is_new, count(*) AS orders,
    count(*) FILTER (weight_kg >= 10) AS heavy_orders, {money_sql("sum(price) FILTER (weight_kg >= 10)")} AS heavy_revenue
FROM {with_returning_flag(LOGGED_ORDERS)} JOIN ({BILLABLE_WEIGHTS}) USING (order_id) GROUP BY 1, 2"""
