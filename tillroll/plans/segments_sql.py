"""DuckDB SQL for the RFM, cohort and lifecycle segment reports."""

from tillroll.functions.fragments_sql import MONTH, money_sql, months, ratio
from tillroll.sources.orders_sql import ARCHIVED_ORDERS, RETAIL_ORDERS


def build_rfm_scores_sql(as_of: str, orders_sql: str = RETAIL_ORDERS) -> str:
    """Build a query for each buyer's RFM metrics, code and status as of the given date."""
    return f"""
    SELECT user_id, CAST(DATE '{as_of}' - max(order_date) AS INT) AS recency_days, count(*) AS orders,
        {money_sql("sum(price)")} AS spend,
        CAST(111 + 100 * ((recency_days <= 45)::INT + (recency_days <= 90)::INT)
            + 10 * ((count(*) >= 5)::INT + (count(*) >= 2)::INT)
            + (spend > 20000)::INT + (spend >= 10000)::INT AS VARCHAR) AS rfm_code,
        if(recency_days > 90, 'LOST', if(rfm_code IN ('333', '233', '323'), 'VIP', 'REGULAR')) AS status
    FROM {orders_sql} WHERE order_date <= DATE '{as_of}' GROUP BY 1"""


RFM_SCORES = build_rfm_scores_sql("2017-12-31")

RFM_SUMMARY = f"""
WITH codes AS (SELECT rfm_code, status, count(*) AS users, sum(spend) AS spend FROM ({RFM_SCORES}) GROUP BY 1, 2),
shares AS (
    SELECT rfm_code, status, users, {ratio("100 * users", "sum(users) OVER ()", 2, 9)} AS users_pct,
        CAST(round(spend) AS BIGINT) AS revenue,
        {ratio("100 * spend", "round(sum(spend) OVER ())", 3, 9)} AS revenue_pct
    FROM codes)
SELECT *, CAST(sum(revenue) OVER s AS BIGINT) AS status_revenue,
    CAST(sum(revenue_pct) OVER s AS DECIMAL(9,3)) AS status_revenue_pct
FROM shares WINDOW s AS (PARTITION BY status)"""

RFM_MIGRATION = f"""
SELECT coalesce(a.status, 'NONE') AS from_status, b.status AS to_status, count(*) AS users,
    {money_sql("sum(b.spend - coalesce(a.spend, 0))")} AS revenue
FROM ({RFM_SCORES}) b LEFT JOIN ({build_rfm_scores_sql("2016-12-31")}) a USING (user_id) GROUP BY 1, 2"""


def _with_cohort_age(orders_sql: str) -> str:
    return f"""(
        SELECT *, min({MONTH}) OVER (PARTITION BY user_id) AS cohort_month,
            date_diff('month', cohort_month, {MONTH}) AS age_months
        FROM {orders_sql})"""


COHORT_REVENUE = f"""
SELECT strftime(cohort_month, '%Y%m') AS cohort, strftime(order_date, '%Y%m') AS activity_month,
    {money_sql("sum(price)")} AS revenue
FROM {_with_cohort_age(RETAIL_ORDERS)} GROUP BY 1, 2"""

_AGE_RATIOS = ", ".join(
    f"""CASE WHEN year(cohort_month + INTERVAL {age} MONTH) <= 2017
        THEN coalesce(sum(price) FILTER (age_months = {age}), 0) / base_revenue END AS age_{age}"""
    for age in range(12)
)

COHORT_MATRIX = f"""
SELECT strftime(cohort_month, '%Y%m') AS cohort, count(DISTINCT user_id) AS users,
    {money_sql("sum(price) FILTER (age_months = 0)")} AS base_revenue, {_AGE_RATIOS}
FROM {_with_cohort_age(RETAIL_ORDERS)} WHERE year(order_date) <= 2017 GROUP BY cohort_month"""

COHORT_AGE_COEFFICIENTS = f"""
SELECT CAST(substr(age, 5) AS INT) AS age_months, CAST(count(*) AS INT) AS cohorts, avg(ratio) AS coefficient
FROM (UNPIVOT ({COHORT_MATRIX}) ON COLUMNS('^age_') INTO NAME age VALUE ratio) GROUP BY 1"""

COHORT_RETENTION = f"""
WITH o AS {_with_cohort_age(ARCHIVED_ORDERS)},
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM o GROUP BY 1),
ages AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max({MONTH}) FROM o)))) AS age_months
    FROM sizes),
cells AS (SELECT cohort_month, age_months, count(DISTINCT user_id) AS users, sum(price) AS revenue FROM o GROUP BY 1, 2)
SELECT cohort_month, CAST(age_months AS INT) AS age_months, cohort_users, coalesce(users, 0) AS active_users,
    active_users / cohort_users AS retention,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY age_months) / cohort_users AS value_per_user
FROM ages LEFT JOIN cells USING (cohort_month, age_months)"""


def _build_month_ends_sql(start_month: str, num_months: int) -> str:
    return f"(SELECT last_day(month_start) AS as_of FROM {months(start_month, num_months)})"


def _build_snapshots_sql(dates: str) -> str:
    return f"""(
        SELECT as_of, user_id, CASE
                WHEN orders = 1 THEN if(as_of - last_date <= 90, 'new', 'lost')
                WHEN p < 50000 THEN if(as_of - last_date <= 120, 'regular', 'lost')
                WHEN p > 50000 AND as_of - first_date >= 62.5 * orders THEN 'vip'
                WHEN p > 50000 AND as_of - first_date < 61.5 * orders THEN 'supervip'
                ELSE 'unclassified' END AS segment,
            orders, spend, first_date, last_date
        FROM (
            SELECT as_of, user_id, count(*) AS orders, {money_sql("sum(price)")} AS spend,
                min(order_date) AS first_date, max(order_date) AS last_date,
                first(price ORDER BY order_date, order_id, price) AS p
            FROM {RETAIL_ORDERS} JOIN {dates} ON order_date <= as_of GROUP BY 1, 2))"""


LIFECYCLE_SEGMENTS = f"SELECT * EXCLUDE (as_of) FROM {_build_snapshots_sql(_build_month_ends_sql('2017-06-01', 1))}"

LIFECYCLE_COUNTS = f"""
SELECT as_of, segment, count(*) AS users FROM {_build_snapshots_sql(_build_month_ends_sql("2017-01-01", 6))} GROUP BY 1, 2"""

# Sum the five month-over-month ratios over a common denominator: the product of the first five counts.
LIFECYCLE_TREND = f"""
WITH series AS (
    SELECT segment, list(users ORDER BY as_of) AS u FROM ({LIFECYCLE_COUNTS}) GROUP BY 1 HAVING count(*) = 6),
fractions AS (
    SELECT *, u[1]::HUGEINT * u[2] * u[3] * u[4] * u[5] AS d,
        {" + ".join(f"d // u[{i}] * u[{i + 1}]" for i in range(1, 6))} - 5 * d AS n
    FROM series)
SELECT segment, u[1] AS users_jan, u[2] AS users_feb, u[3] AS users_mar, u[4] AS users_apr, u[5] AS users_may,
    u[6] AS users_jun,
    CAST(CAST(sign(n) * ((4000 * abs(n) + d) // (2 * d)) AS BIGINT) * 0.01 AS DECIMAL(18,2)) AS mean_change_pct
FROM fractions"""

LIFECYCLE_RECONCILIATION = f"""
SELECT as_of, count(user_id) AS source_users, count(user_id) FILTER (segment <> 'unclassified') AS segmented_users,
    source_users = segmented_users AS users_match, CAST(ceil(coalesce(sum(spend), 0)) AS BIGINT) AS source_revenue,
    CAST(ceil(coalesce(sum(spend) FILTER (segment <> 'unclassified'), 0)) AS BIGINT) AS segmented_revenue,
    source_revenue = segmented_revenue AS revenue_match
FROM {_build_month_ends_sql("2016-01-01", 24)} LEFT JOIN {_build_snapshots_sql(_build_month_ends_sql("2016-01-01", 24))} USING (as_of) GROUP BY 1"""

_BUYER_TRANSITIONS = f"""
WITH s AS {_build_snapshots_sql(f"(SELECT month_start AS as_of FROM {months('2017-01-01', 3)})")}
SELECT b.as_of, b.user_id, coalesce(a.segment, 'none') AS from_segment, b.segment AS to_segment
FROM s b LEFT JOIN s a ON a.user_id = b.user_id AND a.as_of + INTERVAL 1 MONTH = b.as_of
WHERE b.as_of > DATE '2017-01-01'"""

LIFECYCLE_MOVERS = (
    f"SELECT * FROM ({_BUYER_TRANSITIONS}) WHERE from_segment <> to_segment"
)

LIFECYCLE_TRANSITIONS = f"SELECT as_of, from_segment, to_segment, count(*) AS users FROM ({_BUYER_TRANSITIONS}) GROUP BY 1, 2, 3"

LIFECYCLE_PROJECTION = f"""
WITH RECURSIVE s AS {_build_snapshots_sql(_build_month_ends_sql("2017-05-01", 2))},
moves AS (
    SELECT max(segment) FILTER (month(as_of) = 5) AS may, max(segment) FILTER (month(as_of) = 6) AS june
    FROM s GROUP BY user_id),
names AS (SELECT unnest(['new', 'regular', 'lost', 'vip', 'supervip', 'unclassified']) AS segment),
flows AS (
    SELECT a.segment AS origin, b.segment AS destination,
        coalesce((SELECT avg((june = b.segment)::INT) FROM moves WHERE may = a.segment),
            (a.segment = b.segment)::INT) AS rate,
        (SELECT count(*) FROM moves WHERE may IS NULL AND june = b.segment) AS arrivals
    FROM names a, names b),
sizes AS (
    SELECT 0 AS step, segment, CAST((SELECT count(*) FROM moves WHERE june = segment) AS DOUBLE) AS expected_users
    FROM names
    UNION ALL
    SELECT step + 1, destination, sum(expected_users * rate) + max(arrivals)
    FROM sizes JOIN flows ON segment = origin WHERE step < 12 GROUP BY 1, 2)
SELECT * FROM sizes WHERE step > 0"""
