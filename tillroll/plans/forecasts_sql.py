"""DuckDB SQL queries for the revenue forecasts and their backtests."""

from tillroll.functions.fragments_sql import MONTH, change_pct, money_sql, months, ratio
from tillroll.plans.cleanup_sql import ARCHIVE_WITH_GAP_FILLED
from tillroll.plans.repeat_purchases_sql import with_returning_flag
from tillroll.plans.sales_sql import ARCHIVE_MONTHLY_SALES
from tillroll.sources.orders_sql import RETAIL_ORDERS


def _build_light_buyers_sql(num_months: int) -> str:
    return f"""(
        SELECT month_start, user_id, CAST(count(*) AS INT) AS orders,
            CAST(sum(price) * if(count(*) = 1, 1.0, 0.5) AS DECIMAL(22,6)) AS avg_price, max(order_date) AS last_date
        FROM {RETAIL_ORDERS} JOIN {months("2017-05-01", num_months)}
            ON order_date >= month_start - INTERVAL 13 MONTH AND order_date < month_start
        GROUP BY 1, 2
        HAVING count(*) = 1 AND min(order_date) >= month_start - INTERVAL 6 MONTH
            OR count(*) = 2 AND min(order_date) >= month_start - INTERVAL 7 MONTH
                AND max(order_date) - min(order_date) < 60)"""


def _build_forecast_inputs_sql(num_months: int) -> str:
    def build_revenue_sql(lag_months: int, condition: str = "true") -> str:
        month_filter = f"{MONTH} = t.month_start - INTERVAL {lag_months} MONTH"
        return money_sql(
            f"(SELECT sum(price) FROM o WHERE {month_filter} AND {condition})"
        )

    prior_month_clause = "FROM light l WHERE l.month_start = t.month_start AND last_date >= t.month_start - INTERVAL 1 MONTH"
    return f"""(
        WITH o AS (
            SELECT *, count(*) OVER (PARTITION BY user_id, {MONTH}) AS in_month
            FROM {with_returning_flag(RETAIL_ORDERS)}),
        light AS {_build_light_buyers_sql(num_months)}
        SELECT month_start, (SELECT sum(avg_price) {prior_month_clause}) AS light_sum,
            (SELECT count(DISTINCT last_date) {prior_month_clause}) AS light_days,
            {build_revenue_sql(1, "in_month >= 3")} AS frequent_revenue, {build_revenue_sql(0)} AS actual,
            {build_revenue_sql(12, "NOT is_returning")} AS new_12, {build_revenue_sql(12)} AS all_12,
            {build_revenue_sql(13, "NOT is_returning")} AS new_13, {build_revenue_sql(13)} AS all_13
        FROM {months("2017-05-01", num_months)} t)"""


ACTIVE_LIGHT_BUYERS = (
    f"SELECT * EXCLUDE (month_start) FROM {_build_light_buyers_sql(1)}"
)

NEXT_MONTH_FORECAST = f"""
SELECT *, {ratio("100 * forecast", "actual", 2, 18)} AS forecast_pct FROM (
    SELECT {money_sql(f"30 * {ratio('light_sum', 'light_days', 2)}")} AS light_revenue, frequent_revenue,
        CAST(({ratio("new_12", "all_12", 2)} + {ratio("new_13", "all_13", 2)}) * 0.5 AS DECIMAL(4,3)) AS uplift,
        CAST(round((light_revenue + frequent_revenue) * (1 + uplift), 2) AS DECIMAL(28,2)) AS forecast, actual
    FROM {_build_forecast_inputs_sql(1)})"""

SEGMENT_RUN_RATE = (
    f"SELECT light_revenue, frequent_revenue FROM ({NEXT_MONTH_FORECAST})"
)

NEXT_MONTH_FORECAST_BACKTEST = f"""
SELECT month_start,
    (coalesce(30 * light_sum / light_days, 0) + frequent_revenue)
        * (1 + (new_12 / nullif(all_12, 0) + new_13 / nullif(all_13, 0)) / 2) AS forecast,
    actual, 100 * forecast / nullif(actual, 0) AS forecast_pct
FROM {_build_forecast_inputs_sql(8)}"""

LINEAR_TREND_FORECAST = f"""
SELECT month_start, revenue,
    regr_intercept(revenue, month_no) OVER () + month_no * regr_slope(revenue, month_no) OVER () AS trend,
    month_no > 24 AS is_forecast
FROM (
    SELECT month_start, month_no, CASE WHEN month_no <= 24 THEN {money_sql("sum(price)")} END AS revenue
    FROM {months("2016-01-01", 36)} LEFT JOIN {RETAIL_ORDERS} ON month_start = {MONTH} GROUP BY 1, 2)"""

FORECAST_VS_PRIOR_YEAR = f"""
WITH history AS (
    SELECT month_start,
        CAST(round(sum(price) FILTER (year(order_date) = 2018)) AS BIGINT) AS a,
        CAST(round(sum(price) FILTER (year(order_date) = 2017)) AS BIGINT) AS b,
        CAST(round(sum(price) FILTER (year(order_date) = 2016)) AS BIGINT) AS c
    FROM {months("2019-01-01", 12)} LEFT JOIN ({ARCHIVE_WITH_GAP_FILLED}) ON month(order_date) = month_no GROUP BY 1),
growths AS (SELECT *, {change_pct("a", "b", 2, 18)} AS g, {change_pct("b", "c", 2, 18)} AS h FROM history),
damping AS (SELECT *, {change_pct("g", "h")} AS k FROM growths),
forecasts AS (SELECT *, {ratio("a * (10000 - g * k)", "10000", 0)} AS forecast FROM damping)
SELECT month_start, a AS prior_revenue, forecast, {change_pct("forecast", "a")} AS growth_pct FROM forecasts"""

DAMPED_GROWTH_FORECAST = f"SELECT month_start, forecast FROM ({FORECAST_VS_PRIOR_YEAR})"

ANNUAL_FORECAST_BACKTEST = f"""
WITH s AS (
    SELECT month_start, month_no, {money_sql("m.revenue")} AS revenue
    FROM {months("2015-01-01", 47)} LEFT JOIN {ARCHIVE_MONTHLY_SALES} m USING (month_start)),
line AS (
    SELECT regr_intercept(revenue, month_no) AS base, regr_slope(revenue, month_no) AS slope
    FROM s WHERE month_no <= 36),
known AS (
    SELECT t.month_start, t.month_no, t.revenue AS actual, CAST(a.revenue AS DOUBLE) AS a,
        a.revenue / nullif(b.revenue, 0) - 1 AS g, b.revenue / nullif(c.revenue, 0) - 1 AS h
    FROM s t JOIN s a ON a.month_no = t.month_no - 12 JOIN s b ON b.month_no = t.month_no - 24
        JOIN s c ON c.month_no = t.month_no - 36)
SELECT *, 100 * (forecast / nullif(actual, 0) - 1) AS error_pct FROM (
    SELECT 'last_year' AS method, month_start, a AS forecast, actual FROM known
    UNION ALL SELECT 'damped', month_start, a * (1 + g * (1 - g / nullif(h, 0))), actual FROM known
    UNION ALL SELECT 'linear', month_start, (SELECT base + slope * month_no FROM line), actual FROM known)"""
