"""DuckDB SQL equivalents of the order export jobs."""

from tillroll.plans.sales_sql import build_yearly_kpis_sql
from tillroll.sources.orders_sql import EXPORT_ORDERS, EXPORT_ROWS

EXPORT_INGEST_JOB = f"SELECT * FROM {EXPORT_ORDERS}"

EXPORT_TOLERANT_INSERT = f"SELECT * FROM {EXPORT_ROWS}"

EXPORT_KPI_REPORT_JOB = build_yearly_kpis_sql(EXPORT_ORDERS)

SECOND_ORDER_GAP_JOB = f"""
SELECT user_id, CAST(list(order_date ORDER BY order_date)[2] - min(order_date) AS INT) AS gap_days
FROM {EXPORT_ORDERS} GROUP BY 1 HAVING count(*) BETWEEN 2 AND 49"""
