"""DuckDB SQL equivalents of the delimited text round-trip jobs."""

from tillroll.jobs.order_log_sql import build_monthly_report_sql
from tillroll.sources.orders_sql import LOGGED_ORDERS

EXPORT_FILE_ROUNDTRIP = """
SELECT id_o, user_id, nullif(price, '') AS price, nullif(o_date, '') AS o_date FROM order_export"""

ARCHIVE_FILE_ROUNDTRIP = (
    "SELECT id_o, user_id, price, nullif(o_date, '') AS o_date FROM order_archive"
)

EXPORT_MONTHLY_REPORT = build_monthly_report_sql(LOGGED_ORDERS)
