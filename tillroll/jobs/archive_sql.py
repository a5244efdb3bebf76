"""DuckDB SQL equivalents of the archive jobs."""

from tillroll.functions.fragments_sql import parse_date_sql
from tillroll.plans.cleanup_sql import ARCHIVE_WITH_GAP_FILLED
from tillroll.plans.repeat_purchases_sql import build_new_buyer_trend_sql
from tillroll.sources.orders_sql import ARCHIVE_ROWS, CORRECTED_ARCHIVE

ARCHIVE_REPAIR_JOB = ARCHIVE_WITH_GAP_FILLED

RETYPE_ARCHIVE_DATES = f"SELECT id_o, user_id, price, {parse_date_sql('o_date')} AS o_date FROM order_archive"

COMPACT_ARCHIVE = f"""
SELECT TRY_CAST(order_id AS INT) AS order_id, TRY_CAST(user_id AS INT) AS user_id,
    TRY_CAST(price AS DECIMAL(10,2)) AS price, order_date
FROM {ARCHIVE_ROWS}"""

NEW_BUYER_REPORT_JOB = build_new_buyer_trend_sql(CORRECTED_ARCHIVE)
