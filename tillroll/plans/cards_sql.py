"""DuckDB SQL queries for the card account reports."""

from tillroll.functions.fragments_sql import ratio

CARD_LEDGER = """
SELECT id_client, limit_sum, id_transaction,
    CASE WHEN transaction_date BETWEEN 10000000 AND 99999999 AND transaction_time BETWEEN 0 AND 2359
            AND transaction_time % 100 < 60
        THEN try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d')
            + to_minutes(transaction_time // 100 * 60 + transaction_time % 100) END AS moment,
    transaction_sum
FROM card_accounts LEFT JOIN card_transactions USING (id_client)"""

ACCOUNT_SUMMARY = f"""
SELECT id_client, count(id_transaction) AS transactions, CAST(sum(transaction_sum) AS BIGINT) AS total_sum,
    {ratio("sum(transaction_sum)", "count(transaction_sum)", 0)} AS mean_sum, min(moment) AS first_moment
FROM ({CARD_LEDGER}) GROUP BY 1"""

ACCOUNT_SPENDING = f"""
SELECT id_client, limit_sum, CAST(sum(transaction_sum) AS BIGINT) AS spent FROM ({CARD_LEDGER}) GROUP BY 1, 2"""

ACCOUNT_UTILIZATION = f"""
SELECT *, {ratio("100::HUGEINT * spent", "limit_sum", 0)} AS used_pct
FROM ({ACCOUNT_SPENDING}) SEMI JOIN card_transactions USING (id_client)"""

REMAINING_CREDIT = f"""
SELECT id_client, limit_sum - spent AS remaining, remaining / nullif(limit_sum, 0) AS remaining_share
FROM ({ACCOUNT_UTILIZATION})"""

LIMIT_UTILIZATION = f"SELECT * FROM ({ACCOUNT_UTILIZATION}) WHERE used_pct > 70"

LIMIT_FIRST_CROSSING = f"""
SELECT id_client, id_transaction, moment, CAST(total AS BIGINT) AS running_sum FROM (
    SELECT *, sum(transaction_sum) OVER (PARTITION BY id_client ORDER BY moment, id_transaction) AS total
    FROM ({CARD_LEDGER}) WHERE limit_sum > 0 AND moment IS NOT NULL AND transaction_sum IS NOT NULL)
WHERE {ratio("100 * total", "limit_sum", 0)} > 70
QUALIFY row_number() OVER (PARTITION BY id_client ORDER BY moment, id_transaction) = 1"""
