"""DuckDB SQL equivalents of the card jobs."""

from tillroll.plans.cards_sql import ACCOUNT_SUMMARY

CARD_REPORT_JOB = ACCOUNT_SUMMARY

CARD_FEED_AUDIT_JOB = """
WITH tests AS (
    SELECT id_transaction AS row_id, id_client < 0 OR id_transaction < 0 AS negative_id,
        id_client NOT IN (SELECT id_client FROM card_accounts WHERE id_client >= 0) AS no_account,
        (transaction_date BETWEEN 10000000 AND 99999999 AND transaction_time BETWEEN 0 AND 2359
            AND transaction_time % 100 < 60
            AND try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') IS NOT NULL) IS NOT TRUE AS bad_moment,
        EXISTS (
            FROM card_transactions o WHERE o.id_transaction < t.id_transaction AND o.id_client = t.id_client
                AND o.transaction_date = t.transaction_date AND o.transaction_time = t.transaction_time
                AND o.transaction_sum = t.transaction_sum) AS double_posting
    FROM card_transactions t)
SELECT 'card_transactions' AS table_name, row_id, finding, rejected FROM (
    SELECT row_id, negative_id OR no_account AS rejected,
        unnest(['negative_id', 'no_account', 'bad_moment', 'double_posting']) AS finding,
        unnest([negative_id, no_account, bad_moment, double_posting]) AS holds
    FROM tests) WHERE holds
UNION ALL SELECT 'card_accounts', id_client, 'negative_id', true FROM card_accounts WHERE id_client < 0"""
