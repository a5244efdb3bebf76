"""Reports on card accounts and credit limits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_subtract

from tillroll.functions.money import fraction
from tillroll.operators import cards
from tillroll.sources.tables import read_table


def _read_card_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "card_accounts"), read_table(
        spark, data_dir, "card_transactions"
    )


def card_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join card accounts to their transactions with parsed timestamps, keeping accounts with no transactions."""
    return cards.build_ledger(*_read_card_tables(spark, data_dir))


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's transaction count, total and mean amount, and first transaction timestamp."""
    return cards.account_summary(*_read_card_tables(spark, data_dir))


def account_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's credit limit and net spend. Spend is null for accounts with no transactions."""
    accounts, transactions = _read_card_tables(spark, data_dir)
    return accounts.join(cards.net_spend_by_account(transactions), "id_client", "left")


def account_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the credit utilization percentage for each account that has transactions."""
    accounts, transactions = _read_card_tables(spark, data_dir)
    return cards.utilization(accounts, cards.net_spend_by_account(transactions))


def remaining_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active account's remaining credit, as an amount and as a fraction of its limit."""
    remaining = try_subtract("limit_sum", "spent")
    return account_utilization(spark, data_dir).select(
        "id_client",
        remaining.alias("remaining"),
        fraction(remaining, "limit_sum").alias("remaining_share"),
    )


def limit_utilization(
    spark: SparkSession, data_dir: str, threshold_pct: int = cards.ALERT_PCT
) -> DataFrame:
    """Return the accounts whose credit utilization exceeds the threshold (70% by default)."""
    return cards.near_limit(*_read_card_tables(spark, data_dir), threshold_pct)


def limit_first_crossing(
    spark: SparkSession, data_dir: str, threshold_pct: int = cards.ALERT_PCT
) -> DataFrame:
    """Return each account's first transaction at which credit utilization exceeded the threshold (70% by default)."""
    return cards.first_threshold_crossings(
        *_read_card_tables(spark, data_dir), threshold_pct
    )
