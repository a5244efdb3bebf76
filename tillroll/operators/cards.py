"""Card accounts and their transactions.

Where possible, transactions are aggregated per account before being joined to the accounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    least,
    lit,
    struct,
    when,
)

from tillroll.functions.money import null_to_zero, percent, rounded_integer_ratio
from tillroll.functions.parsing import parse_timestamp
from tillroll.operators.ranking import running_total
from tillroll.operators.skew import lookup_join

# An account is near its limit when its utilization, rounded to a whole percent, exceeds this threshold.
ALERT_PCT = 70


def moment() -> Column:
    """Return the transaction timestamp, or null if its date or time is invalid."""
    return parse_timestamp(col("transaction_date"), col("transaction_time")).alias(
        "moment"
    )


def build_ledger(accounts_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Join accounts to their transactions. An account with none gets one row with null transaction columns."""
    entries_df = transactions_df.select(
        "id_client", "id_transaction", moment(), "transaction_sum"
    )
    # An outer join cannot be salted for hot accounts, since salting replicates the account's row.
    matched_df = lookup_join(entries_df, accounts_df, "id_client")
    inactive_df = accounts_df.join(
        transactions_df.select("id_client").distinct(), "id_client", "left_anti"
    )
    return inactive_df.unionByName(matched_df, allowMissingColumns=True)


def account_summary(accounts_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Return transaction count, total, mean and first timestamp per account, including inactive accounts."""
    amount = col("transaction_sum")
    activity_df = transactions_df.groupBy("id_client").agg(
        count("*").alias("transactions"),
        F.sum(amount).alias("total_sum"),
        rounded_integer_ratio(F.sum(amount), count(amount)).alias("mean_sum"),
        F.min(moment()).alias("first_moment"),
    )
    summary_df = accounts_df.select("id_client").join(activity_df, "id_client", "left")
    return summary_df.withColumn("transactions", null_to_zero("transactions"))


def net_spend_by_account(transactions_df: DataFrame) -> DataFrame:
    """Return the amount ``spent`` per account, net of refunds. Also supports streaming DataFrames."""
    return transactions_df.groupBy("id_client").agg(
        F.sum("transaction_sum").alias("spent")
    )


def utilization(accounts_df: DataFrame, spend_df: DataFrame) -> DataFrame:
    """Return each account's spend as ``used_pct``, a whole percent of its limit, or null without a valid limit."""
    used_pct = percent("spent", "limit_sum", 0).try_cast("bigint").alias("used_pct")
    return spend_df.join(accounts_df, "id_client").select(
        "id_client", "limit_sum", "spent", used_pct
    )


def near_limit(
    accounts_df: DataFrame, transactions_df: DataFrame, threshold_pct: int = ALERT_PCT
) -> DataFrame:
    """Return the accounts whose utilization, rounded to a whole percent, exceeds ``threshold_pct``."""
    return utilization(accounts_df, net_spend_by_account(transactions_df)).filter(
        col("used_pct") > threshold_pct
    )


def first_threshold_crossings(
    accounts_df: DataFrame, transactions_df: DataFrame, threshold_pct: int = ALERT_PCT
) -> DataFrame:
    """Return the earliest transaction that took each account above ``threshold_pct`` of a positive limit."""
    valid_df = transactions_df.select(
        "id_client", "id_transaction", moment(), "transaction_sum"
    ).dropna()
    with_limits_df = lookup_join(
        valid_df, accounts_df.filter(col("limit_sum") > 0), "id_client"
    )
    running_df = running_total(
        with_limits_df,
        "id_client",
        ["moment", "id_transaction"],
        "transaction_sum",
        "running_sum",
    )
    # With half-up rounding, the rounded percent exceeds p from p + 1/2 onwards. This avoids a division per row.
    spent = col("running_sum").cast("decimal(20,0)")
    limit = col("limit_sum").cast("decimal(20,0)")
    above_threshold_df = running_df.filter(
        spent * 200 >= limit * (2 * threshold_pct + 1)
    )
    first_crossing = F.min(struct("moment", "id_transaction", "running_sum")).alias(
        "first"
    )
    return (
        above_threshold_df.groupBy("id_client")
        .agg(first_crossing)
        .select(
            "id_client", "first.id_transaction", "first.moment", "first.running_sum"
        )
    )


def _failed_checks(**checks: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )


def audit_accounts(accounts_df: DataFrame) -> DataFrame:
    """Add ``findings`` and a ``rejected`` flag to each account. Accounts with a negative id are rejected."""
    has_negative_id = col("id_client") < 0
    return accounts_df.withColumns(
        {
            "findings": _failed_checks(negative_id=has_negative_id),
            "rejected": has_negative_id,
        }
    )


def audit_transactions(transactions_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Add ``findings`` and a ``rejected`` flag to each transaction.

    Transactions with a negative id or no valid account are rejected. Invalid timestamps and duplicates of a
    payment posted under a lower id are only flagged.
    """
    payment_cols = (
        "id_client",
        "transaction_date",
        "transaction_time",
        "transaction_sum",
    )
    postings_df = transactions_df.withColumn("payment", struct(*payment_cols))
    duplicates_df = (
        postings_df.dropna(subset=payment_cols)
        .groupBy("payment")
        .agg(
            F.min("id_transaction").alias("first_posting"), count("*").alias("postings")
        )
        .filter(col("postings") > 1)
    )
    valid_accounts_df = accounts_df.filter(col("id_client") >= 0).select(
        "id_client", lit(True).alias("has_account")
    )
    joined_df = lookup_join(postings_df, duplicates_df, "payment", "left")
    joined_df = lookup_join(
        joined_df, valid_accounts_df, "id_client", "left", sample_from=transactions_df
    )
    has_negative_id = least("id_client", "id_transaction") < 0
    is_orphaned = col("has_account").isNull()
    findings = _failed_checks(
        negative_id=has_negative_id,
        no_account=is_orphaned,
        bad_moment=parse_timestamp(
            col("transaction_date"), col("transaction_time")
        ).isNull(),
        double_posting=col("id_transaction") > col("first_posting"),
    )
    return joined_df.select(
        *transactions_df.columns,
        findings.alias("findings"),
        (has_negative_id | is_orphaned).alias("rejected")
    )
