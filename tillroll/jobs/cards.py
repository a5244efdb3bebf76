"""Jobs that process card accounts and transactions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tillroll.integrity import cascades, checks
from tillroll.integrity.card_schema import CARD_SCHEMA
from tillroll.integrity.database import Database
from tillroll.operators import cards, profiling
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_tables
from tillroll.sources.warehouse import Warehouse
from tillroll.steps import run_concurrently, expect_equal, expect_empty


def card_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    above_pct: int = cards.ALERT_PCT,
) -> DataFrame:
    """Summarise transactions per account; export the summary, accounts near their limit and key violations."""
    warehouse = Warehouse(spark, output_dir)
    tables = read_tables(spark, data_dir, *CARD_SCHEMA)
    accounts = tables["card_accounts"]
    transactions = tables["card_transactions"]
    summary = warehouse.replace(
        "account_summary", cards.account_summary(accounts, transactions)
    )
    warehouse.export_all(
        key_audit=checks.audit(CARD_SCHEMA, tables),
        account_summary=summary,
        accounts_near_limit=cards.near_limit(accounts, transactions, above_pct),
    )
    return summary


def create_card_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    view_prefix: str = "loaded_",
) -> DataFrame:
    """Create both card tables with their comments and key constraints, load them and profile their contents.

    Each table is registered in the catalog as ``<view_prefix><table name>``.
    """
    database = Database(Warehouse(spark, output_dir), CARD_SCHEMA)
    database.create()
    database.load(read_tables(spark, data_dir, *CARD_SCHEMA))
    for name in CARD_SCHEMA:
        database.warehouse.register(name, view_prefix + name)
    return profiling.union_tables(database, profiling.describe)


def card_feed_audit_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    view_prefix: str = "audited_",
) -> DataFrame:
    """Audit the card feed, publish accepted rows, quarantine rejected rows and return all findings.

    Each table is registered in the catalog as ``<view_prefix><table name>``.
    """
    warehouse = Warehouse(spark, output_dir)
    sources = read_tables(spark, data_dir, *CARD_SCHEMA)
    accounts = sources["card_accounts"]
    transactions = sources["card_transactions"]
    audits = {
        "card_accounts": cards.audit_accounts(accounts),
        "card_transactions": materialize(
            cards.audit_transactions(transactions, accounts)
        ),
    }

    def publish(name: str, audited: DataFrame) -> DataFrame:
        warehouse.replace(
            name, audited.filter(~col("rejected")).select(sources[name].columns)
        )
        rejected = warehouse.replace(
            f"{name}_rejected", audited.filter("rejected").drop("rejected")
        )
        accepted = warehouse.register(name, view_prefix + name)
        counts = profiling.row_counts(
            written=accepted, refused=rejected, offered=sources[name]
        ).first()
        expect_equal(
            f"written and quarantined rows of {name}",
            counts.written + counts.refused,
            counts.offered,
        )
        row_id = col(CARD_SCHEMA[name].id).alias("row_id")
        finding = explode("findings").alias("finding")
        return audited.select(
            lit(name).alias("table_name"), row_id, finding, "rejected"
        )

    return profiling.union_all(
        run_concurrently(spark, *(partial(publish, *audit) for audit in audits.items()))
    )


def renumber_accounts(
    warehouse: Warehouse,
    accounts: DataFrame,
    transactions: DataFrame,
    id_map: DataFrame,
) -> DataFrame:
    """Publish both card tables with account ids remapped from ``old_id`` to ``new_id`` using ``id_map``.

    Returns the stored transactions, with the previous account id in ``old_id_client``. Nothing is
    written if a new id is already in use.
    """
    id_map = materialize(id_map)
    transactions_with_old_id = transactions.withColumn(
        "old_id_client", col("id_client")
    )
    tables = {"card_accounts": accounts, "card_transactions": transactions_with_old_id}
    expect_empty(
        "colliding account ids",
        cascades.find_id_collisions(CARD_SCHEMA, tables, "card_accounts", id_map),
    )
    remapped_tables = cascades.change_ids(CARD_SCHEMA, tables, "card_accounts", id_map)
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.replace, name, df) for name, df in remapped_tables.items()),
    )
    return warehouse.read("card_transactions")
