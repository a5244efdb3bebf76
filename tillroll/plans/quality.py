"""Data quality audits of the order tables: missing data, duplicates, invalid values and outliers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, desc_nulls_last, year

from tillroll import milestones
from tillroll.functions.money import money_sum
from tillroll.operators import cleaning, outliers, profiling, ranking, sales, sketches
from tillroll.sources.orders import (
    ARCHIVE_PRICE_BAND,
    DEFAULT_RETAIL_SOURCE,
    read_archived_orders,
    logged_orders,
    read_raw_order_log,
)
from tillroll.sources.tables import ORDER_TABLES, read_table, read_tables

# Quantiles used to choose a price band: both tails and the quartiles.
PRICE_QUANTILES_PER_MILLE = (5, 10, 250, 500, 750, 990, 995)


def invalid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows that fail validation, each with its rejection reason."""
    _, rejected = cleaning.split_export(read_table(spark, data_dir, "order_export"))
    return rejected


def order_tables_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the three order tables, reporting data types and null and blank counts."""
    return profiling.union_tables(
        read_tables(spark, data_dir, *ORDER_TABLES), profiling.describe
    ).drop("comment")


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check order ID uniqueness in each table, distinguishing exact duplicates from conflicting rows."""
    tables = read_tables(spark, data_dir, *ORDER_TABLES)
    return profiling.union_tables(tables, lambda df: profiling.audit_key(df, "id_o"))


def archive_date_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive rows by the year in their date string and summarize the zero-date rows."""
    years = range(milestones.ARCHIVE_START.year, milestones.ARCHIVE_END.year + 1)
    return profiling.audit_date_texts(
        read_table(spark, data_dir, "order_archive"), years
    )


def date_coverage(
    spark: SparkSession, data_dir: str, cutoff: date = milestones.EXPORTED_ON
) -> DataFrame:
    """Report the log's month and day coverage, and count orders dated on or after the export cutoff."""
    dated_orders = read_raw_order_log(spark, data_dir).filter(
        col("order_date").isNotNull()
    )
    return profiling.date_coverage(sales.daily_sales(dated_orders), cutoff)


def daily_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank days by ascending order count, with a human-readable Russian date label."""
    return profiling.rank_days_by_orders(
        sales.daily_sales(logged_orders(spark, data_dir))
    )


def orders_ranked_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full order log by descending price so that both tails can be inspected for outliers."""
    order_log = read_table(spark, data_dir, "order_log")
    ranked = ranking.add_row_number(
        order_log, [desc_nulls_last("price"), "id_o", "user_id", "o_date"], "position"
    )
    return ranked.select("position", *order_log.columns)


def price_outlier_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each non-positive or extremely high archive price with the buyer's non-outlier orders."""
    return outliers.price_outliers_with_buyer_stats(
        read_table(spark, data_dir, "order_archive"), ARCHIVE_PRICE_BAND
    )


def missing_date_ranges(
    spark: SparkSession,
    data_dir: str,
    start_date: date = milestones.ARCHIVE_START,
    end_date: date = milestones.ARCHIVE_END,
) -> DataFrame:
    """Find date gaps in the archive and estimate the missing revenue for each."""
    return outliers.missing_ranges(
        sales.daily_sales(read_archived_orders(spark, data_dir)), start_date, end_date
    )


def anomalous_days(
    spark: SparkSession,
    data_dir: str,
    start_date: date = milestones.LOG_START,
    end_date: date = milestones.LOG_END,
) -> DataFrame:
    """Flag days whose order count deviates sharply from the local baseline for that weekday."""
    return outliers.anomalous_days(
        sales.daily_sales(logged_orders(spark, data_dir)), start_date, end_date
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's price quantiles from the raw log, to choose the price band for cleaning."""
    prices = read_raw_order_log(spark, data_dir).select(
        year("order_date").alias("order_year"), "price"
    )
    quantiles = sketches.estimate_quantiles(
        prices, "order_year", "price", {n: n / 1000 for n in PRICE_QUANTILES_PER_MILLE}
    )
    return quantiles.toDF("order_year", "per_mille", "orders", "price_estimate")


def approx_bulk_accounts(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find heavy-hitter accounts by share of rows, without computing exact counts for every buyer."""
    return sketches.find_frequent_buyers(read_raw_order_log(spark, data_dir), one_in)


def price_band_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each year's buyers and revenue before and after the retail price band is applied."""

    def aggregate_by_year(orders: DataFrame) -> DataFrame:
        return orders.groupBy(year("order_date").alias("order_year")).agg(
            count_distinct("user_id").alias("users"),
            money_sum("price").alias("revenue"),
        )

    all_orders = logged_orders(spark, data_dir)
    filtered_orders = DEFAULT_RETAIL_SOURCE.priced_orders(spark, data_dir)
    return profiling.reconcile(
        aggregate_by_year(all_orders), aggregate_by_year(filtered_orders), "order_year"
    )
