"""Individual cleaning steps, for previewing their effect on a table before a job publishes the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from tillroll.functions.parsing import ZERO_DATE
from tillroll.operators import annual, changes, cleaning, sales
from tillroll.sources import orders
from tillroll.sources.tables import read_table


def typed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid export rows, parsing decimal-comma prices to two decimal places and day-first strings to dates."""
    accepted, _ = cleaning.split_export(read_table(spark, data_dir, "order_export"))
    return accepted


def archive_without_zero_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out the archive's empty orders, identified by the zero date. Rows with a null date are kept."""
    return changes.delete_where(
        read_table(spark, data_dir, "order_archive"), trim("o_date") == ZERO_DATE
    )


def archive_with_fixed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all archive rows to the order schema and correct known price typos."""
    typed_archive = cleaning.typed_orders(read_table(spark, data_dir, "order_archive"))
    return cleaning.fix_prices(typed_archive, orders.ARCHIVE_PRICE_FIXES)


def archive_within_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the archive's known price typos, then keep complete rows within the price band."""
    return orders.read_corrected_archive(spark, data_dir)


def archive_with_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one order, flagged as imputed, with the estimated revenue of the cleaned archive's missing final days."""
    cleaned_orders = orders.read_corrected_archive(spark, data_dir)
    gap_order = annual.impute_gap_order(
        sales.daily_sales(cleaned_orders), orders.ARCHIVE_GAP
    )
    return annual.with_imputed_flag(cleaned_orders, is_imputed=False).unionByName(
        annual.with_imputed_flag(gap_order, is_imputed=True)
    )


def log_without_highest_prices(
    spark: SparkSession, data_dir: str, top_n: int = 1
) -> DataFrame:
    """Drop exactly ``top_n`` of the highest-priced rows from the order log, even if they have duplicates."""
    return changes.delete_top(
        orders.logged_orders(spark, data_dir), cleaning.price_desc_ordering(), top_n
    )


def log_without_bulk_accounts(
    spark: SparkSession,
    data_dir: str,
    retail: orders.RetailOrderSource = orders.DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Return orders within the retail price band, excluding buyers whose count of such orders exceeds the limit."""
    return retail.orders(spark, data_dir)
