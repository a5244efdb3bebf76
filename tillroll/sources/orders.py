"""Readers for the three order logs, with standardized column names and the cleaning their reports require."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.operators import cleaning
from tillroll.operators.annual import Gap
from tillroll.operators.cleaning import PriceBand
from tillroll.sources.tables import read_table
from tillroll.sources.warehouse import Warehouse

# The shop's inclusive price bounds for any valid order, for retail analyses and for the archive.
VALID_PRICE_BAND = PriceBand(50)
RETAIL_PRICE_BAND = PriceBand(100, 150_000)
ARCHIVE_PRICE_BAND = PriceBand(50, 1_000_000)

# A buyer with more retail-priced orders than this is a bulk account (a marketplace or call centre).
RETAIL_MAX_ORDERS = 2000

# Known price typos in the archive, as a mapping of order ID to correct price.
ARCHIVE_PRICE_FIXES = {1155915: 2086}

# The date range missing from the end of the archive, and the IDs assigned to its imputed estimate.
ARCHIVE_GAP = Gap(
    date(2018, 12, 28), date(2018, 12, 31), order_id=10985369, user_id=9900290
)


def read_raw_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full order log, including invalid rows, with standardized column names."""
    return cleaning.typed_orders(read_table(spark, data_dir, "order_log"))


def logged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order log, keeping complete rows with a valid price."""
    return cleaning.clean_prices(read_raw_order_log(spark, data_dir), VALID_PRICE_BAND)


@dataclass(frozen=True)
class RetailOrderSource:
    """Source location and filters for the orders used in retail analyses.

    By default the raw log is cleaned on read. To reuse cleaned data across reports, set ``clean_dir`` to the output
    directory of ``order_log_cleanup_job``, or ``clean_table`` to a catalog table, such as one bucketed by buyer.
    These sources are read as is, without applying the price and order count limits.
    """

    min_price: int = RETAIL_PRICE_BAND.lowest
    max_price: int = RETAIL_PRICE_BAND.highest
    max_orders: int = RETAIL_MAX_ORDERS
    clean_dir: str | None = None
    clean_table: str | None = None

    @property
    def order_limit(self) -> int | None:
        """The ``max_orders`` that per-buyer aggregations use to drop bulk accounts cheaply; None if pre-cleaned."""
        return None if self.clean_dir or self.clean_table else self.max_orders

    def priced_orders(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return complete rows within the price band, including those of buyers above ``order_limit``."""
        if self.clean_table:
            return spark.table(self.clean_table)
        if self.clean_dir:
            return Warehouse(spark, self.clean_dir).read("clean_orders")
        return cleaning.clean_prices(
            read_raw_order_log(spark, data_dir),
            PriceBand(self.min_price, self.max_price),
        )

    def orders(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the orders within the price band, excluding bulk accounts."""
        priced_df = self.priced_orders(spark, data_dir)
        return (
            priced_df
            if self.order_limit is None
            else cleaning.drop_bulk_accounts(priced_df, self.order_limit)
        )


DEFAULT_RETAIL_SOURCE = RetailOrderSource()


def read_archived_orders(
    spark: SparkSession, data_dir: str, price_fixes: Mapping[int, int] | None = None
) -> DataFrame:
    """Read the order archive, keeping complete rows with a valid date and a price within the archive band."""
    # Predicates cannot be pushed down through the type conversion, so prefilter with bounds widened for rounding.
    in_loose_band = col("price").between(
        ARCHIVE_PRICE_BAND.lowest - 1, ARCHIVE_PRICE_BAND.highest + 1
    )
    has_required_fields = (
        col("id_o").isNotNull() & col("user_id").isNotNull() & col("o_date").isNotNull()
    )
    price_filter = (
        in_loose_band | col("id_o").isin(list(price_fixes))
        if price_fixes
        else in_loose_band
    )
    archive_df = read_table(spark, data_dir, "order_archive").filter(
        has_required_fields & price_filter
    )
    return cleaning.clean_prices(
        cleaning.typed_orders(archive_df), ARCHIVE_PRICE_BAND, price_fixes
    )


def read_corrected_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived orders, correcting known price typos before dropping out-of-range prices."""
    return read_archived_orders(spark, data_dir, ARCHIVE_PRICE_FIXES)
