"""Resumable pipeline that cleans the order log and builds the downstream reporting tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillroll import milestones
from tillroll.functions.money import money_sum
from tillroll.operators import buyers, cleaning, cohorts, next_month, profiling, sales
from tillroll.sources.orders import (
    RETAIL_MAX_ORDERS,
    RETAIL_PRICE_BAND,
    read_raw_order_log,
)
from tillroll.sources.tables import fingerprint
from tillroll.sources.warehouse import Warehouse

TABLES = (
    "clean_orders",
    "monthly_revenue",
    "forecast_history",
    "user_totals",
    "cohort_revenue",
)


@dataclass(frozen=True)
class RunSettings:
    """Thresholds and dates that configure a reporting run."""

    prices: cleaning.PriceBand = RETAIL_PRICE_BAND
    max_orders: int = RETAIL_MAX_ORDERS
    forecast_month: date = milestones.FORECAST_MONTH
    totals_as_of: date = milestones.LOG_END


def _table_builders(
    warehouse: Warehouse, data_dir: str, settings: RunSettings
) -> dict[str, Callable[[], DataFrame]]:
    def build_clean_orders() -> DataFrame:
        priced_orders = cleaning.clean_prices(
            read_raw_order_log(warehouse.spark, data_dir), settings.prices
        )
        return cleaning.drop_bulk_accounts(priced_orders, settings.max_orders)

    def read_clean_orders() -> DataFrame:
        return warehouse.read("clean_orders")

    in_history = col("order_date").between(
        *next_month.history_span(settings.forecast_month)
    )
    return {
        "clean_orders": build_clean_orders,
        "monthly_revenue": lambda: sales.monthly_sales(read_clean_orders()),
        "forecast_history": lambda: read_clean_orders().filter(in_history),
        "user_totals": lambda: buyers.buyer_totals(
            read_clean_orders(), settings.totals_as_of
        ),
        "cohort_revenue": lambda: cohorts.cohort_revenue(
            cohorts.cohort_cells(read_clean_orders())
        ),
    }


def run_reporting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: RunSettings,
    stop_after: str = TABLES[-1],
) -> list[str]:
    """Build missing or stale tables in order, up to and including ``stop_after``, and return their names.

    A table is up to date once it is published for the same input files and settings. Partially written
    tables, and tables built from different inputs or settings, are rebuilt.
    """
    warehouse = Warehouse(spark, output_dir)
    builders = _table_builders(warehouse, data_dir, settings)
    built_tables = []
    batch_id = f"input {fingerprint(spark, data_dir, 'order_log')}, {settings}"
    for name in TABLES[: TABLES.index(stop_after) + 1]:
        if warehouse.version(name).batches[-1:] != [batch_id]:
            warehouse.replace(name, builders[name](), batch=batch_id)
            built_tables.append(name)
    return built_tables


def _row_count_and_revenue(table: DataFrame) -> DataFrame:
    (amount_column,) = {"price", "spend", "revenue"}.intersection(table.columns)
    return table.agg(
        count("*").alias("row_count"), money_sum(amount_column).alias("revenue")
    )


def reporting_run_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_price: int = RETAIL_PRICE_BAND.lowest,
    max_price: int = RETAIL_PRICE_BAND.highest,
    max_orders: int = RETAIL_MAX_ORDERS,
    forecast_month: date = milestones.FORECAST_MONTH,
    totals_as_of: date = milestones.LOG_END,
    pause_after: str = TABLES[1],
) -> DataFrame:
    """Build the five reporting tables, pausing and resuming once, and return each table's row count and revenue."""
    settings = RunSettings(
        cleaning.PriceBand(min_price, max_price),
        max_orders,
        forecast_month,
        totals_as_of,
    )
    warehouse = Warehouse(spark, output_dir)
    run_reporting(spark, data_dir, warehouse.root, settings, stop_after=pause_after)
    run_reporting(spark, data_dir, warehouse.root, settings)
    return profiling.union_tables(
        {name: warehouse.read(name) for name in TABLES}, _row_count_and_revenue
    )
