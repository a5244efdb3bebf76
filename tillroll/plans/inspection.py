"""Row-level inspection of raw order data, used to define cleaning rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    desc,
    desc_nulls_last,
    lit,
    nanvl,
    struct,
    trim,
    when,
)

from tillroll import milestones
from tillroll.functions import parsing
from tillroll.functions.dates import month_end, month_key, truncate_to_month
from tillroll.operators import cleaning, profiling
from tillroll.sources.orders import (
    VALID_PRICE_BAND,
    RETAIL_PRICE_BAND,
    read_archived_orders,
    logged_orders,
    read_raw_order_log,
)
from tillroll.sources.tables import ORDER_TABLES, read_table, read_tables


def order_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full order log without transformations."""
    return read_table(spark, data_dir, "order_log")


def all_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three order tables under a common schema, tagging each row with its source table."""
    return profiling.union_tables(
        read_tables(spark, data_dir, *ORDER_TABLES), cleaning.typed_orders
    )


def orders_with_period_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add month key and day-of-month columns to the archived orders for grouping in pivot tables."""
    return read_archived_orders(spark, data_dir).select(
        "*",
        month_key("order_date").alias("month_key"),
        dayofmonth("order_date").alias("day_of_month"),
    )


def orders_of_month(
    spark: SparkSession, data_dir: str, month: date = milestones.FORECAST_MONTH
) -> DataFrame:
    """Return one month's orders, filtering by date range to allow Parquet predicate pushdown."""
    return logged_orders(spark, data_dir).filter(
        col("order_date").between(month.replace(day=1), month_end(month))
    )


def implausible_log_rows(
    spark: SparkSession, data_dir: str, end_date: date = milestones.LOG_END
) -> DataFrame:
    """Return log rows priced below the valid minimum or above the retail maximum, or dated after ``end_date``."""
    price = col("price")
    return read_raw_order_log(spark, data_dir).filter(
        (price < VALID_PRICE_BAND.lowest)
        | (price > RETAIL_PRICE_BAND.highest)
        | (col("order_date") > end_date)
    )


def price_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify log prices by the cleaning thresholds and return the row count and price range per class."""
    price = col("price")
    price_class = (
        when(price.isNull(), "missing")
        .when(price <= 0, "not_positive")
        .when(price < VALID_PRICE_BAND.lowest, "tiny")
        .when(price < RETAIL_PRICE_BAND.lowest, "small")
        .when(price <= RETAIL_PRICE_BAND.highest, "retail")
        .otherwise("large")
    )
    return (
        read_raw_order_log(spark, data_dir)
        .groupBy(price_class.alias("price_class"))
        .agg(
            count("*").alias("row_count"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
        )
    )


def placeholder_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's placeholder rows: those with a price starting with ``0,`` or the zero date."""
    export = read_table(spark, data_dir, "order_export")
    return export.filter(
        trim("price").like("0,%") | col("o_date").like(f"%{parsing.ZERO_DATE}%")
    )


def incomplete_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive rows in which any value is null or blank."""
    archive = read_table(spark, data_dir, "order_archive")
    return archive.filter(cleaning.has_blank(archive))


def archive_latest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the archived orders by descending date to show where the data ends."""
    return read_archived_orders(spark, data_dir).orderBy(
        desc("order_date"), *cleaning.price_desc_ordering()
    )


def highest_priced_archive_rows(
    spark: SparkSession, data_dir: str, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` archive rows by raw price, before any filtering. NaN and null prices sort last."""
    archive = read_table(spark, data_dir, "order_archive").select(
        col("id_o").alias("order_id"),
        "user_id",
        "price",
        parsing.parse_date("o_date").alias("order_date"),
    )
    return archive.orderBy(
        desc_nulls_last(nanvl("price", lit(None))), *cleaning.price_desc_ordering()
    ).limit(top_n)


def first_order_of_each_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's first archived order, providing a sample record for any unexpected month."""
    first_order = F.min(struct("order_date", "order_id", "user_id", "price")).alias(
        "first"
    )
    return (
        read_archived_orders(spark, data_dir)
        .groupBy(truncate_to_month("order_date"))
        .agg(first_order)
        .select("month_start", "first.*")
    )


def _count_by_value(
    spark: SparkSession, data_dir: str, table: str, column: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, table)
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )


def parsed_export_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct export price string with its normalized decimal-point form and parsed amount."""
    return _count_by_value(spark, data_dir, "order_export", "price").withColumns(
        {
            "with_point": parsing.normalize_decimal_separator("price"),
            "amount": parsing.parse_price("price"),
        }
    )


def export_date_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct export date string into day, month and year to help diagnose invalid dates."""
    date_parts = dict(
        zip(
            ("day_text", "month_text", "year_text"),
            parsing.split_date_parts("o_date"),
            strict=True,
        )
    )
    return _count_by_value(spark, data_dir, "order_export", "o_date").withColumns(
        date_parts
    )


def parsed_archive_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct archive date string with its parsed date, or null if parsing fails."""
    date_counts = _count_by_value(spark, data_dir, "order_archive", "o_date")
    return date_counts.withColumn("order_date", parsing.parse_date("o_date"))
