"""Jobs that process the six-year order archive."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from tillroll import milestones
from tillroll.functions.dates import shift_month
from tillroll.functions.parsing import ZERO_DATE, parse_date
from tillroll.jobs.text_files import write_as_text, load_text
from tillroll.operators import (
    annual,
    buyers,
    changes,
    cleaning,
    new_buyers,
    profiling,
    sales,
)
from tillroll.sources.orders import (
    ARCHIVE_GAP,
    ARCHIVE_PRICE_FIXES,
    ARCHIVE_PRICE_BAND,
    read_corrected_archive,
)
from tillroll.sources.tables import read_table
from tillroll.sources.warehouse import Warehouse
from tillroll.steps import run_concurrently

COMPACT_SCHEMA = "order_id int, user_id int, price decimal(10,2), order_date date"


def repair_archive_files(
    spark: SparkSession,
    text_path: str,
    output_dir: str | None = None,
    multiline: bool = False,
    prices: cleaning.PriceBand = ARCHIVE_PRICE_BAND,
    price_fixes: Mapping[int, int] | None = None,
    gap: annual.Gap | None = None,
) -> DataFrame:
    """Load delimited files into the ``archive`` table, clean it in place and impute revenue for missing days.

    ``price_fixes`` maps order ids to corrected prices. If ``gap`` is given, its revenue is estimated and
    appended as a single imputed order.
    """
    warehouse = Warehouse(spark, output_dir)
    raw_orders = warehouse.replace(
        "archive", load_text(warehouse, text_path, "order_archive", multiline)
    )
    orders = cleaning.clean_prices(
        cleaning.typed_orders(raw_orders), prices, price_fixes
    )
    repaired_orders, _ = run_concurrently(
        spark,
        lambda: warehouse.replace(
            "archive", annual.with_imputed_flag(orders, is_imputed=False)
        ),
        lambda: warehouse.export_all(
            blank_rows=raw_orders.filter(cleaning.has_blank(raw_orders)),
            zero_date_rows=raw_orders.filter(trim("o_date") == ZERO_DATE),
            order_id_audit=profiling.key_uniqueness(raw_orders, "id_o"),
        ),
    )
    if gap:
        imputed_order = annual.impute_gap_order(sales.daily_sales(repaired_orders), gap)
        warehouse.append(
            "archive",
            annual.with_imputed_flag(imputed_order, is_imputed=True),
            batch="gap estimate",
        )
    return warehouse.read("archive")


def archive_repair_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the staged archive as delimited text, then load it, clean it and impute the gap."""
    warehouse = Warehouse(spark, output_dir)
    text_path = write_as_text(warehouse, data_dir, "order_archive")
    return repair_archive_files(
        spark,
        text_path,
        warehouse.root,
        multiline=True,
        price_fixes=ARCHIVE_PRICE_FIXES,
        gap=ARCHIVE_GAP,
    )


def retype_archive_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a working copy of the archive, then rewrite it with ``o_date`` parsed to a date type."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace("archive_copy", read_table(spark, data_dir, "order_archive"))
    return warehouse.rewrite(
        "archive_copy", lambda df: df.withColumn("o_date", parse_date("o_date"))
    )


def compact_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every archive row into a table with narrower column types. Values that overflow become null."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.declare(
        "compact_archive", COMPACT_SCHEMA, "The archive for systems with 32-bit ids"
    )
    orders = cleaning.typed_orders(read_table(spark, data_dir, "order_archive"))
    warehouse.append("compact_archive", changes.cast_to_schema(orders, COMPACT_SCHEMA))
    return warehouse.read("compact_archive")


def new_buyer_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = milestones.NEW_BUYER_START,
    months: int = milestones.NEW_BUYER_MONTHS,
) -> DataFrame:
    """Publish monthly statistics for all buyers and new buyers, plus a trend report of changes and shares."""
    warehouse = Warehouse(spark, output_dir)
    statistics = new_buyers.monthly_statistics(
        buyers.buyer_months(read_corrected_archive(spark, data_dir)), start, months
    )
    in_period = col("month_start").between(
        shift_month(start, 0), shift_month(start, months - 1)
    )
    stored_stats = warehouse.replace_where(
        "buyer_statistics", new_buyers.statistics_by_group(statistics), in_period
    )
    report = new_buyers.monthly_trend(
        new_buyers.statistics_by_month(stored_stats.filter(in_period))
    )
    return warehouse.replace("new_buyer_report", report)
