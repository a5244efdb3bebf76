"""Jobs that process the raw order export, where prices and dates are unparsed strings."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tillroll import milestones
from tillroll.jobs.text_files import write_as_text
from tillroll.operators import buyers, cleaning, profiling, repeat, sales
from tillroll.sources.delimited import CORRUPT_RECORD_COLUMN, read_delimited
from tillroll.sources.orders import VALID_PRICE_BAND
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import SCHEMAS, read_table, get_source_row_id
from tillroll.sources.warehouse import Warehouse
from tillroll.steps import run_concurrently, expect_equal


def _drop_price_outliers(orders: DataFrame) -> DataFrame:
    """Drop prices below the minimum and the single highest one. Expects typed rows read directly from Parquet."""
    return cleaning.drop_highest_priced(
        cleaning.clean_prices(orders, VALID_PRICE_BAND), get_source_row_id()
    )


def _load_export_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the staged export. Parsed rows are materialized, as finding the highest price takes two passes."""
    return _drop_price_outliers(
        materialize(cleaning.typed_orders(read_table(spark, data_dir, "order_export")))
    )


def ingest_export_files(
    spark: SparkSession,
    text_path: str,
    output_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Load delimited export files, reject invalid rows, parse the rest, drop outliers and publish the orders.

    Writes ``export_rejected``, ``export_typed`` and ``export_orders``, and returns ``export_orders``.
    """
    warehouse = Warehouse(spark, output_dir)
    validated = cleaning.validate_export(
        read_delimited(spark, text_path, SCHEMAS["order_export"], multiline)
    )
    is_well_formed = col(CORRUPT_RECORD_COLUMN).isNull()
    observation = Observation()
    is_valid = is_well_formed & col("rejected").isNull()
    validated = validated.observe(observation, count_if(is_valid).alias("accepted"))
    invalid = warehouse.replace_sifting(
        "export_typed", validated, is_valid, cleaning.ORDER_COLUMNS
    )
    typed_orders = warehouse.read("export_typed")
    typed_count, *_ = run_concurrently(
        spark,
        typed_orders.count,
        lambda: warehouse.replace(
            "export_rejected", invalid.filter(is_well_formed).select("rejected.*")
        ),
        lambda: warehouse.replace(
            "order_export_unfit_lines",
            invalid.filter(~is_well_formed).select(CORRUPT_RECORD_COLUMN),
        ),
    )
    expect_equal(
        "typed rows against rows without a fault",
        typed_count,
        observation.get["accepted"],
    )
    return warehouse.replace("export_orders", _drop_price_outliers(typed_orders))


def export_ingest_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the staged export as delimited text, ingest it and publish the clean orders."""
    warehouse = Warehouse(spark, output_dir)
    text_path = write_as_text(warehouse, data_dir, "order_export")
    return ingest_export_files(spark, text_path, warehouse.root, multiline=True)


def export_tolerant_insert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append every export row to an empty typed table. Invalid values become null instead of failing the load."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.declare(
        "export_rows",
        cleaning.ORDER_SCHEMA,
        "Every export row, typed as far as possible",
    )
    warehouse.append(
        "export_rows",
        cleaning.typed_orders(read_table(spark, data_dir, "order_export")),
    )
    return warehouse.read("export_rows")


def export_kpi_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exported_on: date = milestones.EXPORTED_ON,
    churn_year: int = milestones.LOG_START.year,
) -> DataFrame:
    """Return yearly sales KPIs for the order export, and export the supporting audits and monthly metrics."""
    warehouse = Warehouse(spark, output_dir)
    orders = warehouse.replace("export_orders", _load_export_orders(spark, data_dir))
    warehouse.export_all(
        order_id_audit=profiling.key_uniqueness(orders, "order_id"),
        orders_from_export_day=orders.filter(col("order_date") >= exported_on),
        overall_figures=sales.summary_metrics(orders, lit(True)).drop("raw_rows"),
        churn=buyers.churn_summary(orders, churn_year),
        monthly_report=sales.monthly_revenue_report(sales.monthly_sales(orders)),
    )
    return sales.yearly_kpis(orders)


def second_order_gap_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_orders: int = 49,
) -> DataFrame:
    """Publish the days between each repeat buyer's first and second orders, and export summary statistics."""
    warehouse = Warehouse(spark, output_dir)
    gaps = repeat.days_to_second_order(_load_export_orders(spark, data_dir), max_orders)
    gaps = warehouse.replace("second_order_gaps", gaps)
    warehouse.export("second_order_statistics", repeat.gap_statistics(gaps))
    return gaps
