"""Jobs and helpers that write tables as delimited text and load them back."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.sales import monthly_order_report, monthly_sales_and_ids
from tillroll.sources.delimited import load_delimited
from tillroll.sources.orders import logged_orders
from tillroll.sources.tables import SCHEMAS, read_table
from tillroll.sources.warehouse import Warehouse


def write_as_text(warehouse: Warehouse, data_dir: str, table_name: str) -> str:
    """Write a staged table in its delimited delivery format, and return the output directory."""
    return warehouse.export(
        table_name, read_table(warehouse.spark, data_dir, table_name)
    )


def load_text(
    warehouse: Warehouse, text_path: str, table_name: str, multiline: bool
) -> DataFrame:
    """Load delimited files using a table's schema. Malformed lines go to ``<table_name>_unfit_lines``."""
    parsed, malformed = load_delimited(
        warehouse.spark, text_path, SCHEMAS[table_name], multiline
    )
    warehouse.replace(f"{table_name}_unfit_lines", malformed)
    return parsed


def _round_trip_through_text(
    warehouse: Warehouse, data_dir: str, table_name: str
) -> DataFrame:
    return load_text(
        warehouse,
        write_as_text(warehouse, data_dir, table_name),
        table_name,
        multiline=True,
    )


def export_file_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the order export through delimited text. Empty strings become null; other values are unchanged."""
    return _round_trip_through_text(
        Warehouse(spark, output_dir), data_dir, "order_export"
    )


def archive_file_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order archive as delimited text and bulk-load it back with numeric prices."""
    return _round_trip_through_text(
        Warehouse(spark, output_dir), data_dir, "order_archive"
    )


def export_monthly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the order log's monthly metrics for spreadsheet use, and return the rows read back from the files."""
    report = monthly_order_report(monthly_sales_and_ids(logged_orders(spark, data_dir)))
    reloaded, _ = load_delimited(
        spark,
        Warehouse(spark, output_dir).export("monthly_report", report),
        report.schema,
    )
    return reloaded
