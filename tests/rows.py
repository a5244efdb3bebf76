"""Helpers for building small test inputs and collecting results as Python values."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tillroll.operators.cleaning import ORDER_SCHEMA
from tillroll.sources.tables import SCHEMAS


def day(iso_date: str, offset_days: int = 0) -> date:
    return date.fromisoformat(iso_date) + timedelta(days=offset_days)


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    return (
        day(value) if isinstance(value, str) and pa.types.is_date(data_type) else value
    )


def arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing keys become null; dates and decimals may be strings."""
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE TABLE t ({schema.replace('timestamp_ntz', 'timestamp')})"
        )
        arrow_schema = connection.table("t").to_arrow_table().schema
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    columns = {
        f.name: [_coerce_value(record.get(f.name), f.type) for record in records]
        for f in arrow_schema
    }
    return pa.table(columns, schema=arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def create_orders_df(spark: SparkSession, *orders: tuple) -> DataFrame:
    """Create an orders DataFrame from (user_id, price, date) tuples, with sequential order IDs from 1."""
    return create_df(
        spark,
        ORDER_SCHEMA,
        [(order_id, *order) for order_id, order in enumerate(orders, start=1)],
    )


def write_tables(output_dir: Path, **tables: list) -> str:
    """Write every input table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns as a dict, asserting that the keys are unique."""
    pairs = collect_sorted(df, key_col, value_col)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(
        (row["count"] for row in df.groupBy(spark_partition_id()).count().collect()),
        default=0,
    )
