"""Helpers for comparing Spark results with reference queries run in DuckDB."""

import importlib.util
import math
from collections.abc import Callable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.sources.tables import SCHEMAS


def get_reference_sql(function: Callable) -> str | None:
    """Look up a job or report's SQL by its uppercased name in the sibling ``_sql`` module, or return None."""
    module_name = f"{function.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), function.__name__.upper(), None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the tables in the data directory registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    def value_sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    return tuple(map(value_sort_key, row))


def _same(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, comparing doubles with a small tolerance."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], f"{actual.schema.types} {actual.schema.names} against {expected.schema.types} {expected.schema.names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows against {expected.num_rows}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert all(map(_same, left, right)), f"{left} against {right}"
