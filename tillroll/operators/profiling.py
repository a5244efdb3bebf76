"""Data quality audits: profile tables before cleaning and verify that cleaning lost no data."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    dayofmonth,
    inline,
    isnull,
    last_day,
    lit,
    row_number,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType

from tillroll.functions.dates import day_label, truncate_to_month
from tillroll.functions.money import count_sum
from tillroll.functions.parsing import ZERO_DATE, is_blank


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_tables(
    tables: Mapping[str, DataFrame],
    audit: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Union tables with a leading ``table_name`` column, optionally applying ``audit`` to each one first."""
    return union_all(
        audit(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def row_counts(**tables: DataFrame) -> DataFrame:
    """Return a single row with each table's row count in a column named after its keyword argument."""
    tagged_df = union_all(
        df.select(lit(name).alias("table")) for name, df in tables.items()
    )
    return tagged_df.agg(
        *(count_if(col("table") == name).alias(name) for name in tables)
    )


def describe(rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, comment, and null and blank counts, in a single scan."""
    column_profiles = []
    for position, field in enumerate(rows.schema, start=1):
        blank_count = (
            count_if(trim(field.name) == "")
            if isinstance(field.dataType, StringType)
            else lit(0)
        )
        column_profiles.append(
            struct(
                lit(field.name).alias("column_name"),
                lit(position).alias("position"),
                lit(field.dataType.simpleString()).alias("data_type"),
                lit(field.metadata.get("comment")).cast("string").alias("comment"),
                count("*").alias("row_count"),
                count_if(isnull(field.name)).alias("null_rows"),
                blank_count.cast("bigint").alias("blank_rows"),
            )
        )
    return rows.agg(array(column_profiles).alias("columns")).select(inline("columns"))


def audit_key(rows: DataFrame, key: str) -> DataFrame:
    """Return a one-row uniqueness audit of ``key``, including the number of duplicate keys with conflicting rows."""
    payload = struct([name for name in rows.columns if name != key])
    key_stats = rows.groupBy(key).agg(
        count("*").alias("rows"), (F.min(payload) != F.max(payload)).alias("differs")
    )
    has_key = col(key).isNotNull()
    audit_df = key_stats.agg(
        count_sum("rows").alias("row_count"),
        count_sum("rows", ~has_key).alias("null_ids"),
        count(key).alias("distinct_ids"),
        count_if(has_key & (col("rows") > 1)).alias("repeated_ids"),
        count_if(has_key & col("differs")).alias("conflicting_ids"),
    )
    return audit_df.withColumn("ids_unique", col("row_count") == col("distinct_ids"))


def key_uniqueness(rows: DataFrame, key: str) -> DataFrame:
    """Return one row with the row count, distinct key count and whether they match. Reads only the key column."""
    return audit_key(rows, key).select("row_count", "distinct_ids", "ids_unique")


def audit_date_texts(raw_df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Count raw log rows by date string category: blank, the zero date, one of ``years``, or other."""
    label = when(is_blank("o_date"), "blank").when(trim("o_date") == ZERO_DATE, "zero")
    for year in sorted(years):
        label = label.when(col("o_date").like(f"%{year}%"), str(year))
    return raw_df.groupBy(label.otherwise("other").alias("label")).agg(
        count("*").alias("row_count"),
        count_if(col("price") == 0).alias("zero_price_rows"),
        count_if(col("price") < 0).alias("negative_price_rows"),
        F.min("user_id").alias("min_user_id"),
        F.max("user_id").alias("max_user_id"),
    )


def date_coverage(daily_df: DataFrame, cutoff: date) -> DataFrame:
    """Report each month's days with and without orders, and its order count on or after ``cutoff``."""
    days_in_month = dayofmonth(last_day(F.min("order_date")))
    return (
        daily_df.groupBy(truncate_to_month("order_date"))
        .agg(
            F.sum("orders").alias("orders"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            count("*").cast("int").alias("days_with_orders"),
            (days_in_month - count("*")).cast("int").alias("days_without_orders"),
            count_sum("orders", col("order_date") >= cutoff).alias(
                "orders_from_cutoff"
            ),
        )
        .orderBy("month_start")
    )


def rank_days_by_orders(daily_df: DataFrame) -> DataFrame:
    """Rank trading days by ascending order count and add a readable date label."""
    position = (
        row_number().over(Window.orderBy("orders", "order_date")).alias("position")
    )
    return daily_df.select(
        "order_date", day_label("order_date").alias("label"), "orders", position
    ).orderBy("position")


def reconcile(source_df: DataFrame, derived_df: DataFrame, *keys: str) -> DataFrame:
    """Compare ``users`` and ``revenue`` per key across two tables, returning both totals and match flags."""
    sides = {"source": source_df, "derived": derived_df}
    tagged_df = union_all(
        df.select(lit(side).alias("side"), *keys, "users", "revenue")
        for side, df in sides.items()
    )
    dtypes, agg_exprs = dict(tagged_df.dtypes), []
    for measure in ("users", "revenue"):
        totals = [
            count_sum(measure, col("side") == side).cast(dtypes[measure])
            for side in sides
        ]
        agg_exprs += [
            total.alias(f"{side}_{measure}")
            for side, total in zip(sides, totals, strict=True)
        ]
        agg_exprs.append((totals[0] == totals[1]).alias(f"{measure}_match"))
    return tagged_df.groupBy(*keys).agg(*agg_exprs)
