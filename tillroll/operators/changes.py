"""Deletes and updates for immutable tables. Each returns the changed table, ready to be published."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct, when
from pyspark.sql.types import StructType

from tillroll.operators.ranking import Ordering, add_row_number
from tillroll.operators.skew import filter_by_keys, lookup_join
from tillroll.sources.literals import to_struct_type


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where the condition is true. Rows where it is null are kept."""
    return df.filter(~condition.eqNullSafe(True))


def delete_top(df: DataFrame, order_by: Ordering, count: int) -> DataFrame:
    """Remove exactly the first ``count`` rows in sort order. ``count`` may be arbitrarily large."""
    return (
        add_row_number(df, order_by, "_position")
        .filter(col("_position") > count)
        .drop("_position")
    )


def delete_first(df: DataFrame, order_by: Ordering, key: Column) -> DataFrame:
    """Remove exactly the first row in sort order, without a shuffle. ``key`` must be unique."""
    keyed_df = df.withColumn("_key", key)
    first_key_df = keyed_df.orderBy(*order_by, "_key").limit(1).select("_key")
    return keyed_df.join(broadcast(first_key_df), "_key", "left_anti").drop("_key")


def delete_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Remove rows whose numeric key appears in ``keys_df``. Null keys never match."""
    return filter_by_keys(df, keys_df, key, "left_anti")


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Overwrite columns on the matching rows, preserving the column types."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: when(condition, lit(value).cast(dtypes[name])).otherwise(col(name))
            for name, value in values.items()
        }
    )


def update_from(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Update matching rows from a source with one row per key. Source nulls also overwrite target values."""
    update_cols = [name for name in source_df.columns if name != key]
    joined_df = lookup_join(
        target_df, source_df.select(key, struct(update_cols).alias("_new")), key, "left"
    )
    updates = col("_new")
    return update_where(
        joined_df, updates.isNotNull(), {name: updates[name] for name in update_cols}
    ).drop("_new")


def cast_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Cast columns by name to the types in ``schema``. Values that cannot be cast become null."""
    return df.select(
        [col(f.name).try_cast(f.dataType).alias(f.name) for f in to_struct_type(schema)]
    )
