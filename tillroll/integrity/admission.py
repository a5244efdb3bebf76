"""Validate incoming rows against a table's constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tillroll.integrity.checks import Tables, distinct_ids
from tillroll.integrity.schema import Table, Unique
from tillroll.operators.skew import fits_broadcast, find_hot_keys, lookup_join

BROKEN_RULE_COLUMN = "broken_rule"


def validate_values(
    df: DataFrame, table: Table, parents: Tables, priority_kinds: Sequence[str] = ()
) -> DataFrame:
    """Add a ``broken_rule`` column with each row's first value or foreign key violation, or null if valid.

    Value rules of the ``priority_kinds`` are checked first, in that order, followed by the remaining value
    rules in column order. Foreign keys are checked last.
    """
    rules = [(field.name, rule) for field in table.fields for rule in field.rules]
    rules.sort(key=lambda entry: [*priority_kinds, entry[1].kind].index(entry[1].kind))
    violations = [
        when(rule.broken_by(col(name)), f"{name}:{rule.kind}") for name, rule in rules
    ]
    validated_df = df.withColumn(
        BROKEN_RULE_COLUMN, coalesce(*violations, lit(None).cast("string"))
    )
    for foreign_key in table.foreign_keys:
        column = foreign_key.column
        parent_ids_df = distinct_ids(parents[foreign_key.parent], column).withColumn(
            "_known", lit(True)
        )
        joined_df = lookup_join(
            validated_df, parent_ids_df, column, "left", sample_from=df
        )
        is_orphan = col(column).isNotNull() & col("_known").isNull()
        validated_df = _reject(joined_df, is_orphan, f"{column}:foreign_key").drop(
            "_known"
        )
    return validated_df


def validate_rows(
    df: DataFrame, table: Table, parents: Tables, existing_df: DataFrame | None = None
) -> DataFrame:
    """Add ``broken_rule`` to every row: the first rule that keeps it out, such as 'phone:unique', or null.

    Value rules come first, then foreign keys, then clashes with the ``stored`` rows. Last, for each key in
    turn, a value goes to the lowest id among the rows still in the running.
    """
    validated_df = validate_values(df, table, parents)
    if existing_df is not None:
        key_exists = col("_owner").isNotNull()
        for key in table.keys:
            existing_keys_df = existing_df.select(
                key.value().alias("_value"), col(table.id).alias("_owner")
            )
            incoming_df = validated_df.withColumn("_value", key.value())
            joined_df = lookup_join(
                incoming_df,
                existing_keys_df,
                "_value",
                "left",
                sample_from=_values(df, key),
            )
            validated_df = _reject(joined_df, key_exists, f"{key.column}:unique").drop(
                "_value", "_owner"
            )

    validated_df = validated_df.withColumn("_lane", spark_partition_id())
    for key in table.keys:
        if _has_hot_key(df, key):
            validated_df = _reject_duplicates(
                validated_df, table, key, within_lanes=True
            )
        validated_df = _reject_duplicates(validated_df, table, key, within_lanes=False)
    return validated_df.drop("_lane")


def _values(df: DataFrame, key: Unique) -> DataFrame:
    return df.select(key.value().alias("_value"))


def _has_hot_key(df: DataFrame, key: Unique) -> bool:
    return not fits_broadcast(df) and bool(
        find_hot_keys(_values(df, key).dropna(), "_value")
    )


def _reject(df: DataFrame, condition: Column, rule: str) -> DataFrame:
    return df.withColumn(
        BROKEN_RULE_COLUMN, coalesce(BROKEN_RULE_COLUMN, when(condition, rule))
    )


def _reject_duplicates(
    df: DataFrame, table: Table, key: Unique, within_lanes: bool
) -> DataFrame:
    """Flag all but the first valid row for each key value as a uniqueness violation.

    ``_lane`` holds the row's source partition id. With ``within_lanes``, each source partition is deduplicated
    separately, reducing a hot key to one candidate row per partition. Rows that are already rejected or have
    a null key stay distributed by source partition, so they do not skew a single task.
    """
    dedup_key = when(col(BROKEN_RULE_COLUMN).isNull(), key.value())
    salt = when(dedup_key.isNull() | within_lanes, col("_lane"))
    window = Window.partitionBy(dedup_key, salt).orderBy(
        table.id, xxhash64(*table.columns), "_lane"
    )
    return _reject(
        df,
        dedup_key.isNotNull() & (row_number().over(window) > 1),
        f"{key.column}:unique",
    )
