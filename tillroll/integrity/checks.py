"""Table-level constraint checks. Each check returns violations without modifying any data."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    explode,
    lit,
    struct,
    when,
)

from tillroll.integrity.schema import ForeignKey, Schema, Table, Unique
from tillroll.operators.profiling import union_all
from tillroll.operators.sizing import reduce_by_key
from tillroll.operators.skew import lookup_join
from tillroll.sources.literals import create_empty_df

Tables = Mapping[str, DataFrame]

_VIOLATIONS_SCHEMA = "table_name string, row_id bigint, column_name string, rule string, bad_value string"


def find_rule_violations(
    df: DataFrame, table: Table, rule_kinds: Collection[str] | None = None
) -> DataFrame:
    """Find violations of the given kinds of column rules in a single scan. ``row_id`` is the first input column."""
    violation_exprs = [
        when(
            rule.broken_by(col(field.name)),
            struct(
                lit(field.name).alias("column_name"),
                lit(rule.kind).alias("rule"),
                col(field.name).cast("string").alias("bad_value"),
            ),
        )
        for field in table.fields
        for rule in field.rules
        if rule_kinds is None or rule.kind in rule_kinds
    ]
    if not violation_exprs:
        return create_empty_df(df.sparkSession, _VIOLATIONS_SCHEMA)
    row_id = col(df.columns[0]).cast("bigint").alias("row_id")
    exploded_df = df.select(row_id, explode(array(violation_exprs)).alias("found"))
    return exploded_df.filter(col("found").isNotNull()).select(
        lit(table.name).alias("table_name"), "row_id", "found.*"
    )


def _duplicates_for_key(df: DataFrame, table: Table, key: Unique) -> DataFrame:
    counts_df = df.groupBy(key.value().alias("value")).agg(
        count("*").alias("row_count"), F.min(table.id).alias("first_row_id")
    )
    return counts_df.filter(col("value").isNotNull() & (col("row_count") > 1)).select(
        lit(f"{table.name}.{key.column}").alias("key_name"),
        col("value").cast("string").alias("key_value"),
        "row_count",
        "first_row_id",
    )


def find_duplicate_keys(schema: Schema, tables: Tables) -> DataFrame:
    """Return each duplicate primary or unique key value with its row count and lowest row ID."""
    return union_all(
        _duplicates_for_key(tables[name], table, key)
        for name, table in schema.items()
        for key in table.keys
    )


def distinct_ids(parent_df: DataFrame, output_col: str) -> DataFrame:
    """Return the distinct values of the table's first column, aliased as ``output_col``."""
    return parent_df.select(col(parent_df.columns[0]).alias(output_col)).distinct()


def orphans(child_df: DataFrame, fk_col: str, parent_df: DataFrame) -> DataFrame:
    """Return child rows whose non-null foreign key has no matching parent ID."""
    return lookup_join(
        child_df.filter(col(fk_col).isNotNull()),
        distinct_ids(parent_df, fk_col),
        fk_col,
        "left_anti",
    )


def _filter_orphan_keys(keys: DataFrame) -> DataFrame:
    counts_df = keys.groupBy("missing_key").agg(
        count("*").alias("child_rows"), bool_or("of_parent").alias("known")
    )
    return counts_df.filter(~col("known"))


def find_orphan_keys(tables: Tables, child: str, fk: ForeignKey) -> DataFrame:
    """Return each non-null foreign key value missing from the parent table, with its child row count."""
    parent_df = tables[fk.parent]
    child_keys_df = tables[child].select(
        col(fk.column).alias("missing_key"), lit(False).alias("of_parent")
    )
    all_keys_df = child_keys_df.union(
        parent_df.select(parent_df.columns[0], lit(True))
    ).dropna()
    orphan_keys_df = reduce_by_key(all_keys_df, "missing_key", _filter_orphan_keys)
    return orphan_keys_df.select(
        lit(f"{child}.{fk.column}").alias("child_column"),
        col("missing_key").cast("bigint"),
        "child_rows",
    )


def find_foreign_key_violations(schema: Schema, tables: Tables) -> DataFrame:
    """Run :func:`find_orphan_keys` for every foreign key in the schema and union the results."""
    return union_all(
        find_orphan_keys(tables, name, fk)
        for name, table in schema.items()
        for fk in table.foreign_keys
    )


def audit(schema: Schema, tables: Tables) -> DataFrame:
    """Count the violating ``rows`` for each ``column`` and ``rule`` that has violations."""

    def select_audit_columns(
        df: DataFrame, column: Column, rule: Column, row_count: Column
    ) -> DataFrame:
        return df.select(
            column.alias("column"), rule.alias("rule"), row_count.alias("rows")
        )

    violations_df = union_all(
        find_rule_violations(tables[name], table) for name, table in schema.items()
    )
    audit_dfs = [
        select_audit_columns(
            violations_df,
            concat_ws(".", "table_name", "column_name"),
            col("rule"),
            lit(1),
        )
    ]
    if any(table.keys for table in schema.values()):
        audit_dfs.append(
            select_audit_columns(
                find_duplicate_keys(schema, tables),
                col("key_name"),
                lit("unique"),
                col("row_count"),
            )
        )
    if any(table.foreign_keys for table in schema.values()):
        orphan_keys_df = find_foreign_key_violations(schema, tables)
        audit_dfs.append(
            select_audit_columns(
                orphan_keys_df,
                col("child_column"),
                lit("foreign_key"),
                col("child_rows"),
            )
        )
    return (
        union_all(audit_dfs).groupBy("column", "rule").agg(F.sum("rows").alias("rows"))
    )
