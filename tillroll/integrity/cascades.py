"""Cascade deletes and ID updates through foreign keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    least,
    lit,
    struct,
    when,
)

from tillroll.functions.money import null_to_zero
from tillroll.integrity.checks import Tables
from tillroll.integrity.schema import (
    ForeignKey,
    Schema,
    get_referencing_keys,
    dependency_levels,
)
from tillroll.operators.changes import delete_where
from tillroll.operators.profiling import union_all
from tillroll.operators.skew import lookup_join
from tillroll.sources.scratch import materialize
from tillroll.steps import run_concurrently


@dataclass(frozen=True)
class DeletePlan:
    """The effects of a delete, keyed by table name. Unaffected tables are omitted.

    ``outcomes`` has a ``row_id`` and an ``outcome`` for every affected ID. The outcome is 'deleted'; 'blocked'
    for a requested row that cannot be deleted; 'blocking' for a dependent row referenced by a non-cascading
    foreign key; or 'kept' for a dependent row that is retained because its root row is blocked.
    """

    outcomes: dict[str, DataFrame]
    remaining: dict[str, DataFrame]
    blocking_rows: dict[str, DataFrame]


def plan_delete(
    schema: Schema, tables: Tables, table_name: str, condition: Column
) -> DeletePlan:
    """Plan a cascading delete of the matching rows in a single table. See :func:`plan_deletes`."""
    return plan_deletes(schema, tables, {table_name: condition})


def plan_deletes(
    schema: Schema, tables: Tables, conditions: Mapping[str, Column]
) -> DeletePlan:
    """Plan an independent cascading delete for each row that matches its table's condition.

    If a non-cascading foreign key references any row in a cascade, the root row and all its dependents are retained.
    All deletes are evaluated against the current table state. Tables are returned in dependency order, parents first.
    """
    spark = tables[next(iter(conditions))].sparkSession
    affected_ids: dict[str, DataFrame] = {}
    blocking_refs: dict[tuple[str, ForeignKey], DataFrame] = {}
    for table in (table for level in dependency_levels(schema) for table in level):
        row_id = col(table.id).alias("row_id")
        candidate_dfs = []
        for fk in (fk for fk in table.foreign_keys if fk.parent in affected_ids):
            child_df = lookup_join(
                tables[table.name],
                affected_ids[fk.parent].toDF(fk.column, "root"),
                fk.column,
            )
            if fk.cascade:
                candidate_dfs.append(child_df.select(row_id, "root"))
            else:
                blocking_refs[table.name, fk] = child_df
        if table.name in conditions:
            root = _table_and_id(lit(table.name), table.id).alias("root")
            candidate_dfs.append(
                tables[table.name].filter(conditions[table.name]).select(row_id, root)
            )
        if candidate_dfs:
            affected_ids[table.name] = materialize(union_all(candidate_dfs).distinct())

    blockers = _materialize_results(spark, blocking_refs)
    blocked_roots_df = union_all(
        df.select("root")
        for df in [next(iter(affected_ids.values())).limit(0), *blockers.values()]
    )
    outcomes = {}
    for name, ids_df in affected_ids.items():
        restricted_dfs = [
            df.select(fk.column).toDF("row_id")
            for (_, fk), df in blockers.items()
            if fk.parent == name
        ]
        outcomes[name] = _delete_outcomes(
            name, ids_df, blocked_roots_df, restricted_dfs
        )
    outcomes = _materialize_results(spark, outcomes)

    blocking_rows = {
        name: union_all(
            df.drop("root") for (child, _), df in blockers.items() if child == name
        )
        for name, _ in blockers
    }
    return DeletePlan(
        outcomes, _remaining_rows(schema, tables, conditions, outcomes), blocking_rows
    )


def _materialize_results(spark: SparkSession, results: dict) -> dict:
    materialized_dfs = run_concurrently(
        spark, *(partial(materialize, df) for df in results.values())
    )
    return dict(zip(results, materialized_dfs, strict=True))


def _delete_outcomes(
    name: str,
    affected_df: DataFrame,
    blocked_roots_df: DataFrame,
    restricted_dfs: list[DataFrame],
) -> DataFrame:
    """Return each affected row's outcome. A row is deleted if at least one of its root rows is not blocked."""
    flagged_df = lookup_join(
        affected_df,
        blocked_roots_df.distinct().withColumn("blocked", lit(True)),
        "root",
        "left",
    )
    status_df = flagged_df.groupBy("row_id").agg(
        bool_or(col("blocked").isNull()).alias("deleted"),
        bool_or(col("root.table_name") == name).alias("asked"),
    )
    outcome = when(col("deleted"), "deleted").when(col("asked"), "blocked")
    if restricted_dfs:
        status_df = status_df.join(
            union_all(restricted_dfs).distinct().withColumn("held", lit(True)),
            "row_id",
            "left",
        )
        outcome = outcome.when(col("held"), "blocking")
    return status_df.select("row_id", outcome.otherwise("kept").alias("outcome"))


def _remaining_rows(
    schema: Schema,
    tables: Tables,
    conditions: Mapping[str, Column],
    outcomes: dict[str, DataFrame],
) -> dict[str, DataFrame]:
    def get_ids_by_outcome(name: str, outcome: str, column: str) -> DataFrame:
        return (
            outcomes[name]
            .filter(col("outcome") == outcome)
            .select(col("row_id").alias(column))
        )

    remaining = {}
    for name in outcomes:
        df, id_col = tables[name], schema[name].id
        if name in conditions:
            blocked_df = lookup_join(
                df.filter(conditions[name]),
                get_ids_by_outcome(name, "blocked", id_col),
                id_col,
                "left_semi",
            )
            df = delete_where(df, conditions[name]).unionByName(blocked_df)
        for fk in (
            fk
            for fk in schema[name].foreign_keys
            if fk.cascade and fk.parent in outcomes
        ):
            deleted_ids_df = get_ids_by_outcome(fk.parent, "deleted", fk.column)
            df = lookup_join(
                df, deleted_ids_df, fk.column, "left_anti", sample_from=tables[name]
            )
        remaining[name] = df
    return remaining


def find_id_collisions(
    schema: Schema, tables: Tables, parent: str, id_map_df: DataFrame
) -> DataFrame:
    """Return the IDs that invalidate an ``old_id`` to ``new_id`` mapping: null, duplicated or already in use.

    An ID counts as in use even if only an orphan row references it, since reusing it would give that row a parent.
    """
    id_columns = [
        (parent, schema[parent].id),
        *((t.name, fk.column) for t, fk in get_referencing_keys(schema, parent)),
    ]
    used_ids_df = (
        union_all(
            tables[name].select(col(column).alias("id")) for name, column in id_columns
        )
        .dropna()
        .distinct()
    )
    new_ids_df = id_map_df.select(col("new_id").alias("id")).unionByName(used_ids_df)
    old_ids_df = id_map_df.select(col("old_id").alias("id"))
    counts_df = union_all(df.groupBy("id").count() for df in (new_ids_df, old_ids_df))
    return counts_df.filter((col("count") > 1) | col("id").isNull()).select("id")


def _referencing_columns(
    schema: Schema, parent: str, cascade: bool
) -> list[tuple[str, str]]:
    return [
        (table.name, fk.column)
        for table, fk in get_referencing_keys(schema, parent)
        if fk.cascade == cascade
    ]


def _out_of_range(schema: Schema, parent: str, new_id: Column) -> Column:
    """Check whether a new ID is null or violates the type or rules of the parent ID or a cascading foreign key."""
    is_invalid = new_id.isNull()
    for name, column in [
        (parent, schema[parent].id),
        *_referencing_columns(schema, parent, cascade=True),
    ]:
        (field,) = (field for field in schema[name].fields if field.name == column)
        is_invalid |= new_id.try_cast(field.type).isNull()
        for rule in field.rules:
            is_invalid |= rule.broken_by(new_id)
    return is_invalid


def _table_and_id(table_name: Column, id_col: str) -> Column:
    return struct(
        table_name.alias("table_name"), col(id_col).cast("bigint").alias("id")
    )


def _count_id_references(
    schema: Schema, tables: Tables, parents: Sequence[str]
) -> DataFrame:
    """Count each ID's rows (``own``) and its cascading (``following``) and non-cascading (``blocking``) references."""
    roles = ("own", "following", "blocking")
    reference_dfs = []
    for parent in parents:
        role_columns = (
            [(parent, schema[parent].id)],
            _referencing_columns(schema, parent, True),
            _referencing_columns(schema, parent, False),
        )
        reference_dfs += [
            tables[name].select(
                _table_and_id(lit(parent), column).alias("key"), lit(role).alias("role")
            )
            for role, columns in zip(roles, role_columns, strict=True)
            for name, column in columns
        ]
    count_exprs = [count_if(col("role") == role).alias(role) for role in roles]
    return (
        union_all(reference_dfs)
        .filter(col("key.id").isNotNull())
        .groupBy("key")
        .agg(*count_exprs)
    )


def validate_id_changes(
    schema: Schema,
    tables: Tables,
    requests_df: DataFrame,
    allowed_tables: Sequence[str],
) -> DataFrame:
    """Deduplicate ``(change_id, table_name, old_id, new_id)`` requests and add ``outcome`` and ``child_rows``.

    The first matching outcome applies: 'unknown' (table or old ID not found); 'range' (invalid new ID); 'taken'
    (new ID in use); 'conflict' (an earlier request has the same old or new ID); 'blocked' (referenced by a
    non-cascading foreign key); or 'changed'. All requests are validated against the current table state, so the
    accepted ones can be applied together.
    """
    ref_counts_df = materialize(_count_id_references(schema, tables, allowed_tables))
    join_keys = {
        side: _table_and_id(col("table_name"), f"{side}_id") for side in ("old", "new")
    }
    enriched_df = keyed_df = materialize(requests_df.distinct().withColumns(join_keys))
    for side, counts_df in {
        "old": ref_counts_df,
        "new": ref_counts_df.select("key", col("own").alias("holding")),
    }.items():
        first_requests_df = keyed_df.groupBy(side).agg(
            F.min("change_id").alias(f"first_{side}")
        )
        lookup_df = first_requests_df.join(
            counts_df.withColumnRenamed("key", side), side, "left"
        )
        enriched_df = lookup_join(enriched_df, lookup_df, side, sample_from=keyed_df)

    range_checks = [
        when(col("table_name") == name, _out_of_range(schema, name, col("new_id")))
        for name in allowed_tables
    ]
    outcome = (
        when(null_to_zero("own") == 0, "unknown")
        .when(coalesce(*range_checks), "range")
        .when(col("holding") > 0, "taken")
        .when(col("change_id") > least("first_old", "first_new"), "conflict")
        .when(col("blocking") > 0, "blocked")
        .otherwise("changed")
    )
    child_row_count = when(outcome == "changed", col("following")).otherwise(0)
    return enriched_df.select(
        *requests_df.columns,
        outcome.alias("outcome"),
        child_row_count.alias("child_rows"),
    )


def cascading_parents(schema: Schema) -> list[str]:
    """Return the names of tables referenced by at least one cascading foreign key."""
    return [name for name in schema if _referencing_columns(schema, name, cascade=True)]


def change_ids(
    schema: Schema, tables: Tables, parent: str, id_map_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the parent table and its cascading child tables with each ``old_id`` remapped to its ``new_id``."""
    updated_tables = {}
    for name, column in [
        (parent, schema[parent].id),
        *_referencing_columns(schema, parent, cascade=True),
    ]:
        updated_tables[name] = remap_ids(
            updated_tables.get(name, tables[name]), column, id_map_df
        )
    return updated_tables


def remap_ids(df: DataFrame, column: str, id_map_df: DataFrame) -> DataFrame:
    """Replace each ``old_id`` in ``column`` with its ``new_id``, leaving unmapped values unchanged."""
    joined_df = lookup_join(
        df, id_map_df.select(col("old_id").alias(column), "new_id"), column, "left"
    )
    return joined_df.withColumn(
        column, coalesce("new_id", column).cast(df.schema[column].dataType)
    ).drop("new_id")
