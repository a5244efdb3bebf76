"""Validate a log of edits with set-based operations, as if the edits were applied sequentially.

To avoid skew, no step collects all edits to one row, or all edits that set one unique value, in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exists,
    row_number,
    struct,
    when,
)

from tillroll.integrity.admission import BROKEN_RULE_COLUMN, validate_values
from tillroll.integrity.checks import Tables
from tillroll.integrity.schema import Table, Unique
from tillroll.operators.changes import update_from
from tillroll.operators.merging import greatest_per_key
from tillroll.operators.ranking import add_row_number
from tillroll.operators.skew import lookup_join
from tillroll.sources.scratch import materialize

APPLIED, UNCHANGED = "applied", "unchanged"
# An edit that violates several rules is rejected with the first matching kind in this list.
RULE_KINDS_BY_SEVERITY = ("required", "length", "pattern")


def _first_rows_per_key(
    existing_df: DataFrame, valid_edits_df: DataFrame, table: Table, key: Unique
) -> DataFrame:
    """Return the first two row IDs to use each key value, with their sort key (``turn``, null for existing rows)."""
    existing_keys_df = existing_df.select(key.value().alias("_value"), table.id)
    all_keys_df = valid_edits_df.select(
        key.value().alias("_value"), table.id, "_turn"
    ).unionByName(existing_keys_df, allowMissingColumns=True)
    earliest_df = (
        all_keys_df.dropna(subset="_value")
        .groupBy("_value", table.id)
        .agg(F.min(struct("_turn")).alias("first"))
    )
    ranked_df = earliest_df.withColumn(
        "rank", row_number().over(Window.partitionBy("_value").orderBy("first"))
    )
    candidate = struct(col(table.id).alias("id"), col("first._turn").alias("turn"))
    return (
        ranked_df.filter(col("rank") <= 2)
        .groupBy("_value")
        .agg(collect_list(candidate).alias("_claimants"))
    )


def validate_edits(
    existing_df: DataFrame,
    edits_df: DataFrame,
    table: Table,
    parents: Tables,
    order_by: Sequence[str],
) -> DataFrame:
    """Return the full resulting row for each distinct edit, with its ``order_by`` columns and ``outcome``.

    An edit contains a row ID, a subset of the table's other columns, and the ``order_by`` columns. The first matching
    outcome applies: '<id>:unknown'; a rule or foreign key violation, such as 'phone:pattern'; '<column>:unique', if
    another ID already has the value or requested it in an earlier edit with no such violation; 'unchanged', if the
    edit is a no-op; or 'applied'. A rejected edit does not roll back earlier edits.
    """
    edited_cols = [
        name for name in edits_df.columns if name in table.columns and name != table.id
    ]
    state = struct(*edited_cols)
    joined_df = lookup_join(
        edits_df.distinct(),
        existing_df.select(table.id, struct("*").alias("_old")),
        table.id,
        "left",
        edits_df,
    )
    joined_df = joined_df.withColumns(
        {
            name: col("_old")[name]
            for name in table.columns
            if name not in edits_df.columns
        }
    )
    checked_df = validate_values(
        joined_df.withColumn("_turn", struct(*order_by or [table.id])),
        table,
        parents,
        RULE_KINDS_BY_SEVERITY,
    )
    unknown_id_violation = when(col("_old").isNull(), f"{table.id}:unknown")
    validated_df = checked_df = materialize(
        checked_df.withColumn(
            BROKEN_RULE_COLUMN, coalesce(unknown_id_violation, BROKEN_RULE_COLUMN)
        )
    )

    def takes_precedence(candidate: Column) -> Column:
        return (candidate.id != col(table.id)) & (
            candidate.turn.isNull() | (candidate.turn < col("_turn"))
        )

    for key in table.unique:
        candidates_df = _first_rows_per_key(
            existing_df, checked_df.filter(col(BROKEN_RULE_COLUMN).isNull()), table, key
        )
        key_values_df = checked_df.select(key.value().alias("_value"))
        validated_df = lookup_join(
            validated_df.withColumn("_value", key.value()),
            candidates_df,
            "_value",
            "left",
            sample_from=key_values_df,
        )
        unique_violation = when(
            exists("_claimants", takes_precedence), f"{key.column}:unique"
        )
        validated_df = validated_df.withColumn(
            BROKEN_RULE_COLUMN, coalesce(BROKEN_RULE_COLUMN, unique_violation)
        ).drop("_value", "_claimants")

    is_accepted = col(BROKEN_RULE_COLUMN).isNull()
    numbered_df = add_row_number(
        validated_df, [is_accepted, table.id, "_turn", state], "_place"
    )
    previous_df = numbered_df.filter(is_accepted).select(
        table.id, (col("_place") + 1).alias("_place"), state.alias("_before")
    )
    previous_state = coalesce(
        "_before", struct(*(col("_old")[name].alias(name) for name in edited_cols))
    )
    outcome = coalesce(
        BROKEN_RULE_COLUMN, when(state == previous_state, UNCHANGED).otherwise(APPLIED)
    ).alias("outcome")
    return numbered_df.join(previous_df, [table.id, "_place"], "left").select(
        *table.columns, *order_by, outcome
    )


def is_rejected() -> Column:
    """Check whether a validated edit violated a constraint or referenced an unknown ID."""
    return ~col("outcome").isin(APPLIED, UNCHANGED)


def apply_validated_edits(
    existing_df: DataFrame,
    validated_df: DataFrame,
    table: Table,
    order_by: Sequence[str],
    updated_at: Column,
) -> DataFrame:
    """Update each row from its latest 'applied' edit, setting last-modified columns to that edit's ``updated_at``."""
    timestamps = {field.name: updated_at for field in table.fields if field.stamped}
    applied_df = validated_df.filter(col("outcome") == APPLIED).withColumns(timestamps)
    return update_from(
        existing_df,
        greatest_per_key(table.id, by=order_by)(applied_df).select(table.columns),
        table.id,
    )
