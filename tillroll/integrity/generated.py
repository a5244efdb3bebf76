"""Generated column values: sequential IDs, defaults and last-modified timestamps."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, struct

from tillroll.functions.dates import job_timestamp
from tillroll.functions.money import null_to_zero
from tillroll.integrity.schema import NOW, Table
from tillroll.operators.changes import update_where
from tillroll.operators.ranking import Ordering, add_row_number
from tillroll.operators.skew import lookup_join
from tillroll.sources.scratch import materialize


def assign_ids(
    df: DataFrame, order_by: Ordering, id_col: str, existing_ids_df: DataFrame
) -> DataFrame:
    """Assign sequential IDs in order, starting after the maximum of the single-column ``existing_ids_df``, or at 1."""
    (existing_id_col,) = existing_ids_df.columns
    return add_row_number(
        df,
        order_by,
        id_col,
        start=existing_ids_df.agg(null_to_zero(F.max(existing_id_col)) + 1).scalar(),
    )


def apply_defaults(
    df: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Add missing table columns with their default values. Explicit nulls are preserved."""
    return df.withColumns(
        {
            field.name: (
                job_timestamp(now) if field.default is NOW else lit(field.default)
            ).cast(field.type)
            for field in table.fields
            if field.name not in df.columns
        }
    )


def get_changed_rows(
    existing_df: DataFrame,
    updates_df: DataFrame,
    table: Table,
    now: datetime | None = None,
) -> DataFrame:
    """Return only the rows that ``updates_df`` changes, with their new values and last-modified timestamps.

    ``updates_df`` has one row per ID, containing the ID and any other table columns. Comparison is null-safe.
    """
    update_cols = [name for name in updates_df.columns if name != table.id]
    new_values = col("_new")
    joined_df = existing_df.join(
        updates_df.select(table.id, struct(update_cols).alias("_new")), table.id
    )
    timestamps = {
        field.name: job_timestamp(now) for field in table.fields if field.stamped
    }
    changed_df = joined_df.filter(new_values != struct(update_cols)).withColumns(
        timestamps | {name: new_values[name] for name in update_cols}
    )
    return changed_df.select(existing_df.columns)


def apply_edits(
    existing_df: DataFrame,
    edits_df: DataFrame,
    table: Table,
    columns: Sequence[str],
    timestamp_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Apply a log of edits in ``timestamp_col`` order, each of which overwrites ``columns`` in one row.

    A row's last-modified timestamp comes from the last edit that changed it. To avoid scanning a row's
    edits in a single task, that edit is identified as the first one after all edits that differ from the
    final state. Duplicate edits and edits to unknown IDs have no effect.
    """
    id_col = table.id
    state = struct(*columns)
    sort_key = struct(timestamp_col, tiebreak_col)
    log_df = edits_df.filter(col(id_col).isNotNull()).select(
        id_col, state.alias("state"), sort_key.alias("turn")
    )
    recency_rank = row_number().over(Window.partitionBy(id_col).orderBy(desc("turn")))
    last_two_states_df = materialize(
        log_df.groupBy(id_col, "state")
        .agg(F.max("turn").alias("turn"))
        .withColumn("recency", recency_rank)
        .filter(col("recency") <= 2)
    )
    final_state_df = last_two_states_df.filter(col("recency") == 1).select(
        id_col, col("state").alias("_final")
    )
    superseded_df = last_two_states_df.filter(col("recency") == 2).select(
        id_col, col("turn").alias("until")
    )
    last_change_df = (
        lookup_join(log_df.select(id_col, "turn"), superseded_df, id_col, "left")
        .filter(col("until").isNull() | (col("turn") > col("until")))
        .groupBy(id_col)
        .agg(
            F.min(f"turn.{timestamp_col}").alias("_settled_at"),
            (count("until") > 0).alias("_varied"),
        )
    )
    has_changed = col("_varied") | (col("_final") != state)
    new_values = {name: col("_final")[name] for name in columns}
    timestamps = {
        field.name: col("_settled_at") for field in table.fields if field.stamped
    }
    joined_df = existing_df.join(
        final_state_df.join(last_change_df, id_col), id_col, "left"
    )
    return update_where(joined_df, has_changed, new_values | timestamps).select(
        existing_df.columns
    )
