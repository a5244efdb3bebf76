"""Jobs that load and update the travel agency's tables."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, replace, substring_index

from tillroll import milestones
from tillroll.integrity import cascades, checks, generated
from tillroll.integrity.admission import BROKEN_RULE_COLUMN
from tillroll.integrity.database import ID_CHANGES, Database
from tillroll.integrity.edits import apply_validated_edits, is_rejected, validate_edits
from tillroll.integrity.schema import Field, Rule, get_referencing_keys, build_schema
from tillroll.integrity.travel_schema import (
    BOOKINGS_SCHEMA,
    PERSONAL_COLUMNS,
    TRAVEL_SCHEMA,
    TRAVELLERS,
)
from tillroll.operators import changes, profiling, travel
from tillroll.operators.skew import lookup_join
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import fingerprint, read_table, read_tables
from tillroll.sources.travel import read_travel_tables
from tillroll.sources.warehouse import Warehouse
from tillroll.steps import run_concurrently, expect_equal, expect_empty


def _is_enforced_on_load(field: Field, rule: Rule) -> bool:
    """Return whether a rule applies on load. Length, range and email format are left to the data quality checks."""
    return rule.kind in ("required", "enum") or (field.name, rule.kind) == (
        "phone",
        "pattern",
    )


LOAD_SCHEMA = build_schema(
    *(table.keeping_rules(_is_enforced_on_load) for table in BOOKINGS_SCHEMA.values())
)

_RENUMBERED_TABLES = cascades.cascading_parents(TRAVEL_SCHEMA)
_RENUMBERED_FOREIGN_KEYS = [
    child
    for parent in _RENUMBERED_TABLES
    for child in get_referencing_keys(TRAVEL_SCHEMA, parent)
]
# Tables that support id changes, plus the child tables whose foreign keys cascade or restrict those changes.
RENUMBERING_SCHEMA = build_schema(
    *(
        TRAVEL_SCHEMA[name]
        for name in (
            *_RENUMBERED_TABLES,
            "tickets",
            "group_members",
            "country_airports",
            "transfers",
        )
    )
)


def travel_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and load travellers, hotels, tickets and statuses, and return row counts per table."""
    database = Database(Warehouse(spark, output_dir), LOAD_SCHEMA)
    source_tables = read_tables(spark, data_dir, *LOAD_SCHEMA)
    database.create()
    database.load(source_tables)
    expect_empty(
        "orphans in the loaded tables",
        checks.find_foreign_key_violations(LOAD_SCHEMA, database),
    )
    counts = {
        name: profiling.row_counts(
            offered=df, accepted=database[name], rejected=database.rejected(name)
        )
        for name, df in source_tables.items()
    }
    return profiling.union_tables(counts)


def enforce_travel_schema(
    warehouse: Warehouse,
    initial_tables: Mapping[str, DataFrame],
    edits_df: DataFrame,
    id_changes_df: DataFrame,
    deletes_df: DataFrame,
    now: datetime | None = None,
) -> DataFrame:
    """Create all 22 travel tables and apply batches of changes with every constraint enforced.

    In order: load ``initial_tables``, insert the sign-ups in ``edits_df``, validate the remaining edits as
    updates, apply the deletes, then apply the id changes. Returns ``row_count`` per operation,
    table and outcome.
    """
    database = Database(warehouse, TRAVEL_SCHEMA, now)
    journal_dfs = []

    def record_outcomes(
        operation: str, table: str | Column, df: DataFrame, outcome: Column
    ) -> None:
        columns = {
            "operation": lit(operation),
            "table_name": lit(table),
            "outcome": outcome,
        }
        journal_dfs.append(df.withColumns(columns).select(*columns))

    insert_outcome = coalesce(BROKEN_RULE_COLUMN, lit("accepted"))
    outcome = col("outcome")
    database.create()
    for table, validated_df in database.load(initial_tables).items():
        record_outcomes("load", table, validated_df, insert_outcome)
    record_outcomes(
        "insert",
        "travellers",
        database.insert("travellers", travel.get_sign_ups(edits_df), travel.EDIT_ORDER),
        insert_outcome,
    )
    record_outcomes(
        "update",
        "travellers",
        database.update("travellers", travel.get_updates(edits_df), travel.EDIT_ORDER),
        outcome,
    )

    requests_df = deletes_df.select("table_name", "row_id").distinct()
    is_known_table = col("table_name").isin(*TRAVEL_SCHEMA)
    record_outcomes(
        "delete",
        col("table_name"),
        changes.delete_where(requests_df, is_known_table),
        lit("unknown"),
    )
    table_names = (
        requests_df.filter(is_known_table).select("table_name").distinct().collect()
    )
    ids_to_delete = {
        name: requests_df.filter(col("table_name") == name).select("row_id")
        for (name,) in table_names
    }
    for table, ids_df in ids_to_delete.items():
        unmatched_df = ids_df.join(
            checks.distinct_ids(database[table], "row_id"), "row_id", "left_anti"
        )
        record_outcomes("delete", table, unmatched_df, lit("unknown"))
    for table, outcomes_df in (
        database.delete_ids(ids_to_delete).outcomes.items() if ids_to_delete else ()
    ):
        record_outcomes("delete", table, outcomes_df, outcome)

    record_outcomes(
        "change_ids",
        col("table_name"),
        database.change_ids(id_changes_df, "first"),
        outcome,
    )
    return (
        profiling.union_all(journal_dfs)
        .groupBy("operation", "table_name", "outcome")
        .agg(count("*").alias("row_count"))
    )


def travel_schema_enforcement_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = milestones.TRAVEL_AS_OF,
) -> DataFrame:
    """Validate and load all 22 travel tables, then apply the incoming edits, deletes and id changes."""
    batches = read_tables(
        spark, data_dir, "traveller_edits", "travel_id_changes", "travel_deletes"
    )
    warehouse = Warehouse(spark, output_dir)
    journal_df = enforce_travel_schema(
        warehouse, read_travel_tables(spark, data_dir), *batches.values(), now
    )
    return warehouse.replace("journal", journal_df)


def travel_id_change_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate id change requests against the raw travel tables, cascade the changes and publish the tables.

    Rerunning with the same input files and output directory resumes an interrupted run.
    """
    warehouse = Warehouse(spark, output_dir)
    source_tables = read_travel_tables(spark, data_dir)
    database = Database(warehouse, RENUMBERING_SCHEMA)
    input_names = (
        "travel_id_changes",
        "travel_lookups",
        "travel_links",
        "travellers",
        "hotels",
        "tickets",
    )
    batch_id = " ".join(
        run_concurrently(
            spark,
            *(partial(fingerprint, spark, data_dir, name) for name in input_names),
        )
    )
    if not warehouse.version(ID_CHANGES).has(batch_id):
        database.adopt(source_tables)
    requests_df = read_table(spark, data_dir, "travel_id_changes")
    outcomes_df = database.change_ids(requests_df, batch_id, _RENUMBERED_TABLES)

    # Photos do not restrict tour id changes. Cascade the new ids to them to avoid orphaned rows.
    tour_changes_df = outcomes_df.filter("table_name = 'tours' AND outcome = 'changed'")
    photos_df = warehouse.replace(
        "tour_photos",
        cascades.remap_ids(source_tables["tour_photos"], "id_tour", tour_changes_df),
    )
    updated_tables = source_tables | dict(database) | {"tour_photos": photos_df}
    orphans_before_df, orphans_after_df = (
        profiling.union_all(
            checks.find_orphan_keys(tables, table.name, key)
            for table, key in _RENUMBERED_FOREIGN_KEYS
        )
        for tables in (source_tables, updated_tables)
    )
    expect_empty(
        "orphans that the new ids left", orphans_after_df.subtract(orphans_before_df)
    )
    warehouse.export(
        "id_change_counts", outcomes_df.groupBy("table_name", "outcome").count()
    )
    return outcomes_df.select("change_id", "table_name", "outcome", "child_rows")


def traveller_edit_screening_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate traveller updates against the schema, apply the accepted ones and record each outcome.

    Publishes ``travellers``, ``refused_edits`` and ``edit_journal``, and exports the counts per outcome.
    """
    warehouse = Warehouse(spark, output_dir)
    tables = read_travel_tables(spark, data_dir)
    updates_df = travel.get_updates(read_table(spark, data_dir, "traveller_edits"))
    validated_df = materialize(
        validate_edits(
            tables["travellers"], updates_df, TRAVELLERS, tables, travel.EDIT_ORDER
        )
    )
    merged_df = apply_validated_edits(
        tables["travellers"],
        validated_df,
        TRAVELLERS,
        travel.EDIT_ORDER,
        col("edited_at"),
    )
    outcome_type = replace(
        substring_index("outcome", ":", -1), lit("foreign_key"), lit("reference")
    )
    violated_rule = col("outcome").alias(BROKEN_RULE_COLUMN)
    rejected_df = validated_df.filter(is_rejected()).select(
        *updates_df.columns, outcome_type.alias("outcome"), violated_rule
    )
    travellers_df, _, distinct_edit_count = run_concurrently(
        spark,
        lambda: warehouse.replace("travellers", merged_df),
        lambda: warehouse.replace("refused_edits", rejected_df),
        updates_df.select("edit_id").distinct().count,
    )
    outcomes_df = validated_df.select(
        "edit_id", "traveller_id", outcome_type.alias("outcome")
    )
    timestamps_df = travellers_df.select("traveller_id", "updated_at")
    journal_df = warehouse.replace(
        "edit_journal", lookup_join(outcomes_df, timestamps_df, "traveller_id", "left")
    )
    expect_equal(
        "journalled against offered edits", journal_df.count(), distinct_edit_count
    )
    warehouse.export("edit_counts", journal_df.groupBy("outcome").count())
    return journal_df


def delete_channel_travellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, channel: int = 7
) -> DataFrame:
    """Delete an acquisition channel's travellers and cascade to their tickets, unless a status row restricts it.

    Publishes the remaining travellers and tickets and the blocking statuses, and returns each row's outcome.
    """
    warehouse = Warehouse(spark, output_dir)
    tables = read_tables(spark, data_dir, *BOOKINGS_SCHEMA)
    delete_plan = cascades.plan_delete(
        BOOKINGS_SCHEMA,
        tables,
        "travellers",
        col("user_acquisition_channel") == channel,
    )
    outputs = delete_plan.remaining | {
        f"blocking_{name}": df for name, df in delete_plan.blocking_rows.items()
    }
    run_concurrently(
        spark, *(partial(warehouse.replace, name, df) for name, df in outputs.items())
    )
    return profiling.union_tables(delete_plan.outcomes)


def traveller_registration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = milestones.TRAVEL_AS_OF,
) -> DataFrame:
    """Append sign-ups to a warehouse copy of the travellers table, with sequential ids and default values."""
    warehouse = Warehouse(spark, output_dir)
    existing_df = warehouse.replace(
        "travellers", read_table(spark, data_dir, "travellers")
    )
    sign_ups_df = travel.assign_traveller_ids(
        read_table(spark, data_dir, "traveller_edits"), existing_df
    )
    registered_df = generated.apply_defaults(sign_ups_df, TRAVELLERS, now)
    warehouse.append("travellers", registered_df)
    return registered_df.select(
        "traveller_id",
        "edit_id",
        "firstname",
        "phone",
        "email",
        "created_at",
        "updated_at",
    )


def traveller_edit_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge edits into a warehouse copy of the travellers table, setting ``updated_at`` only when values change."""
    warehouse = Warehouse(spark, output_dir)
    existing_df = warehouse.replace(
        "travellers", read_table(spark, data_dir, "travellers")
    )
    edits_df = read_table(spark, data_dir, "traveller_edits")

    def merge_edits(travellers_df: DataFrame) -> DataFrame:
        return generated.apply_edits(
            travellers_df, edits_df, TRAVELLERS, PERSONAL_COLUMNS, *travel.EDIT_ORDER
        )

    merged_df, _ = run_concurrently(
        spark,
        lambda: warehouse.rewrite("travellers", merge_edits),
        lambda: warehouse.replace(
            "edits_of_unknown_travellers",
            checks.orphans(edits_df, "traveller_id", existing_df),
        ),
    )
    return merged_df
