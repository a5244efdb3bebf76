"""Warehouse tables with schema constraints enforced on write."""

from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType

from tillroll.functions.dates import job_timestamp
from tillroll.integrity import cascades, checks, edits
from tillroll.integrity.admission import BROKEN_RULE_COLUMN, validate_rows
from tillroll.integrity.generated import apply_defaults, assign_ids
from tillroll.integrity.schema import Schema, Table, dependency_levels
from tillroll.operators.ranking import Ordering
from tillroll.operators.skew import lookup_join
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Warehouse
from tillroll.steps import run_concurrently

ID_CHANGES = "id_changes"
ID_CHANGES_SCHEMA = "change_id bigint, table_name string, old_id bigint, new_id bigint, outcome string, child_rows bigint, batch string"


class Database(Mapping[str, DataFrame]):
    """Applies batch inserts, updates and deletes. ``database[name]`` returns a table's current rows.

    Invalid rows are quarantined in ``<name>_rejected`` with the rule they violate, and the rest of the batch
    is applied. ``now`` overrides the current time for defaults and last-modified timestamps.
    """

    def __init__(
        self, warehouse: Warehouse, schema: Schema, now: datetime | None = None
    ):
        self.warehouse = warehouse
        self.schema = schema
        self.now = now

    def __getitem__(self, name: str) -> DataFrame:
        return self.warehouse.read(self.schema[name].name)

    def __iter__(self) -> Iterator[str]:
        return iter(self.schema)

    def __len__(self) -> int:
        return len(self.schema)

    def create(self) -> None:
        """Create an empty table and quarantine table for each definition, replacing any existing ones."""
        run_concurrently(
            self.warehouse.spark,
            *(partial(self._declare, table) for table in self.schema.values()),
        )
        self.warehouse.declare(ID_CHANGES, ID_CHANGES_SCHEMA)

    def adopt(self, tables: Mapping[str, DataFrame]) -> None:
        """Write all tables without validation, replacing any existing ones."""
        self.warehouse.declare(ID_CHANGES, ID_CHANGES_SCHEMA)
        run_concurrently(
            self.warehouse.spark,
            *(partial(self.warehouse.replace, name, tables[name]) for name in self),
        )

    def rejected(self, name: str) -> DataFrame:
        """Return a table's quarantined rows, each with its ``broken_rule``."""
        return self.warehouse.read(f"{name}_rejected")

    def insert(self, name: str, df: DataFrame, order: Ordering = ()) -> DataFrame:
        """Insert a batch and return it with a ``broken_rule`` column, which is null for accepted rows.

        Missing columns are filled with their defaults, and auto-increment IDs are assigned in ``order``.
        """
        table = self.schema[name]
        if table.numbered and table.id not in df.columns:
            df = assign_ids(
                df, order or df.columns, table.id, self[name].select(table.id)
            )
        validated_df = self._screen(
            table, apply_defaults(df, table, self.now).select(table.columns)
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.append(
                name, validated_df.filter(col(BROKEN_RULE_COLUMN).isNull())
            ),
            lambda: self._quarantine(name, validated_df),
        )
        return validated_df

    def load(self, batches: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run :meth:`insert` on several tables in dependency order, loading independent tables concurrently."""
        validated_batches = {}
        for level in dependency_levels(self.schema):
            names = [table.name for table in level if table.name in batches]
            inserts = (partial(self.insert, name, batches[name]) for name in names)
            validated_batches.update(
                zip(
                    names, run_concurrently(self.warehouse.spark, *inserts), strict=True
                )
            )
        return validated_batches

    def update(
        self, name: str, updates_df: DataFrame, order: Sequence[str] = ()
    ) -> DataFrame:
        """Update rows by primary key and return each distinct update with its ``outcome``.

        Multiple updates to the same row are sequenced by the additional columns listed in ``order``.
        """
        table, existing_df = self.schema[name], self[name]
        if not table.primary:
            raise ValueError(f"{name} has no primary key to update by")
        validated_df = materialize(
            edits.validate_edits(existing_df, updates_df, table, self, order)
        )
        self._quarantine(
            name,
            validated_df.filter(edits.is_rejected()).withColumnRenamed(
                "outcome", BROKEN_RULE_COLUMN
            ),
        )
        self._replace(
            name,
            edits.apply_validated_edits(
                existing_df, validated_df, table, order, job_timestamp(self.now)
            ),
        )
        return validated_df

    def change_ids(
        self,
        requests_df: DataFrame,
        batch_id: str,
        allowed_tables: Sequence[str] | None = None,
    ) -> DataFrame:
        """Validate a batch of ID change requests, apply the accepted ones, and return each request's outcome.

        Outcomes are written to ``id_changes`` first, and each table records the batch ID when it is updated. If
        interrupted, repeat the same call to finish the batch before making any other change.
        """
        if not self.warehouse.version(ID_CHANGES).has(batch_id):
            validated_df = cascades.validate_id_changes(
                self.schema, self, requests_df, allowed_tables or list(self.schema)
            )
            self.warehouse.append(
                ID_CHANGES, validated_df.withColumn("batch", lit(batch_id)), batch_id
            )
        validated_df = (
            self.warehouse.read(ID_CHANGES)
            .filter(col("batch") == batch_id)
            .drop("batch")
        )

        accepted_df, updated_tables = (
            validated_df.filter(col("outcome") == "changed"),
            {},
        )
        for (parent,) in sorted(accepted_df.select("table_name").distinct().collect()):
            id_map_df = accepted_df.filter(col("table_name") == parent)
            updated_tables |= cascades.change_ids(
                self.schema, ChainMap(updated_tables, self), parent, id_map_df
            )
        pending = [
            name
            for name in updated_tables
            if not self.warehouse.version(name).has(batch_id)
        ]
        run_concurrently(
            self.warehouse.spark,
            *(
                partial(self._replace, name, updated_tables[name], batch_id)
                for name in pending
            ),
        )
        return validated_df

    def delete(self, name: str, condition: Column) -> cascades.DeletePlan:
        """Delete matching rows that are not blocked, child tables first so that an interruption leaves no orphans."""
        return self._delete(cascades.plan_delete(self.schema, self, name, condition))

    def delete_ids(self, ids_by_table: Mapping[str, DataFrame]) -> cascades.DeletePlan:
        """Delete from several tables at once, given a single-column DataFrame of IDs for each. See :meth:`delete`."""
        flagged_tables = {}
        for name, ids_df in ids_by_table.items():
            id_col = self.schema[name].id
            requested_df = (
                ids_df.toDF(id_col).distinct().withColumn("_asked", lit(True))
            )
            flagged_tables[name] = lookup_join(self[name], requested_df, id_col, "left")
        conditions = dict.fromkeys(ids_by_table, col("_asked"))
        return self._delete(
            cascades.plan_deletes(
                self.schema, ChainMap(flagged_tables, self), conditions
            )
        )

    def audit(self) -> DataFrame:
        """Report constraint violations in the stored data. The result is empty unless a write bypassed validation."""
        return checks.audit(self.schema, dict(self))

    def _declare(self, table: Table) -> None:
        self.warehouse.declare(table.name, table.struct(), table.comment)
        quarantine_schema = table.struct().add(BROKEN_RULE_COLUMN, StringType())
        self.warehouse.declare(
            f"{table.name}_rejected", quarantine_schema, f"Rows refused by {table.name}"
        )

    def _delete(self, plan: cascades.DeletePlan) -> cascades.DeletePlan:
        for level in reversed(list(dependency_levels(self.schema))):
            writes = [
                (t.name, plan.remaining[t.name])
                for t in level
                if t.name in plan.remaining
            ]
            run_concurrently(
                self.warehouse.spark,
                *(partial(self._replace, *write) for write in writes),
            )
        return plan

    def _screen(self, table: Table, df: DataFrame) -> DataFrame:
        existing_df = (
            self[table.name] if self.warehouse.version(table.name).folders else None
        )
        return materialize(validate_rows(df, table, self, existing_df))

    def _quarantine(self, name: str, validated_df: DataFrame) -> None:
        self.warehouse.append(
            f"{name}_rejected", validated_df.filter(col(BROKEN_RULE_COLUMN).isNotNull())
        )

    def _replace(self, name: str, df: DataFrame, batch_id: str | None = None) -> None:
        self.warehouse.replace(
            name, df.to(self.schema[name].struct()), batch_id, keep_batches=True
        )
