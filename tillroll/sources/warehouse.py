"""A job's output directory: named Parquet tables and text exports with atomic writes.

Each write goes to a new numbered subfolder of the table and is then published by a version pointer file::

    <root>/clean_orders/00000001-3f2a9c1e/part-*.parquet, _published.json
    <root>/clean_orders/00000002-b07d44a0/part-*.parquet            (incomplete write, ignored)
    <root>/clean_orders/_versions/1                                 (points to the first subfolder)

Readers use the latest version, so a table can be replaced by a query that reads from it, and a failure at any
point leaves the previous version intact. Files are never overwritten or deleted; storage administrators can
clean up the folders listed by :meth:`Warehouse.superseded`. Concurrent writes to a table are not supported.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillroll.sources.delimited import write_delimited
from tillroll.sources.files import HadoopFileSystem
from tillroll.sources.literals import to_struct_type, create_empty_df
from tillroll.sources.scratch import new_scratch_path
from tillroll.steps import run_concurrently

PUBLISH_MARKER_FILE = "_published.json"

log = logging.getLogger(__name__)

# A batch ID is either a name or a strictly increasing integer.
BatchId = str | int


@dataclass(frozen=True)
class Version:
    """Table metadata stored in a publish marker: the table's subfolders, individual files and committed batches."""

    number: int = 0
    schema: dict | None = None
    comment: str = ""
    folders: Sequence[str] = ()
    batches: Sequence[BatchId] = ()
    # For tables sorted by key, maps each file to its min and max key.
    sorted_files: Mapping[str, Sequence[int]] = field(default_factory=dict)

    def has(self, batch: BatchId | None) -> bool:
        """Return whether the batch has already been committed to the table."""
        if isinstance(batch, int):
            return any(
                isinstance(batch_id, int) and batch_id >= batch
                for batch_id in self.batches
            )
        return batch in self.batches

    def after(self, batch: BatchId | None, **changes: object) -> "Version":
        """Return the next version, keeping only the latest numeric batch ID so a stream's marker does not grow."""
        retained = [
            batch_id
            for batch_id in self.batches
            if not (isinstance(batch_id, int) and isinstance(batch, int))
        ]
        batches = retained if batch is None else [*retained, batch]
        return replace(self, number=self.number + 1, batches=batches, **changes)

    def next_folder(self) -> str:
        """Generate a unique folder name for the next write to avoid collisions with failed attempts."""
        return f"{self.number + 1:08d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Manages versioned tables under ``root``, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")
        self._files = HadoopFileSystem(spark)

    def version(self, name: str) -> Version:
        """Return the latest published version (version 0 if there is none) without listing directories."""

        def is_unpublished(number: int) -> bool:
            return not self._files.exists(self._path(name, f"_versions/{number}"))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unpublished
            )
            - 1
        )
        if not latest:
            return Version()
        folder = self._files.read_text(self._path(name, f"_versions/{latest}"))
        return Version(
            **json.loads(
                self._files.read_text(
                    self._path(name, f"{folder}/{PUBLISH_MARKER_FILE}")
                )
            )
        )

    def exists(self, name: str) -> bool:
        """Return whether the table has a published version."""
        return self.version(name).number > 0

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame."""
        return self.scan(name, self._published(name))

    def scan(self, name: str, version: Version) -> DataFrame:
        """Read the folders and files that belong to the given table version."""
        schema = StructType.fromJson(version.schema)
        if not version.folders and not version.sorted_files:
            return create_empty_df(self.spark, schema)
        # Only the first folder can be partitioned, and Spark cannot scan both layouts as one source.
        first_path, *other_paths = (
            self._path(name, subpath)
            for subpath in (*version.folders, *version.sorted_files)
        )
        df = self.spark.read.schema(schema).parquet(first_path)
        return (
            df.unionByName(self.spark.read.schema(schema).parquet(*other_paths))
            if other_paths
            else df
        )

    def scan_unpartitioned(self, name: str, version: Version) -> DataFrame:
        """Read a version made up of individual files or unpartitioned folders in a single scan.

        This avoids the union that :meth:`scan` can return, since Spark repeats a semi join for each union branch.
        """
        paths = (
            self._path(name, subpath)
            for subpath in (*version.folders, *version.sorted_files)
        )
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *paths
        )

    def register(self, name: str, view_name: str) -> DataFrame:
        """Register the table's current snapshot as a catalog view and return the view as a DataFrame."""
        version = self._published(name)
        dtypes = self.read(name).dtypes
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{column}`" for column, dtype in dtypes
        )
        queries = [f"SELECT {null_columns} WHERE false"]
        casts = ", ".join(f"CAST(`{column}` AS {dtype})" for column, dtype in dtypes)
        for path in (
            self._path(name, subpath)
            for subpath in (*version.folders, *version.sorted_files)
        ):
            if (
                self.spark.read.schema(StructType.fromJson(version.schema))
                .parquet(path)
                .inputFiles()
            ):
                queries.append(
                    f"SELECT {casts} FROM parquet.`{self._files.qualified(path).replace('`', '``')}`"
                )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS {' UNION ALL '.join(queries)}"
        )
        return self.spark.table(view_name)

    def declare(self, name: str, schema: StructType | str, comment: str = "") -> None:
        """Create an empty table with the given schema, replacing any existing table."""
        current = self.version(name)
        new_version = Version(
            current.number + 1, to_struct_type(schema).jsonValue(), comment
        )
        self._publish(name, current.next_folder(), new_version)

    def ensure(self, name: str, schema: StructType | str, comment: str = "") -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists(name):
            self.declare(name, schema, comment)

    def replace(
        self,
        name: str,
        df: DataFrame,
        batch: BatchId | None = None,
        partition_by: Sequence[str] = (),
        keep_batches: bool = False,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored table.

        If ``batch`` is given, ``df`` is the full table after applying that batch, and its ID is added to the
        batch history. Otherwise the history is reset, unless ``keep_batches`` is set.
        """
        current = self.version(name)
        folder = current.next_folder()
        df.write.parquet(
            self._path(name, folder), partitionBy=list(partition_by) or None
        )
        current = (
            replace(current, batches=())
            if batch is None and not keep_batches
            else current
        )
        new_version = current.after(
            batch, schema=df.schema.jsonValue(), folders=[folder], sorted_files={}
        )
        self._publish(name, folder, new_version)
        return self.scan(name, new_version)

    def replace_sifting(
        self, name: str, df: DataFrame, condition: Column, columns: Sequence[str]
    ) -> DataFrame:
        """In one write, replace the table with ``columns`` of the rows matching ``condition``; return the rest."""
        current = replace(self.version(name), batches=())
        folder = current.next_folder()
        df.withColumn("wanted", condition.eqNullSafe(True)).write.parquet(
            self._path(name, folder), partitionBy="wanted"
        )
        matched_folder = f"{folder}/wanted=true"
        unmatched_folder = f"{folder}/wanted=false"
        for subpath in (matched_folder, unmatched_folder):
            self._files.make_folder(self._path(name, subpath))
        schema = df.select(*columns).schema.jsonValue()
        self._publish(
            name,
            folder,
            current.after(
                None, schema=schema, folders=[matched_folder], sorted_files={}
            ),
        )
        return self.spark.read.schema(df.schema).parquet(
            self._path(name, unmatched_folder)
        )

    def rewrite(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to the table and replace its contents with the result."""
        return self.replace(name, transform(self.read(name)))

    def replace_where(self, name: str, df: DataFrame, condition: Column) -> DataFrame:
        """Replace the rows matching ``condition`` with ``df``, creating the table if it does not exist."""
        if not self.exists(name):
            return self.replace(name, df)
        return self.rewrite(
            name,
            lambda existing_df: existing_df.filter(
                ~condition.eqNullSafe(True)
            ).unionByName(df),
        )

    def append(self, name: str, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows to the table, matching columns by name. Idempotent when ``batch`` is given."""
        current = self._published(name)
        if current.has(batch):
            return
        folder = current.next_folder()
        typed_df = df.select(
            [col(f.name).cast(f.dataType) for f in StructType.fromJson(current.schema)]
        )
        typed_df.write.parquet(self._path(name, folder))
        self._publish(
            name, folder, current.after(batch, folders=[*current.folders, folder])
        )

    def replace_sorted(
        self,
        name: str,
        write: Callable[[str], Mapping[str, Sequence[int]]],
        retained: Sequence[str],
        batch: BatchId,
    ) -> None:
        """Publish a version made up of the ``retained`` sorted files and those ``write`` creates in a new folder."""
        current = self._published(name)
        folder = current.next_folder()
        new_files = {
            f"{folder}/{file}": key_range
            for file, key_range in write(self._path(name, folder)).items()
        }
        files = {file: current.sorted_files[file] for file in retained} | new_files
        self._publish(
            name, folder, current.after(batch, folders=[], sorted_files=files)
        )

    def export(self, name: str, df: DataFrame) -> str:
        """Publish ``df`` as delimited text with a header and return the output directory."""
        location = f"exports/{name}"
        current = self.version(location)
        folder = current.next_folder()
        write_delimited(df, self._path(location, folder))
        self._publish(
            location,
            folder,
            Version(current.number + 1, df.schema.jsonValue(), folders=[folder]),
        )
        return self._path(location, folder)

    def export_all(self, **reports: DataFrame) -> None:
        """Export several DataFrames concurrently, using each keyword as the export name."""
        run_concurrently(
            self.spark,
            *(partial(self.export, name, df) for name, df in reports.items()),
        )

    def exported(self, name: str) -> str:
        """Return the directory of the latest published export with this name."""
        location = f"exports/{name}"
        return self._path(location, self._published(location).folders[0])

    def superseded(self, name: str) -> list[str]:
        """List the folders from earlier versions and failed writes that the table no longer references."""
        version = self._published(name)
        in_use = {
            subpath.split("/")[0]
            for subpath in (*version.folders, *version.sorted_files)
        }
        folders = self._files.names(self._path(name, "[0-9]*-*"))
        older_folders = (
            folder for folder in folders if int(folder.split("-")[0]) < version.number
        )
        return [
            self._path(name, folder) for folder in older_folders if folder not in in_use
        ]

    def _path(self, name: str, subpath: str) -> str:
        return f"{self.root}/{name}/{subpath}"

    def _published(self, name: str) -> Version:
        version = self.version(name)
        if not version.number:
            raise LookupError(f"nothing named {name!r} is published under {self.root}")
        return version

    def _publish(self, name: str, folder: str, version: Version) -> None:
        self._files.write_text(
            f"{self._path(name, folder)}/{PUBLISH_MARKER_FILE}",
            json.dumps(asdict(version)),
        )
        self._files.write_text(self._path(name, f"_versions/{version.number}"), folder)
        log.info("published %s", self._path(name, folder))
