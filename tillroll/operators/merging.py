"""Warehouse tables with one row per key, updated incrementally by merging batches."""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    struct,
    substring_index,
    when,
)

from tillroll.operators.sizing import repartition_by_key, reduce_by_key, task_count
from tillroll.sources.warehouse import BatchId, Version, Warehouse

# Maximum rows per file in a merged table. A batch rewrites each affected file in full.
FILE_ROWS = 2_000_000

Reducer = Callable[[DataFrame], DataFrame]


def greatest_per_key(*keys: str, by: Sequence[str]) -> Reducer:
    """Return a reducer that keeps the greatest row per key, ordered by the ``by`` columns."""

    def keep_greatest(df: DataFrame) -> DataFrame:
        other_cols = [name for name in df.columns if name not in (*keys, *by)]
        greatest_df = df.groupBy(*keys).agg(
            F.max(struct(*by, *other_cols)).alias("winner")
        )
        return greatest_df.select(*keys, "winner.*").select(df.columns)

    return keep_greatest


def sum_per_key(*keys: str) -> Reducer:
    """Return a reducer that sums all non-key columns per key, preserving their types."""

    def sum_columns(df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in df.dtypes
            if name not in keys
        ]
        return df.groupBy(*keys).agg(*sums).select(df.columns)

    return sum_columns


def _range_index(key: Column, bounds: Sequence[int]) -> Column:
    """Count the ascending ``bounds`` that are less than or equal to ``key``, using binary search."""
    bounds_array = from_json(lit(json.dumps(bounds)), "array<bigint>")
    steps = lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def _deduplicate_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate a single-column DataFrame with a sort that a join can reuse, avoiding two hash tables."""
    (key,) = keys.columns
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return keys.withColumn("_copy", row_number).filter(col("_copy") == 1).drop("_copy")


@dataclass(frozen=True)
class MergedTable:
    """A warehouse table into which each batch is merged exactly once.

    ``fold`` reduces the rows of each key to one, and must give the same result however the rows are grouped.

    For a table that grows with the data, set ``sorted_by`` to a non-null integer key column. Its files then
    cover disjoint key ranges, and a batch reads and rewrites only the files whose ranges contain its keys. Up to
    ``max_pending`` batches are simply appended and merged on read, which makes small, frequent batches cheap.
    Without ``sorted_by``, every batch rewrites the whole table.
    """

    warehouse: Warehouse
    name: str
    schema: str
    fold: Reducer
    sorted_by: str | None = None
    max_pending: int = 0
    file_rows: int = FILE_ROWS

    def __post_init__(self) -> None:
        self.warehouse.ensure(self.name, self.schema)

    def merge(
        self,
        df: DataFrame,
        batch_id: BatchId,
        folded: bool = False,
        keys: DataFrame | None = None,
    ) -> None:
        """Atomically merge a batch and record its ID, skipping batches that are already committed.

        Set ``folded`` if ``df`` has one row per key, so it only needs reducing when combined with stored rows. Pass
        ``keys`` when the batch's ``sorted_by`` values are cheaper to read from an upstream DataFrame.
        """
        version = self.warehouse.version(self.name)
        if version.has(batch_id):
            return
        if not self.sorted_by:
            self.warehouse.replace(
                self.name, self.fold(self.read().unionByName(df)), batch_id
            )
        elif len(version.folders) < self.max_pending and version.sorted_files:
            self.warehouse.append(self.name, df, batch_id)
        else:
            pending_df = self.warehouse.scan(
                self.name, replace(version, sorted_files={})
            )
            incoming_keys = (df if keys is None else keys).select(self.sorted_by)
            pruned_version = self._pruned(
                version, pending_df.select(self.sorted_by).unionByName(incoming_keys)
            )
            retained_files = [
                file
                for file in version.sorted_files
                if file not in pruned_version.sorted_files
            ]
            merged_df = self.warehouse.scan(self.name, pruned_version).unionByName(df)
            if pruned_version.folders or pruned_version.sorted_files or not folded:
                merged_df = self.fold(merged_df)
            write = partial(
                self._write_sorted,
                merged_df,
                sorted(version.sorted_files[file][0] for file in retained_files),
            )
            self.warehouse.replace_sorted(self.name, write, retained_files, batch_id)

    def read(self) -> DataFrame:
        """Read the table with one row per key, merging any pending batches."""
        version = self.warehouse.version(self.name)
        return self._folded(self.warehouse.scan(self.name, version), version)

    def read_keys(
        self, keys: DataFrame, few_per_key: bool = False, one_join: bool = False
    ) -> DataFrame:
        """Read the rows whose ``sorted_by`` value occurs in ``keys``, pruning files by key range.

        Set ``few_per_key`` to skip deduplication when no value occurs often in ``keys``.
        ``one_join`` saves a join and a shuffle, but sorts all stored rows of a key in one task. Use it only for
        tables without hot keys.
        """
        version = self._pruned(self.warehouse.version(self.name), keys)
        if not version.folders and not version.sorted_files:
            return self.warehouse.scan(self.name, version)
        scan = self.warehouse.scan_unpartitioned if one_join else self.warehouse.scan
        stored_df = scan(self.name, version)
        key = self.sorted_by
        num_partitions = task_count(stored_df, keys)
        lookup_keys = keys.select(key)
        if not few_per_key:
            lookup_keys = reduce_by_key(
                lookup_keys, key, _deduplicate_keys, num_partitions
            )
        # The join inherits the keys' partitioning, so its output is only reshuffled after a broadcast join.
        matched_df = stored_df.join(
            repartition_by_key(lookup_keys, key, num_partitions), key, "left_semi"
        )
        return self._folded(
            repartition_by_key(matched_df, key, num_partitions), version
        )

    def _folded(self, df: DataFrame, version: Version) -> DataFrame:
        return self.fold(df) if self.sorted_by and version.folders else df

    def _pruned(self, version: Version, keys: DataFrame) -> Version:
        """Return ``version`` without the sorted files whose key range contains none of ``keys``."""
        if not version.sorted_files:
            return version
        # Bucket the keys at every file boundary, so each bucket is entirely inside or outside a file's range.
        bounds = sorted(
            {
                bound
                for low, high in version.sorted_files.values()
                for bound in (low, high + 1)
            }
            - {1 << 63}
        )
        buckets = keys.groupBy(_range_index(col(self.sorted_by), bounds)).agg(
            F.min(self.sorted_by).alias("key")
        )
        bucket_min_keys = sorted(row.key for row in buckets.dropna().collect())
        matching_files = {
            file: (low, high)
            for file, (low, high) in version.sorted_files.items()
            if bisect_left(bucket_min_keys, low) < bisect_right(bucket_min_keys, high)
        }
        return replace(version, sorted_files=matching_files)

    def _write_sorted(
        self, df: DataFrame, retained_min_keys: Sequence[int], folder: str
    ) -> dict[str, tuple[int, int]]:
        """Write key-sorted files that do not overlap any retained file, and return each new file's key range."""
        key = col(self.sorted_by)
        partitioned_df = df.repartitionByRange(key).withColumn(
            "gap", _range_index(key, retained_min_keys)
        )
        writer = partitioned_df.sortWithinPartitions("gap", key).write.option(
            "maxRecordsPerFile", self.file_rows
        )
        writer.parquet(folder, partitionBy="gap")
        written_df = self.warehouse.spark.read.schema(df.schema).parquet(folder)
        key_ranges = written_df.groupBy(
            substring_index("_metadata.file_path", "/", -2)
        ).agg(F.min(key), F.max(key))
        return {file: (low, high) for file, low, high in key_ranges.collect()}
