"""Shared classes for streaming jobs that read input directories and commit each micro-batch exactly once.

Spark's checkpoint tracks the files in each batch so that an interrupted batch can be retried. Every table
records its last committed batch, which makes retries idempotent. Watermarks are not used, so late data is
never dropped.
"""

from abc import ABC, abstractmethod
from contextlib import nullcontext
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.operators.merging import Reducer, MergedTable, greatest_per_key
from tillroll.session import STATE_STORE_SETTINGS
from tillroll.sources.scratch import held
from tillroll.sources.tables import read_tables, stream_table
from tillroll.sources.warehouse import Warehouse

# Number of batches appended to a table as deltas before the affected files are compacted.
MAX_PENDING_BATCHES = 16
# Approximate micro-batch size per input when processing a backlog.
BATCH_BYTES = 64 << 30


class UpsertTable:
    """A table with upsert semantics: for each key, the row from the latest batch replaces the previous one."""

    def __init__(self, warehouse: Warehouse, name: str, schema: str, *keys: str):
        reducer = greatest_per_key(*keys, by=["batch_no"])
        self._table = MergedTable(
            warehouse,
            name,
            f"{schema}, batch_no bigint",
            reducer,
            keys[0],
            MAX_PENDING_BATCHES,
        )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch containing one row per key, skipping it if it is already committed."""
        self._table.merge(
            batch_df.withColumn("batch_no", lit(batch_id).cast("bigint")), batch_id
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._table.read().drop("batch_no")

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the latest rows whose first key column matches a value in ``keys``."""
        return self._table.read_keys(keys).drop("batch_no")


class IncrementalJob(ABC):
    """Base class for jobs that stream the tables in ``inputs`` and incrementally update a result in a warehouse."""

    name: ClassVar[str]
    inputs: ClassVar[tuple[str, ...]]
    # Static lookup tables, passed to the constructor after the warehouse.
    lookups: ClassVar[tuple[str, ...]] = ()

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @classmethod
    def on_tables(cls, warehouse: Warehouse, data_dir: str) -> Self:
        """Create the job with default settings, loading its lookup tables from ``data_dir``."""
        return cls(
            warehouse, *read_tables(warehouse.spark, data_dir, *cls.lookups).values()
        )

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, given one streaming DataFrame per input."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the output sink for the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data committed so far."""

    def start(
        self, data_dir: str, batch_bytes: int = BATCH_BYTES, **trigger: object
    ) -> StreamingQuery:
        """Start streaming from the input directories under ``data_dir``, resuming from any existing checkpoint."""
        spark = self.warehouse.spark
        for key, default in STATE_STORE_SETTINGS.items():
            spark.conf.set(key, spark.conf.get(key, default))
        streams = (
            stream_table(spark, data_dir, name, batch_bytes) for name in self.inputs
        )
        writer = self.sink(self.transform(*streams).writeStream)
        writer = writer.option(
            "checkpointLocation", f"{self.warehouse.root}/checkpoints/{self.name}"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, data_dir: str, batch_bytes: int = BATCH_BYTES) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(data_dir, batch_bytes, availableNow=True).awaitTermination()


class IncrementalMergeJob(IncrementalJob):
    """Base class for jobs that merge each micro-batch into warehouse tables."""

    # Whether :meth:`transform` aggregates in Spark's state store and emits the groups that changed.
    stateful: ClassVar[bool] = False

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the job's tables. Must be idempotent because a batch may be retried."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode("update" if self.stateful else "append").foreachBatch(
            self._take
        )

    def merged_table(
        self, name: str, schema: str, reducer: Reducer, sorted_by: str
    ) -> MergedTable:
        """Return a key-sorted table in the job's warehouse, for data too large to scan or rewrite on every batch."""
        return MergedTable(
            self.warehouse, name, schema, reducer, sorted_by, MAX_PENDING_BATCHES
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # Reading a stateful batch commits its state, so it must be fully consumed exactly once, even on a retry.
        with held(batch_df) if self.stateful else nullcontext(batch_df) as df:
            self.store(df, batch_id)
