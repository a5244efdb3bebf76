"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tillroll-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back, in their own session unless ``spark`` is given.

    The copy survives executor loss, keeps nondeterministic values stable across retries, and gives the optimizer
    accurate size statistics.
    """
    spark = spark or rows.sparkSession
    scratch_path = new_scratch_path(spark, "rows")
    rows.write.parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes.

    Otherwise the ContextCleaner waits for the next garbage collection, which may be up to 30 minutes later, and a
    job that shuffles a large table several times keeps every copy on disk.
    """
    with setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        yield


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` on the executors and unpersist on exit. Lost partitions are recomputed."""
    cached_df = rows.persist()
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()
