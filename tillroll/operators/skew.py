"""Skew-resistant joins using hot key detection and salting."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillroll.sources.scratch import materialize

# Approximate row count at which a key is considered hot. Sampling affects only partitioning, never results.
HOT_KEY_ROWS = 2_000
SAMPLE_FRACTION = 0.01
# Any key beyond this limit has under 0.5 percent of the rows and is left to adaptive query execution.
MAX_HOT_KEYS = 200

_SALT = "_salt"


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes without running a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def _collect_frequent_keys(sample: DataFrame, key: Column) -> list:
    counts = sample.groupBy(key).agg(count("*").alias("_rows"))
    frequent = counts.filter(col("_rows") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
    return [
        value
        for value, _ in frequent.orderBy(desc("_rows")).limit(MAX_HOT_KEYS).collect()
    ]


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Estimate a column's most frequent values, including null, from a sample. Runs a Spark job."""
    return _collect_frequent_keys(
        rows.select(key).sample(SAMPLE_FRACTION, seed=0), col(key)
    )


def find_hot_key_hashes(
    rows: DataFrame,
    key: str,
    derive_key: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> list[int]:
    """Return the ``xxhash64`` of each hot key, so keys of any type and size share one representation.

    If the key column is expensive to compute, pass ``derive_key`` to compute it on the sampled rows only.
    """
    return _collect_frequent_keys(
        derive_key(rows.sample(SAMPLE_FRACTION, seed=0)), xxhash64(key)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    sample_from: DataFrame | None = None,
    hot: list[int] | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table of any size that has few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise each hot key's rows are salted with their
    source partition id, and its lookup rows are replicated for every salt value. This salt also spreads
    identical rows and is stable across retries. Pass ``sample_from`` when hot keys are cheaper to detect on a
    DataFrame upstream of ``rows``, or ``hot`` to reuse the result of :func:`find_hot_key_hashes`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how!r} join would return the copies of lookup rows")
    lookup_cols = (
        [name for name in lookup.columns if name != key]
        if how in ("inner", "left")
        else []
    )
    # Equal keys of different types, such as int and bigint, hash differently.
    typed_key = col(key).try_cast(rows.schema[key].dataType.simpleString())
    if hot is None and not fits_broadcast(lookup):
        hot = find_hot_key_hashes(
            (rows if sample_from is None else sample_from).select(typed_key.alias(key)),
            key,
        )
    if not hot or fits_broadcast(lookup):
        return rows.join(lookup, key, how).select(*rows.columns, *lookup_cols)

    num_salts = get_shuffle_partitions(rows.sparkSession)
    is_hot = xxhash64(typed_key).isin(hot)
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    joined = rows.withColumn(_SALT, salt).join(
        lookup.withColumn(_SALT, exploded_salts), [key, _SALT], how
    )
    return joined.select(*rows.columns, *lookup_cols)


def filter_by_keys(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """Semi-join or anti-join against a key set that is likely much smaller than the optimizer estimates.

    Materializing the keys gives Spark their actual size. If they can be broadcast, ``rows`` is not shuffled.
    """
    distinct_keys = keys.select(key).distinct()
    return lookup_join(
        rows,
        distinct_keys if fits_broadcast(distinct_keys) else materialize(distinct_keys),
        key,
        how,
    )
