"""Exact deduplication using block ids, with no false positives from hash collisions.

Texts are split into fixed-size blocks. Sorting groups equal blocks, and each distinct block gets an id from its
position in the sort order. Adjacent ids are then paired and the pairs assigned ids in the same way, until each text
is reduced to one id. Two texts finish with the same id in the same round only if they are byte-for-byte equal.
See Karp, Miller and Rosenberg, "Rapid identification of repeated patterns in strings, trees and arrays", 1972.

The texts are shuffled once. Each later round processes half as many rows, each holding a few integers. Hashes are
only used to partition blocks, never to test them for equality.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from tillroll.llm.corpus import (
    document_key,
    min_document_key,
    select_documents_by_key,
    join_document_results,
    checkpoint_to_storage,
    sanitized_text,
)
from tillroll.operators.skew import (
    find_hot_key_hashes,
    lookup_join,
    get_shuffle_partitions,
)
from tillroll.sources.scratch import materialize

BLOCK_BYTES = 1024


def normalized_text() -> Column:
    """Return the text with each run of ASCII whitespace collapsed to a single space."""
    return regexp_replace(sanitized_text(), r"[\t-\r ](?:[\t-\r ]+|(?<! ))", " ")


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode texts into blocks with ``value``, index ``place`` and max index ``last``. Empty texts get one block."""
    texts = docs.select(
        document_key(), normalized_text().cast("binary").alias("content")
    )
    last_index = floor(greatest(length("content") - 1, lit(0)) / block_bytes).cast(
        "int"
    )
    exploded = texts.withColumn("last", last_index).withColumn(
        "place", explode(sequence(lit(0), "last"))
    )
    block = substring("content", col("place") * block_bytes + 1, lit(block_bytes))
    return exploded.select("doc", "last", "place", block.alias("value"))


def _pairs(value_ids: DataFrame) -> DataFrame:
    """Pair up adjacent ids within each document. A trailing unpaired id gets a null right half."""
    halves = [
        F.max(when(col("place") % 2 == side, col("name"))).alias(f"half_{side}")
        for side in (0, 1)
    ]
    pair_indices = [shiftright(column, 1).alias(column) for column in ("last", "place")]
    return value_ids.groupBy("doc", *pair_indices).agg(struct(*halves).alias("value"))


def _assign_value_ids(values: DataFrame, hot: list[int]) -> DataFrame:
    """Replace ``value`` with an id column, ``name``, that two rows share if and only if their values are equal.

    An id combines the partition id with the value's first position in the sorted partition. Hot values are salted
    across partitions to avoid skew, then resolved to the minimum of their per-partition ids.
    """
    is_hot = xxhash64("value").isin(hot)
    salt = when(
        is_hot, spark_partition_id() % get_shuffle_partitions(values.sparkSession)
    ).otherwise(-1)
    # Spark would optimize a constant salt out of the window but not the repartition, causing an extra shuffle.
    keys = ["value", "salt"] if hot else ["value"]
    sorted_values = (
        values.withColumn("salt", salt).repartition(*keys).sortWithinPartitions(*keys)
    )
    ranked = sorted_values.withColumn("rank", monotonically_increasing_id())
    ranked = ranked.withColumn("name", F.min("rank").over(Window.partitionBy(*keys)))
    salted_value = when((col("salt") >= 0) & (col("rank") == col("name")), col("value"))
    value_ids = materialize(
        ranked.select("doc", "last", "place", "name", salted_value.alias("split_value"))
    )
    if not hot:
        return value_ids.drop("split_value")

    # Small enough to broadcast: at most one row per hot value and shuffle partition.
    id_mapping = value_ids.filter(col("split_value").isNotNull()).select(
        "name", F.min("name").over(Window.partitionBy("split_value")).alias("agreed")
    )
    joined = value_ids.drop("split_value").join(broadcast(id_mapping), "name", "left")
    return joined.select(
        "doc", "last", "place", coalesce("agreed", "name").alias("name")
    )


def _compute_content_ids(blocks: DataFrame, has_hot_keys: bool) -> DataFrame:
    """Return each ``doc`` with its content id, ``identity``: the round that reduced it to one id, and that id.

    A pair is never more frequent than its blocks, so hot key detection only runs on pairs if a block was hot.
    """
    value_ids, finished = blocks, []
    for round_number in count():
        content_id = struct(lit(round_number).alias("round"), "name").alias("identity")
        finished.append(value_ids.filter(col("last") == 0).select("doc", content_id))
        remaining = value_ids.filter(col("last") > 0)
        if remaining.isEmpty():
            break
        pairs = _pairs(remaining)
        value_ids = _assign_value_ids(
            pairs, find_hot_key_hashes(pairs, "value") if has_hot_keys else []
        )
    return reduce(DataFrame.union, finished).distinct()


def _verdicts(docs: DataFrame, block_bytes: int) -> DataFrame:
    if block_bytes < 1:
        raise ValueError("a block holds at least one byte")
    hot_hashes = find_hot_key_hashes(
        docs, "value", lambda sample: _split_into_blocks(sample, block_bytes)
    )
    blocks = _assign_value_ids(_split_into_blocks(docs, block_bytes), hot_hashes)
    row_counts = (
        blocks.filter(col("place") == 0).groupBy("doc").agg(F.count("*").alias("rows"))
    )
    content_ids = checkpoint_to_storage(
        _compute_content_ids(blocks, bool(hot_hashes)).join(row_counts, "doc")
    )
    groups = content_ids.groupBy("identity").agg(
        min_document_key().alias("keeper"), F.sum("rows").alias("group_size")
    )
    return lookup_join(content_ids, groups, "identity").select(
        "doc",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("doc") == col("keeper")).alias("kept"),
    )


def find_exact_duplicates(
    docs: DataFrame, *columns: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and any extra ``columns`` for each row of ``docs``.

    Texts are compared after collapsing whitespace; null and empty texts form one group. The document with the
    smallest id is kept (nulls last), with ties broken by the lower hash of the raw text.
    Duplicate rows all count toward ``group_size`` and get the same result. Texts are never truncated.
    Other columns are ignored, and empty input returns an empty result.
    """
    return join_document_results(docs, _verdicts(docs, block_bytes), *columns)


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate by text, keeping exactly one unchanged row per group: the one with the smallest id."""
    return select_documents_by_key(docs, _verdicts(docs, block_bytes).filter("kept"))
