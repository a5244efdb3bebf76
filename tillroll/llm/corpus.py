"""Readers for the document tables, and the key used to join results back to documents."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    struct,
    try_add,
    xxhash64,
)

from tillroll.operators.skew import lookup_join
from tillroll.sources.scratch import materialize, releasing_shuffles
from tillroll.sources.tables import get_table_path

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK = "item_id bigint, text string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus from ``data_dir``."""
    return spark.read.schema(DOCUMENTS).parquet(get_table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from the training data."""
    return spark.read.schema(BENCHMARK).parquet(get_table_path(data_dir, "benchmark"))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, name)


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key() -> Column:
    """Build the ``doc`` join key: the id plus a text hash that distinguishes rows with duplicate or null ids."""
    # Keys read from Parquet have nullable fields. Match that type to avoid a cast and an extra shuffle in joins.
    nullable_hash = try_add(xxhash64(sanitized_text()), lit(0))
    return struct(col("doc_id"), nullable_hash.alias("mark")).alias("doc")


def min_document_key() -> Column:
    """Return an aggregate expression for the ``doc`` key with the smallest id, sorting nulls last."""
    return F.min(struct(col("doc.doc_id").isNull(), "doc"))["doc"]


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Materialize an expensive result to shared storage and release its upstream shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


def most_frequent_words(counts_df: DataFrame, limit: int, min_uses: int = 1) -> list:
    """Return the top ``limit`` words from partial ``word``/``uses`` counts, by descending frequency and then by word.

    A plain top-k would send every partition's top rows to one task, so a frequency threshold is first derived from a
    histogram of the totals. The histogram has fewer than sqrt(2 * N) rows for a corpus of N words.
    """
    totals_df = checkpoint_to_storage(
        counts_df.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter(col("uses") >= min_uses)
    )
    histogram_df = totals_df.groupBy("uses").count()
    cumulative_df = histogram_df.withColumn(
        "words", F.sum("count").over(Window.orderBy(desc("uses")))
    )
    (threshold,) = (
        cumulative_df.filter(col("words") >= limit).agg(F.max("uses")).first()
    )
    frequent_df = totals_df.filter(col("uses") >= (threshold or 0))
    return (
        frequent_df.orderBy(desc("uses"), "word")
        .limit(limit)
        .toArrow()["word"]
        .to_pylist()
    )


def join_document_results(
    docs_df: DataFrame, results_df: DataFrame, *columns: Column
) -> DataFrame:
    """Left join documents to results on the ``doc`` key, returning ``doc_id``, the result columns and ``columns``."""
    keyed_df = docs_df.select(document_key(), *columns)
    joined_df = lookup_join(keyed_df, results_df, "doc", "left")
    return joined_df.select(
        "doc.doc_id", *results_df.drop("doc").columns, *keyed_df.columns[1:]
    )


def select_documents_by_key(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all columns of the documents whose ``doc`` key is in ``keys_df``, deduplicated by key."""
    deduplicated_df = docs_df.select(
        document_key(), struct("*").alias("row")
    ).dropDuplicates(["doc"])
    return deduplicated_df.join(keys_df.select("doc"), "doc", "left_semi").select(
        "row.*"
    )
