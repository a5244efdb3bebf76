"""Convert raw documents to token IDs: language filtering, exact and near deduplication, decontamination and BPE.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last return
the retained rows with all their columns. Every stage processes texts of any length without truncation, accepts null
IDs, ignores extra columns regardless of their names, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tillroll.llm import bpe, decontamination, exact_dedup, language_id, near_dedup
from tillroll.llm.corpus import (
    read_benchmark,
    read_documents,
    checkpoint_to_storage,
    tokenizer_file,
)
from tillroll.llm.reports import BYTE_TOKENIZER


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labels, and drop texts with no letters or an ambiguous language.

    Null and empty texts are dropped. Unlabelled rows are classified like any other, and duplicate rows get the
    same result. If no row has a label, every text containing a letter is kept.
    """
    return language_id.filter_by_language(docs, language_id.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the document with the smallest ID in each group.

    Null and empty texts form one group. Null IDs sort last, and duplicate rows are reduced to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates.

    Null and blank texts match no other text and are kept. Null IDs sort last, and duplicate rows are reduced to one.
    """
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in the data directory.

    Texts that are null or have no words are kept, and benchmark items that are null or have no words match nothing.
    Duplicate rows get the same result.
    """
    return decontamination.drop_contaminated(
        docs, decontamination.index_benchmark(read_benchmark(spark, sf_dir))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, token ``ids``, and the ``text`` decoded from those tokens.

    Null and empty texts produce no token IDs. Every row is encoded, including duplicates.
    """
    lexicon = bpe.compile_lexicon(docs, tokenizer_file(BYTE_TOKENIZER))
    decoded = bpe.round_trip(docs, lexicon)
    return decoded.select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids", "text"
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory, checkpointing to Parquet between stages."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
