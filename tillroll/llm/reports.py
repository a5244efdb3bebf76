"""Reports that run each text operator on ``documents`` and return one row of counts and digests per document."""

import hashlib
from collections.abc import Sequence
from functools import cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from tillroll.llm import (
    bpe,
    decontamination,
    exact_dedup,
    kneser_ney,
    language_id,
    near_dedup,
    passage_dedup,
    secret_scan,
    token_counts,
    token_files,
)
from tillroll.llm.corpus import read_benchmark, read_documents, tokenizer_file
from tillroll.llm.merges import Merges
from tillroll.llm.ragged import Ragged

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


@cache
def _decimal_strings(count: int) -> Ragged:
    return Ragged.of_lists([b"%d," % number for number in range(count)], np.uint8)


def _compute_digests(lexicon: bpe.Lexicon, ids: Ragged) -> Sequence:
    id_strings = (
        _decimal_strings(lexicon.tokenizer.part(Merges).size)
        .to_binary()
        .take(ids.values)
    )
    id_digests = [
        hashlib.sha256(row[:-1]).hexdigest()
        for row in Ragged.of_bytes(id_strings).joined(ids.offsets)
    ]
    return (
        ids.lengths,
        id_digests,
        [hashlib.sha256(text.encode()).hexdigest() for text in lexicon.decode(ids)],
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte-level BPE token count and the digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    lexicon = bpe.compile_lexicon(docs, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return bpe.map_encoded(docs, lexicon, partial(_compute_digests, lexicon), schema)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the document retained from each group of exact duplicates, and a digest of each normalized text."""
    digest = sha2(exact_dedup.normalized_text(), 256).alias("text_sha256")
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir), digest)


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = kneser_ney.ORDER
) -> DataFrame:
    """Report each document's log probability and perplexity under a model trained on six of seven folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = kneser_ney.train(docs.filter(~held_out), order)
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return kneser_ney.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write the corpus as bit-packed token files, and read back each document's offset, length and checksum."""
    tokenizer = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    token_dir = token_files.write_token_files(
        read_documents(spark, data_dir), tokenizer, end_id, output_dir
    )
    tokens_df = token_files.read_token_files(spark, token_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_copies(spark: SparkSession, data_dir: str, percent: int = 75) -> DataFrame:
    """Report each document's near-duplicate cluster and whether the document is retained."""
    return near_dedup.find_near_duplicates(
        read_documents(spark, data_dir), near_dedup.Settings(percent)
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, percent: int = 75
) -> DataFrame:
    """Report each document's contamination flag, maximum similarity and matched items as ``id:first_word``."""
    index = decontamination.index_benchmark(
        read_benchmark(spark, data_dir), decontamination.Settings(percent)
    )
    match_labels = transform(
        "matches", lambda match: format_string("%s:%s", match.item_id, match.first_word)
    )
    return decontamination.find_contamination(
        read_documents(spark, data_dir), index
    ).select(
        "doc_id",
        "contaminated",
        size("matches").cast("bigint").alias("n_items"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        array_join(match_labels, ",").alias("items"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of two of three folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    predictions_df = language_id.identify_languages(
        docs, language_id.train(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = passage_dedup.MIN_BYTES
) -> DataFrame:
    """Report each document's duplicate byte and span counts, and a digest of its deduplicated text."""
    removed_bytes = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, span: acc + span.stop - span.start
    )
    return passage_dedup.remove_duplicate_passages(
        read_documents(spark, data_dir), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def token_budgets(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Report each document's token count, whether it exceeds ``limit``, and how many characters fit the limit."""
    tokenizer = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    return token_counts.fit_budget(
        read_documents(spark, data_dir), tokenizer, limit
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        col("characters").alias("chars_within_limit"),
    )


def document_secrets(
    spark: SparkSession, data_dir: str, min_cost: float = secret_scan.MIN_GUESSES_LOG10
) -> DataFrame:
    """Report each document's credential spans, match count per fixed pattern and maximum guess cost."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(
        read_documents(spark, data_dir), min_cost=min_cost
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        sha2(format_spans(filter_spans(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        array_max("spans.guesses_log10").alias("max_guesses_log10"),
    )


REPORTS = (
    document_languages,
    exact_copies,
    near_copies,
    repeated_passages,
    benchmark_contamination,
    document_secrets,
    language_model_scores,
    bpe_round_trip,
    token_budgets,
    packed_tokens,
)
