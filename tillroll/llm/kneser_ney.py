"""An n-gram language model with interpolated modified Kneser-Ney smoothing, for scoring documents by perplexity.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998. Nothing is pruned.

Training counts the words, then runs one shuffle per order, highest first. Each n-gram contributes to two entries of
the next lower order: its suffix's continuation count and its context's statistics. Rows are pre-aggregated before
every shuffle and partitioned by the hash of the whole n-gram, so frequent n-grams and contexts do not cause skew. The
task that aggregates a shard writes it to the shared folder as sorted hash arrays, which workers memory-map for
scoring. Only six numbers per order are collected to the driver.

Texts are tokenized on ASCII whitespace, with A to Z lowercased and an end token appended. A null or empty text is
just the end token. Start tokens pad the context of the first words. All out-of-vocabulary words share one id.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from tillroll.llm import array_files, packed_rows
from tillroll.llm.batches import (
    Batches,
    split_batches,
    column_ddl,
    iter_rows,
    map_batches,
    map_texts,
)
from tillroll.llm.corpus import checkpoint_to_storage, sanitized_text
from tillroll.llm.hash_arrays import TableSubset, HashArrays, with_table_subsets
from tillroll.llm.ragged import Ragged, slices_by_size, lengths_to_offsets, run_offsets
from tillroll.llm.words import hash_rows, split_on_whitespace
from tillroll.sources.scratch import releasing_shuffles

ORDER = 3
# Training tokens per shard, which bounds the memory used by one task.
SHARD_TOKENS = 1_000_000
# A trigram model takes about 6 bytes per training token, so this is roughly 24 GB in an executor's page cache.
MAX_MAPPED_TOKENS = 4_000_000_000
# Discounts for n-grams with counts 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_END_HASH = 0
_UNKNOWN_ID, _START_ID, _FIRST_WORD_ID = range(3)
_BATCH_BYTES = 6 << 20
_SCORING_BYTES = 3 << 20
_BLOCKS_SCHEMA = "shard int, block binary"
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
# Sums stored per lower-order n-gram: its own count, the total count of the n-grams it is the context of,
# and the number of distinct words that follow it with counts 1, 2 and 3+.
_NUM_SUMS = 5


@dataclass(frozen=True)
class Model:
    """A trained model: references to its lookup tables, lowest order first, and its global statistics."""

    vocabulary: HashArrays | TableSubset
    tables: tuple[HashArrays | TableSubset, ...]
    discounts: tuple[tuple[float, float, float], ...]
    empty_context: tuple[int, ...]
    train_tokens: int
    distinct_tokens: int


def _tokens(texts: pa.Array) -> Ragged:
    parts = [
        split_on_whitespace(texts[chunk]).hashes()
        for chunk in slices_by_size(Ragged.of_bytes(texts).lengths)
    ]
    words = Ragged.concatenate(parts)
    return Ragged(
        np.insert(words.values, words.offsets[1:], _END_HASH),
        lengths_to_offsets(words.lengths + 1),
    )


def _ids(vocabulary: HashArrays | TableSubset, texts: pa.Array) -> Ragged:
    tokens = _tokens(texts)
    (ids, _), indices = vocabulary.look_up(tokens.values)
    return Ragged(ids[indices], tokens.offsets)


def _pad_ids(ids: Ragged, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with start tokens. Return the padded ids and the positions of the original tokens."""
    padded = np.insert(ids.values, np.repeat(ids.starts, order - 1), _START_ID)
    return padded, np.flatnonzero(padded != _START_ID)


def _map_shards(blocks: DataFrame, num_shards: int, func: partial) -> DataFrame:
    """Call ``func(shard, blocks)`` in a separate task for every shard, including empty shards."""

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        rows = list(iter_rows(batches))
        for shard in {row["shard"] for row in rows}:
            yield from func(
                shard,
                [
                    row["block"]
                    for row in rows
                    if row["shard"] == shard and row["block"]
                ],
            )

    all_shards = blocks.sparkSession.range(num_shards, numPartitions=1).select(
        col("id").cast("int"), lit(b"")
    )
    return map_batches(
        blocks.union(all_shards).repartitionById(num_shards, "shard"),
        process_partition,
        _BLOCKS_SCHEMA,
    )


def _force_evaluation(df: DataFrame) -> None:
    with releasing_shuffles(df.sparkSession):
        df.write.format("noop").mode("append").save()


def _word_counts(batches: Batches) -> Iterator[Sequence]:
    for batch in split_batches(batches, 4 * _BATCH_BYTES):
        hashes, counts = np.unique(_tokens(batch["text"]).values, return_counts=True)
        yield hashes.view(np.int64), counts


def _partition_words(vocabulary: HashArrays, batches: Batches) -> Iterator[Sequence]:
    for batch in batches:
        hashes = batch["word"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        columns = np.stack([(hashes >> 1).view(np.int64), batch["uses"].to_numpy()])
        yield packed_rows.pack_by_shard(
            vocabulary.shard_of(hashes[order]), columns[:, order]
        )


def _write_words(vocabulary: HashArrays, shard: int, blocks: list[bytes]) -> Sequence:
    """Write a vocabulary shard. Frequent words get small ids, which pack into fewer bytes."""
    shifted_hashes, counts = packed_rows.unpack(blocks, 2)
    order = np.argsort(shifted_hashes)
    ranks = np.argsort(np.argsort(-counts[order], kind="stable"))
    values = np.stack(
        [ranks * vocabulary.shards + shard + _FIRST_WORD_ID, counts[order]]
    )
    vocabulary.write_shard(shard, shifted_hashes[order].view(np.uint64) << 1, values)
    return ()


def _sum_adjacent_ngrams(
    ngrams: np.ndarray, sums: np.ndarray, order: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Apply the permutation ``order`` and aggregate adjacent equal n-grams. Return their hashes, n-grams and sums."""
    hashes = hashes[order]
    run_starts = run_offsets(hashes)[:-1]
    totals = np.stack(
        [np.add.reduceat(column[order], run_starts, dtype=np.int64) for column in sums]
    )
    return hashes[run_starts], ngrams.take(order[run_starts], axis=1), totals


def _partition_ngrams(
    table: HashArrays, ngrams: np.ndarray, sums: np.ndarray
) -> Sequence:
    """Pre-aggregate n-grams and partition them by shard. Sorting by the first word makes blocks smaller."""
    hashes = hash_rows(ngrams)
    sort_keys = (
        table.shard_of(hashes) << 38
        | np.minimum(ngrams[0], 0x3FFFFF) << 16
        | hashes.view(np.int64) & 0xFFFF
    )
    hashes, ngrams, sums = _sum_adjacent_ngrams(
        ngrams, sums, np.argsort(sort_keys), hashes
    )
    return packed_rows.pack_by_shard(
        table.shard_of(hashes), np.concatenate([ngrams, sums])
    )


def _count_ngrams(
    vocabulary: HashArrays, table: HashArrays, order: int, batches: Batches
) -> Iterator[Sequence]:
    for batch in split_batches(batches, _BATCH_BYTES):
        padded, positions = _pad_ids(_ids(vocabulary, batch["text"]), order)
        ngrams = np.stack([padded[positions - lag] for lag in reversed(range(order))])
        yield _partition_ngrams(table, ngrams, np.ones((1, len(positions)), np.int8))


def _write_ngrams(
    tables: Sequence[HashArrays], shard: int, blocks: list[bytes]
) -> Iterator[Sequence]:
    """Aggregate and write one shard of ``tables[-1]``, then yield partial sums for the next lower order."""
    order = len(tables)
    ngrams, sums = np.split(
        packed_rows.unpack(blocks, order + tables[-1].width), [order]
    )
    hashes = hash_rows(ngrams)
    hashes, ngrams, sums = _sum_adjacent_ngrams(
        ngrams, sums, np.argsort(hashes), hashes
    )
    counts_of_counts = np.bincount(np.minimum(sums[0], 5), minlength=6)[1:]
    tables[-1].write_shard(
        shard, hashes, sums, summary=np.append(sums[0].sum(), counts_of_counts)
    )
    if order > 1:
        observed = np.flatnonzero(sums[0])
        ngrams = ngrams.take(observed, axis=1)
        counts = sums[0][observed]
        sums = np.zeros(
            (_NUM_SUMS, 2, len(observed)),
            np.min_scalar_type(-counts.max(initial=0) - 1),
        )
        sums[0, 0], sums[1:, 1] = 1, (counts, counts == 1, counts == 2, counts > 2)
        yield _partition_ngrams(
            tables[-2],
            np.hstack([ngrams[1:], ngrams[:-1]]),
            sums.reshape(_NUM_SUMS, -1),
        )


def _read_shard_summaries(
    tables: Sequence[HashArrays], batches: Batches
) -> Iterator[Sequence]:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        yield range(len(tables)), *np.stack(
            [table.note(shard, "summary") for table in tables], axis=1
        )


def estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, float, float]:
    """Estimate the three discounts for one order from the number of n-grams with counts 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def train(
    docs: DataFrame,
    order: int = ORDER,
    folder: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> Model:
    """Train a model on all n-grams in ``docs`` and write it to a new folder, by default in the scratch space."""
    if order < 1:
        raise ValueError("the order of a model is at least 1")
    spark = docs.sparkSession
    texts = docs.select(sanitized_text().alias("text"))
    folder = array_files.make_folder(spark, "language-model", folder)
    partial_counts = map_batches(texts, _word_counts, "word bigint, uses bigint")
    word_counts = checkpoint_to_storage(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    train_tokens, distinct_tokens = word_counts.agg(
        coalesce(F.sum("uses"), lit(0)), count("*")
    ).first()

    vocabulary = HashArrays(
        f"{folder}/words", 1 + distinct_tokens // shard_tokens, 2, stored_bits=64
    )
    word_blocks = map_batches(
        word_counts, partial(_partition_words, vocabulary), _BLOCKS_SCHEMA
    )
    _force_evaluation(
        _map_shards(word_blocks, vocabulary.shards, partial(_write_words, vocabulary))
    )

    num_shards = 1 + train_tokens // shard_tokens
    tables = tuple(
        HashArrays(f"{folder}/order{n}", num_shards, _NUM_SUMS if n < order else 1)
        for n in range(1, order + 1)
    )
    blocks = map_batches(
        texts, partial(_count_ngrams, vocabulary, tables[-1], order), _BLOCKS_SCHEMA
    )
    for n in range(order, 0, -1):
        blocks = _map_shards(blocks, num_shards, partial(_write_ngrams, tables[:n]))
    _force_evaluation(blocks)

    stat_columns = ("total", "once", "twice", "thrice", "four_times", "more")
    schema = ", ".join(f"{name} bigint" for name in ("order", *stat_columns))
    summaries = map_batches(
        spark.range(num_shards), partial(_read_shard_summaries, tables), schema
    )
    stats_by_order = [
        row[1:]
        for row in sorted(summaries.groupBy("order").sum(*stat_columns).collect())
    ]
    discounts = tuple(estimate_discounts(summary[1:5]) for summary in stats_by_order)
    empty_context = (*stats_by_order[0][:3], sum(stats_by_order[0][3:]))
    return Model(
        vocabulary, tables, discounts, empty_context, train_tokens, distinct_tokens
    )


def _context_weights(
    sums: np.ndarray, discounts: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's normalization factor and its backoff weight for the next lower order."""
    norm = 1 / np.maximum(sums[0], 1)
    discounted_mass = sum(
        discount * num_words
        for discount, num_words in zip(discounts, sums[1:], strict=True)
    )
    return norm, discounted_mass * norm + (sums[0] == 0)


def _ngram_hashes(padded: np.ndarray, n: int) -> np.ndarray:
    return hash_rows([np.roll(padded, lag) for lag in reversed(range(n))])


def token_probabilities(model: Model, ids: Ragged) -> np.ndarray:
    """Return each token's probability given its context, interpolating order by order from a uniform distribution."""
    padded, positions = _pad_ids(ids, len(model.tables))
    probabilities = np.full(len(positions), 1 / (model.distinct_tokens + 1))
    context_sums = np.array(model.empty_context)[:, None]
    contexts = np.zeros(len(positions), np.intp)
    for n, (table, discounts) in enumerate(
        zip(model.tables, model.discounts, strict=True), start=1
    ):
        sums, indices = table.look_up(_ngram_hashes(padded, n))
        discounted = sums[0] - np.array([0, *discounts])[np.minimum(sums[0], 3)]
        norm, backoff = _context_weights(context_sums, discounts)
        probabilities = (
            discounted[indices[positions]] * norm[contexts]
            + backoff[contexts] * probabilities
        )
        context_sums = sums[1:]
        contexts = indices[positions - 1]
    return probabilities


def _scores(model: Model, texts: pa.Array) -> Sequence:
    tokens = _tokens(texts)
    (ids, counts), indices = model.vocabulary.look_up(tokens.values)
    unigram_log_probs = np.log10(
        (counts + 1) / (model.train_tokens + model.distinct_tokens + 1)
    )
    log_probs = np.log10(
        token_probabilities(model, Ragged(ids[indices], tokens.offsets))
    )
    token_metrics = ((counts > 0)[indices], unigram_log_probs[indices], log_probs)
    return tokens.lengths, *(
        Ragged(values, tokens.offsets).sums() for values in token_metrics
    )


def _score_distributed(docs: DataFrame, model: Model) -> DataFrame:
    """Score texts in bundles, fetching only the model entries each bundle needs: first words, then n-grams."""
    order = len(model.tables)

    def build_bundles(batches: Batches) -> Iterator[Sequence]:
        return (
            [[column.to_pylist()] for column in batch.columns]
            for batch in split_batches(batches)
        )

    def get_texts(row: dict) -> pa.Array:
        return pa.array(row["texts"], pa.string())

    def get_ngram_hashes(row: dict) -> list[np.ndarray]:
        padded, _ = _pad_ids(
            _ids(TableSubset(model.vocabulary, row["words"]), get_texts(row)), order
        )
        return [_ngram_hashes(padded, n) for n in range(1, order + 1)]

    def score_bundles(batches: Batches) -> Iterator[Sequence]:
        for row in iter_rows(batches):
            tables = tuple(TableSubset(table, row["ngrams"]) for table in model.tables)
            model_subset = replace(
                model,
                vocabulary=TableSubset(model.vocabulary, row["words"]),
                tables=tables,
            )
            yield row["doc_ids"], *_scores(model_subset, get_texts(row))

    texts = docs.select("doc_id", sanitized_text().alias("text"))
    bundles = map_batches(
        texts,
        build_bundles,
        f"doc_ids array<{texts.dtypes[0][1]}>, texts array<string>",
    )
    bundles = checkpoint_to_storage(
        bundles.withColumn("bundle", monotonically_increasing_id())
    )
    bundles = with_table_subsets(
        bundles,
        [model.vocabulary],
        lambda row: [_tokens(get_texts(row)).values],
        "words",
    )
    bundles = with_table_subsets(bundles, model.tables, get_ngram_hashes, "ngrams")
    return map_batches(
        bundles, score_bundles, f"{column_ddl(texts, 'doc_id')}, {_SCORES_SCHEMA}"
    )


def score(
    docs: DataFrame, model: Model, max_mapped_tokens: int = MAX_MAPPED_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each input row.

    ``score`` is the log10 probability of the full, untruncated text; ``base_score`` is the same under an add-one
    smoothed unigram model. A model trained on no data treats every token as unknown, with probability 1. Duplicate
    rows and null ids are preserved. Other columns are ignored, and empty input returns an empty result.

    Models with up to ``max_mapped_tokens`` training tokens are fully memory-mapped by every worker, avoiding a
    shuffle. For larger models, lookups are shuffled by shard. Both paths produce the same scores.
    """
    if model.train_tokens <= max_mapped_tokens:
        scores = map_texts(
            docs, partial(_scores, model), _SCORES_SCHEMA, batch_bytes=_SCORING_BYTES
        )
    else:
        scores = _score_distributed(docs, model)
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
