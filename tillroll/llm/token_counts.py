"""Exact token counts for every prefix of a text, computed by dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding of its own
bytes. So of the tokens that end at a given byte of a word, exactly one is compatible with the last token of the
preceding prefix, and the count at that byte is that prefix's count plus one. See Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023. Truncating a text creates a word boundary, so each byte has two last tokens:
a word-internal one if the word continues, and an end-of-word one if it stops there.

Once the counts are stored, truncation and token budget queries are array lookups in Spark. Prefixes are measured in
characters of the text's NFC form, which has the same tokens. A null or empty text has no prefixes and no tokens.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    least,
    lit,
    size,
    transform,
    when,
)

from tillroll.llm.batches import Batches, split_batches, column_ddl, map_batches
from tillroll.llm.corpus import sanitized_text
from tillroll.llm.merges import Merges
from tillroll.llm.pretokens import CONTRACTIONS, SPACE, NormalizedBatch, Pretokenizer
from tillroll.llm.ragged import (
    Ragged,
    slices_by_size,
    lengths_to_offsets,
    concat_ranges,
)
from tillroll.llm.tokenizer import BATCH_BYTES, TokenizerFile
from tillroll.llm.words import GOLDEN_GAMMA

# Words up to this length are vectorized, with one pass per byte. The rare longer ones are processed individually.
_MAX_VECTORIZED_BYTES = 256
_WORD_BYTES_PER_BATCH = 1 << 18
_CACHE_BITS = 21


class PrefixCounter:
    """Counts the tokens in every prefix of a word, for a BPE model with end-of-word markers."""

    def __init__(self, tokenizer_json: str):
        self._merges = merges = Merges(tokenizer_json)
        self._word_start = merges.size
        token_ids = np.flatnonzero(merges.spellings.lengths)
        encoded = merges.encode(
            merges.spellings.take(token_ids), merges.ends_word[token_ids]
        )
        reachable = token_ids[
            (encoded.lengths == 1) & (encoded.values[encoded.starts] == token_ids)
        ]

        # Build a trie of the tokens. Node 0 is the root, and each edge is keyed by parent * 256 + byte.
        self._children: dict[int, int] = {}
        nodes = []
        for token_bytes in merges.spellings.take(reachable):
            node = 0
            for byte in token_bytes.tolist():
                node = self._children.setdefault(
                    node << 8 | byte, len(self._children) + 1
                )
            nodes.append(node)
        self._edges = pd.Index(np.fromiter(self._children, np.int64))
        self._tokens = np.full((2, len(self._children) + 1), -1)
        self._tokens[merges.ends_word[reachable].astype(int), nodes] = reachable

        self._verdicts = np.full(1 << _CACHE_BITS, -1)
        self._fits_one = lru_cache(1 << 16)(self._fits_one)

    def _fit(self, prev_ids: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        """Check whether each token pair is the BPE encoding of its own bytes. Recent results are cached."""
        pairs = prev_ids << 31 | token_ids
        slots = (pairs.view(np.uint64) * GOLDEN_GAMMA >> 64 - _CACHE_BITS).view(
            np.int64
        )
        entries = self._verdicts[slots]
        misses = np.flatnonzero(
            (entries >> 1 != pairs) & (prev_ids != self._word_start)
        )
        if len(misses):
            codes, unique_pairs = pd.factorize(pairs[misses])
            left, right = np.divmod(unique_pairs, 1 << 31)
            token_bytes = self._merges.spellings.take(
                np.column_stack([left, right]).ravel()
            )
            pair_bytes = token_bytes.joined(np.arange(0, len(token_bytes) + 1, 2))
            encoded = self._merges.encode(pair_bytes, self._merges.ends_word[right])
            is_compatible = (encoded.lengths == 2) & (
                encoded.values[encoded.starts] == left
            )
            entries[misses] = self._verdicts[slots[misses]] = (
                unique_pairs << 1 | is_compatible
            )[codes]
        return (entries & 1 == 1) | (prev_ids == self._word_start)

    def _fits_one(self, prev_id: int, token_id: int) -> bool:
        if prev_id == self._word_start:
            return True
        merges = self._merges
        offsets = self._merges.spellings.offsets
        pair_bytes = np.concatenate(
            [
                merges.spellings.values[offsets[i] : offsets[i + 1]]
                for i in (prev_id, token_id)
            ]
        )
        symbols = merges.byte_ids[pair_bytes].tolist()
        if merges.ends_word[token_id]:
            symbols[-1] = int(merges.last_byte_ids[pair_bytes[-1]])
        return merges.merge_one(symbols) == [prev_id, token_id]

    def _count_together(self, words: Ragged) -> np.ndarray:
        """Count prefix tokens for a batch of words, with one vectorized pass per byte.

        Each active candidate is a partial token match, tracked by its trie node, next byte and preceding prefix.
        """
        last_ids, counts = np.zeros((2, 2, len(words.values)), np.int32)
        has_next = np.ones(len(words.values), bool)
        has_next[words.offsets[1:] - 1] = False
        cursors = pos = words.starts
        nodes = np.zeros_like(pos)
        prev_ids = np.full_like(pos, self._word_start)
        prev_counts = np.zeros_like(pos)
        while len(cursors):
            nodes = self._edges.get_indexer(nodes << 8 | words.values[pos]) + 1
            for is_final in (0, 1):
                token_ids = self._tokens[is_final][nodes]
                found = np.flatnonzero(token_ids >= 0)
                found = found[self._fit(prev_ids[found], token_ids[found])]
                last_ids[is_final][pos[found]], counts[is_final][pos[found]] = (
                    token_ids[found],
                    prev_counts[found] + 1,
                )
            active = np.flatnonzero((nodes > 0) & has_next[pos])
            cursors = cursors[has_next[cursors]]
            nodes = np.concatenate([nodes[active], np.zeros_like(cursors)])
            prev_ids = np.concatenate([prev_ids[active], last_ids[0][cursors]])
            prev_counts = np.concatenate([prev_counts[active], counts[0][cursors]])
            pos = np.concatenate([pos[active], cursors]) + 1
            cursors = cursors + 1
        return counts[1]

    def _count_one(self, word: bytes) -> list[int]:
        """Count prefix tokens for one word of any length. This is the scalar version of ``_count_together``."""
        inner_tokens, final_tokens = map(memoryview, self._tokens)
        active, last_prefix, counts = [], (self._word_start, 0), []
        for byte in word:
            advanced = (
                (self._children.get(node << 8 | byte), prefix)
                for node, prefix in (*active, (0, last_prefix))
            )
            active = [candidate for candidate in advanced if candidate[0]]
            for node, (prev_id, prev_count) in active:
                if inner_tokens[node] >= 0 and self._fits_one(
                    prev_id, inner_tokens[node]
                ):
                    last_prefix = (inner_tokens[node], prev_count + 1)
                if final_tokens[node] >= 0 and self._fits_one(
                    prev_id, final_tokens[node]
                ):
                    counts.append(prev_count + 1)
        return counts

    def count(self, words: Ragged) -> Ragged:
        """Return, for each byte of each word, the token count of the word truncated after that byte."""
        is_short = words.lengths <= _MAX_VECTORIZED_BYTES
        short_words = words.take(is_short)
        long_word_counts = Ragged.of_lists(
            [self._count_one(word.tobytes()) for word in words.take(~is_short)]
        )
        return Ragged.merge(
            is_short,
            Ragged(self._count_together(short_words), short_words.offsets),
            long_word_counts,
        )


def _word_token_deltas(distinct_words: pa.Array, counter: PrefixCounter) -> Ragged:
    """Return the change in token count at each character of each word. Deltas can be negative."""
    words = Ragged.of_bytes(distinct_words)
    counts = np.zeros(len(words.values), np.int32)
    for chunk in slices_by_size(words.lengths, _WORD_BYTES_PER_BATCH):
        counts[words.offsets[chunk.start] : words.offsets[chunk.stop]] = counter.count(
            words.between(chunk)
        ).values
    for contraction in (
        f"'{suffix}".encode() for suffix in CONTRACTIONS if len(suffix) == 2
    ):
        # A contraction truncated after its first letter splits into two single-character words.
        if (
            word_index := distinct_words.index(
                pa.scalar(contraction, distinct_words.type)
            ).as_py()
        ) >= 0:
            counts[words.offsets[word_index] + 1] = 2
    is_char_end = np.roll(words.values >> 6 != 2, -1)
    counts = counts[is_char_end]
    offsets = lengths_to_offsets(is_char_end)[words.offsets]
    deltas = counts - np.roll(counts, 1)
    deltas[offsets[:-1]] = counts[offsets[:-1]]
    return Ragged(deltas, offsets)


def _cumulative_counts(batch: NormalizedBatch, word_deltas: Ragged) -> Ragged:
    deltas = np.zeros(len(batch.codes) + 1, np.int32)
    deltas[1:][batch.classes != SPACE] = word_deltas.values

    # Adjust the delta at the last character of each special token so that the complete string counts as one token.
    lengths = batch.special_ends - batch.special_starts
    deltas[batch.special_ends] += (
        1
        - Ragged(
            deltas[concat_ranges(batch.special_starts + 1, lengths)],
            lengths_to_offsets(lengths),
        ).sums()
    )
    totals = np.cumsum(deltas, out=deltas)
    counts = totals[1:] - np.repeat(
        totals[batch.text_offsets[:-1]], np.diff(batch.text_offsets)
    )
    offsets = batch.text_offsets - np.searchsorted(batch.added, batch.text_offsets)
    return Ragged(
        np.delete(counts, batch.added - 1) if len(batch.added) else counts, offsets
    )


def count_prefixes(
    tokenizer: TokenizerFile, texts: pa.Array
) -> Iterator[tuple[slice, Ragged]]:
    """Yield the slice for each chunk of texts, with the token count up to and including each character."""
    words = tokenizer.part(Pretokenizer).split(texts, whole_specials=False)
    deltas = _word_token_deltas(words.distinct, tokenizer.part(PrefixCounter))
    for chunk, batch in words.portions:
        yield chunk, _cumulative_counts(
            batch, deltas.take(words.numbers.between(chunk).values)
        )


def _map_counts(
    docs: DataFrame,
    tokenizer_path: str,
    func: Callable[[Pretokenizer, pa.Array, Ragged], Sequence],
    schema: str,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and the columns that ``func`` derives from each text and its prefix counts."""
    tokenizer = TokenizerFile(docs.sparkSession, tokenizer_path)
    if not tokenizer.part(Pretokenizer).drops_space:
        raise ValueError(
            "prefix counts need a tokenizer that marks word ends and drops white space"
        )

    def process_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches(batches, BATCH_BYTES):
            for chunk, counts in count_prefixes(tokenizer, batch["text"]):
                doc_ids, texts = batch[chunk].columns
                yield doc_ids, Ragged.of_bytes(texts).lengths, *func(
                    tokenizer.part(Pretokenizer), texts, counts
                )

    texts_df = docs.select("doc_id", sanitized_text().alias("text"))
    return map_batches(
        texts_df,
        process_batches,
        f"{column_ddl(texts_df, 'doc_id')}, n_bytes bigint, {schema}",
    )


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, the input text's ``n_bytes``, the NFC ``text`` and its ``prefix_tokens`` for each row.

    Element ``i`` (1-based) of ``prefix_tokens`` is the number of tokens in the first ``i`` characters. The
    tokenizer must use end-of-word markers and drop whitespace. Texts are counted in full, regardless of length.
    Duplicate rows and null ids are preserved. Other columns are ignored, and empty input gives an empty result.
    """

    def build_columns(
        pretokenizer: Pretokenizer, texts: pa.Array, counts: Ragged
    ) -> Sequence:
        return [
            "".join(pretokenizer.parts(text)) for text in texts.to_pylist()
        ], counts.to_lists()

    return _map_counts(
        docs, tokenizer_path, build_columns, "text string, prefix_tokens array<int>"
    )


def fit_budget(docs: DataFrame, tokenizer_path: str, budget: int) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and how many ``characters`` fit the token budget for each row.

    Equivalent to applying :func:`total_tokens` and :func:`max_prefix_length` to :func:`prefix_token_counts`, but
    computed inside the counting task. Prefer it for a single budget, as returning the counts to Spark costs four
    bytes per character.
    """

    def summarize_counts(
        pretokenizer: Pretokenizer, texts: pa.Array, counts: Ragged
    ) -> Sequence:
        totals = np.append(0, counts.values)[counts.offsets[1:]] * (counts.lengths > 0)
        valid_ends = np.append(0, np.flatnonzero(counts.values <= budget) + 1)
        last_ends = valid_ends[
            np.searchsorted(valid_ends, counts.offsets[1:], "right") - 1
        ]
        return totals, np.maximum(last_ends - counts.starts, 0)

    return _map_counts(
        docs, tokenizer_path, summarize_counts, "n_tokens bigint, characters int"
    )


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the whole text if it is shorter."""
    last_index = least(lit(n_chars), size("prefix_tokens")) - 1
    return coalesce(get("prefix_tokens", last_index.cast("int")), lit(0)).cast("bigint")


def total_tokens() -> Column:
    """Return the token count of the whole text."""
    return tokens_in_prefix(size("prefix_tokens"))


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens. A shorter prefix may have more tokens."""
    lengths = transform(
        "prefix_tokens", lambda n_tokens, index: when(n_tokens <= budget, index + 1)
    )
    max_length = when(total_tokens() <= budget, size("prefix_tokens")).otherwise(
        array_max(lengths)
    )
    return coalesce(max_length, lit(0))


def truncate_to_budget(budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most ``budget`` tokens."""
    return F.left("text", max_prefix_length(budget))
