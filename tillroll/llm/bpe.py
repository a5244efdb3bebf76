"""Byte-pair encoding (BPE) and decoding, with a precomputed lexicon of the corpus's frequent words.

Spark counts the words in the corpus. The most frequent are encoded once and compiled into a minimal transducer,
which workers memory-map from shared storage. Words outside the lexicon fall back to the model's merge rules, so
the token ids match those of the tokenizers library regardless of the lexicon's contents.

Null or empty text produces no ids. Special tokens in the text are mapped to their ids, but none are added.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.llm import array_files, transducer
from tillroll.llm.batches import Batches, split_batches, column_ddl, map_batches
from tillroll.llm.corpus import most_frequent_words, sanitized_text
from tillroll.llm.merges import LONG_WORD_BYTES, Merges
from tillroll.llm.pretokens import Pretokenizer
from tillroll.llm.ragged import Ragged, slices_by_size, lengths_to_offsets
from tillroll.llm.tokenizer import BATCH_BYTES, TokenizerFile

LEXICON_WORDS = 200_000

_BATCH_IDS = 1 << 18


@dataclass(frozen=True)
class Lexicon:
    """A tokenizer and the path to its compiled transducer."""

    tokenizer: TokenizerFile
    location: str

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text in a batch into token ids."""
        return self.tokenizer.encode(texts, self._encode_words)

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of token ids into text."""
        return self.tokenizer.part(Merges).decode(ids)

    def _encode_words(self, distinct_words: pa.Array) -> Ragged:
        words = Ragged.of_bytes(distinct_words)
        in_lexicon, ids = transducer.look_up(array_files.mapped(self.location), words)
        return Ragged.merge(
            in_lexicon, ids, self.tokenizer.part(Merges).encode(words.take(~in_lexicon))
        )


def _word_counts(tokenizer: TokenizerFile, batches: Batches) -> Iterator[Sequence]:
    pretokenizer = tokenizer.part(Pretokenizer)
    for batch in batches:
        partial_counts = []
        for sub_batch in split_batches([batch], BATCH_BYTES):
            words = pretokenizer.split(sub_batch["text"])
            partial_counts.append(
                pa.table(
                    {"word": words.distinct, "uses": np.bincount(words.numbers.values)}
                )
            )
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        totals = totals.filter(
            pc.less_equal(pc.binary_length(totals["word"]), LONG_WORD_BYTES)
        )
        yield totals["word"].combine_chunks(), totals["uses_sum"].combine_chunks()


def compile_lexicon(
    docs_df: DataFrame,
    tokenizer_path: str,
    max_words: int = LEXICON_WORDS,
    output_dir: str | None = None,
) -> Lexicon:
    """Count words across all documents, then build and save a transducer for the ``max_words`` most frequent.

    Ties are broken lexicographically. Only those words, each at most 64 bytes, are collected to the driver.
    """
    tokenizer = TokenizerFile(docs_df.sparkSession, tokenizer_path)
    merges = tokenizer.part(Merges)
    texts_df = docs_df.select(sanitized_text().alias("text"))
    counts_df = map_batches(
        texts_df, partial(_word_counts, tokenizer), "word binary, uses bigint"
    )
    words = sorted(most_frequent_words(counts_df, max_words))
    ids = merges.encode(Ragged.of_lists(words, np.uint8))

    location = f"{array_files.make_folder(docs_df.sparkSession, 'lexicon', output_dir)}/transducer.arrays"
    array_files.save(
        location,
        transducer.build(zip(words, (tuple(row.tolist()) for row in ids), strict=True)),
    )
    return Lexicon(tokenizer, location)


def map_encoded(
    docs_df: DataFrame,
    lexicon: Lexicon,
    func: Callable[[Ragged], Sequence],
    schema: str,
) -> DataFrame:
    """Encode texts and apply ``func`` to batches of ids in the same task. Return ``doc_id`` and the output columns."""

    def encode_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches(batches, BATCH_BYTES):
            ids = lexicon.encode(batch["text"])
            for row_slice in slices_by_size(ids.lengths, _BATCH_IDS):
                yield batch["doc_id"][row_slice], *func(ids.between(row_slice))

    texts_df = docs_df.select("doc_id", sanitized_text().alias("text"))
    return map_batches(
        texts_df, encode_batches, f"{column_ddl(texts_df, 'doc_id')}, {schema}"
    )


def encode(docs_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Tokenize each document without truncation and return ``doc_id`` and ``ids``.

    Returns exactly one row per input row, including duplicates and rows with a null id. Other columns are ignored.
    """
    return map_encoded(docs_df, lexicon, lambda ids: [ids.to_lists()], "ids array<int>")


def round_trip(docs_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Apply :func:`encode` followed by :func:`decode` in a single pass."""
    return map_encoded(
        docs_df,
        lexicon,
        lambda ids: [ids.to_lists(), lexicon.decode(ids)],
        "ids array<int>, text string",
    )


def decode(encoded_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``. Nulls decode to empty text; unknown ids raise an error."""

    def decode_batches(batches: Batches) -> Iterator[Sequence]:
        merges = tokenizer.part(Merges)
        for batch in batches:
            lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for row_slice in slices_by_size(lengths, _BATCH_IDS):
                flat_ids = batch["ids"][row_slice].flatten()
                offsets = lengths_to_offsets(
                    flat_ids.is_valid().to_numpy(zero_copy_only=False)
                )[lengths_to_offsets(lengths[row_slice])]
                ids = flat_ids.drop_null().to_numpy()
                if ids.min(initial=0) < 0 or ids.max(initial=0) >= merges.size:
                    raise ValueError(
                        f"token ids must lie between 0 and {merges.size - 1}"
                    )
                yield *batch[row_slice].columns, merges.decode(Ragged(ids, offsets))

    ids_df = encoded_df.select("doc_id", "ids")
    return map_batches(
        ids_df,
        decode_batches,
        f"{column_ddl(ids_df, 'doc_id')}, {column_ddl(ids_df, 'ids')}, text string",
    )
