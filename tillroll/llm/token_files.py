"""Store a tokenized corpus as bit-packed files that a trainer can memory-map for random access.

The documents form one stream of token ids in ascending ``doc_id`` order, each followed by an end-of-document id.
The stream is split into files at document boundaries. Each file holds its token ids at the minimum bit width for
the vocabulary, the byte offset of each block, and the id and offset of each document. The Parquet table
``manifest`` lists the files with their ``start`` offset in the stream. Spark commits it last, so files orphaned by
a failed task are never read.

A null or empty text is stored as just the end-of-document id. Null ids sort last, and ties on ``doc_id`` are broken
by the first 16 characters of the text, then by its hash. Duplicate rows are preserved, and a long text is never
split across files. Other columns are ignored, and empty input gives an empty manifest.
"""

import codecs
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    left,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from tillroll.llm import array_files, bit_packing
from tillroll.llm.batches import Batches, split_batches, iter_rows, map_batches
from tillroll.llm.corpus import sanitized_text
from tillroll.llm.merges import BYTE_ALPHABET
from tillroll.llm.ragged import Ragged, slices_by_size, lengths_to_offsets
from tillroll.llm.tokenizer import BATCH_BYTES, TokenizerFile
from tillroll.operators.skew import get_shuffle_partitions
from tillroll.sources.scratch import releasing_shuffles

# Roll over to a new file at the first batch boundary after this many token ids.
FILE_IDS = 1 << 22
MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint"

_WORD_CACHE_BYTES = 12 << 20
_BATCH_IDS = 1 << 18


class _CachedLibraryModel:
    """Wraps the ``tokenizers`` library's model with a size-limited, per-worker cache of word encodings."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.size = max(tokenizer.get_vocab().values()) + 1
        self._tokenize = tokenizer.model.tokenize
        self._words = pa.array([], pa.large_binary())
        self._ids = Ragged.of_lists([])

    def encode(self, distinct_words: pa.Array) -> Ragged:
        cache_indices = pc.index_in(distinct_words, self._words)
        is_cached = cache_indices.is_valid().to_numpy(zero_copy_only=False)
        new_words = Ragged.of_bytes(distinct_words.filter(~is_cached))
        decoded, _ = codecs.charmap_decode(new_words.values, "strict", BYTE_ALPHABET)
        tokenized = (
            self._tokenize(decoded[start:stop])
            for start, stop in pairwise(new_words.offsets.tolist())
        )
        ids, offsets = [], [0]
        for tokens in tokenized:
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        new_ids = Ragged(np.array(ids, np.int32), np.array(offsets))

        if self._words.nbytes < _WORD_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words.to_binary()])
            self._ids = Ragged.concatenate([self._ids, new_ids])
        return Ragged.merge(
            is_cached, self._ids.take(cache_indices.drop_null().to_numpy()), new_ids
        )


class TokenFile:
    """Random-access reader for one token file, usable from any process with access to it."""

    def __init__(self, path: str):
        self._arrays = array_files.read(path)
        self.bits = int(self._arrays["bits"][0])
        self.offsets = self._arrays["document_offsets"]
        self.doc_ids = pa.array(
            self._arrays["doc_ids"], mask=self._arrays["doc_id_is_null"]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, relative to the beginning of this file."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"the file holds ids 0 to {self.offsets[-1]}")
        return bit_packing.unpack(
            self._arrays["packed"],
            self._arrays["block_offsets"],
            self.bits,
            start,
            stop,
        )

    def documents(self, doc_slice: slice) -> Ragged:
        """Return the token ids of a range of consecutive documents."""
        offsets = self.offsets[doc_slice.start : doc_slice.stop + 1]
        return Ragged(self.ids(offsets[0], offsets[-1]), offsets - offsets[0])


def _save_file(folder: str, doc_ids: pa.Array, ids: Ragged, bit_width: int) -> str:
    file_name = f"tokens-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.arrays"
    packed, block_offsets = bit_packing.pack(ids.values, bit_width)
    arrays = {
        "bits": np.array([bit_width]),
        "doc_ids": doc_ids.fill_null(0).to_numpy(),
        "doc_id_is_null": doc_ids.is_null().to_numpy(zero_copy_only=False),
        "document_offsets": ids.offsets,
        "block_offsets": block_offsets,
        "packed": packed,
    }
    array_files.save(f"{folder}/{file_name}", arrays)
    return file_name


def _write_files(
    tokenizer: TokenizerFile, folder: str, end_id: int, file_ids: int, batches: Batches
) -> Iterator[Sequence]:
    model = tokenizer.part(_CachedLibraryModel)
    bit_width = bit_packing.bits_for(max(model.size, end_id + 1))
    doc_ids, buffer = [], []
    for batch in chain(split_batches(batches, min(BATCH_BYTES, file_ids)), [None]):
        if batch is not None:
            ids = tokenizer.encode(batch["text"], model.encode)
            buffer.append(
                Ragged(
                    np.insert(ids.values, ids.offsets[1:], end_id),
                    lengths_to_offsets(ids.lengths + 1),
                )
            )
            doc_ids += batch["doc_id"].to_pylist()
        if buffer and (
            batch is None or sum(len(chunk.values) for chunk in buffer) >= file_ids
        ):
            ids = Ragged.concatenate(buffer)
            yield [_save_file(folder, pa.array(doc_ids, pa.int64()), ids, bit_width)], [
                len(ids.values)
            ], [len(ids)]
            doc_ids, buffer = [], []


def _sort_in_stream_order(docs: DataFrame) -> DataFrame:
    """Globally sort the ids and texts, using range partitioning keys that are short enough for Spark to sample.

    Using the source partition id as the last key lets duplicates of a row spread across several tasks.
    """
    texts_df = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    sort_keys = (asc_nulls_last("doc_id"), left("text", lit(16)), xxhash64("text"))
    partitioned_df = texts_df.withColumn(
        "source", spark_partition_id()
    ).repartitionByRange(*sort_keys, "source")
    return partitioned_df.sortWithinPartitions(*sort_keys).drop("source")


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    folder: str | None = None,
    file_ids: int = FILE_IDS,
) -> str:
    """Tokenize all documents into a new folder, by default in the shared scratch space, and return its path."""
    spark = docs.sparkSession
    tokenizer = TokenizerFile(spark, tokenizer_path)
    folder = array_files.make_folder(spark, "tokens", folder)
    write_partition = partial(_write_files, tokenizer, folder, end_id, file_ids)
    files = map_batches(
        _sort_in_stream_order(docs),
        write_partition,
        "file string, n_tokens bigint, n_documents bigint",
    )

    # The unpartitioned window holds only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("turn")) - col("n_tokens")
    manifest = files.withColumn("turn", monotonically_increasing_id()).withColumn(
        "start", start_offset
    )
    with releasing_shuffles(spark):
        manifest.select("file", "start", "n_tokens", "n_documents").write.parquet(
            f"{folder}/manifest"
        )
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, the ``start`` offset in the stream, ``n_tokens`` and ``ids`` for each stored document.

    ``ids`` is a binary column of little-endian uint32 values for ``np.frombuffer``, including the end-of-document id.
    """

    def read_documents(batches: Batches) -> Iterator[Sequence]:
        for entry in iter_rows(batches):
            reader = TokenFile(f"{folder}/{entry['file']}")
            for chunk in slices_by_size(np.diff(reader.offsets), _BATCH_IDS):
                ids = reader.documents(chunk)
                yield reader.doc_ids[chunk], entry["start"] + reader.offsets[
                    chunk
                ], ids.lengths, ids.to_binary()

    files = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .repartition(get_shuffle_partitions(spark))
    )
    return map_batches(
        files,
        read_documents,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
