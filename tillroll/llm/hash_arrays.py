"""A read-only map from 64-bit hashes to rows of integers, stored as sorted arrays that workers memory-map.

Hashes are range-partitioned into shards, each a file of bounded size. Within a shard, the leading bits of a hash
select a bucket of about sixteen entries, so only the bits after them are stored. With 32 stored bits, the false
positive rate is below 1 in 200 million lookups. Rows of values are dictionary-encoded per shard.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from tillroll.llm import array_files, packed_rows
from tillroll.llm.batches import Batches, iter_rows, map_batches
from tillroll.llm.ragged import lengths_to_offsets, run_offsets
from tillroll.llm.words import hash_rows

_BUCKET_ENTRIES = 16

_cached_mmap = lru_cache(1 << 14)(array_files.mapped)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


@dataclass(frozen=True)
class HashArrays:
    """A sharded lookup table stored in ``<prefix>-<shard>.arrays`` files, with ``width`` values per hash."""

    prefix: str
    shards: int
    width: int
    stored_bits: int = 32

    @property
    def _shard_range(self) -> int:
        return -(-(1 << 62) // self.shards)

    def _location(self, shard: int) -> str:
        return f"{self.prefix}-{shard:05}.arrays"

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id of each hash. Shard ids are non-decreasing in hash order."""
        return (hashes >> 2).view(np.int64) // self._shard_range

    def _split(
        self, hashes: np.ndarray, shard: int, shift: int
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = (hashes >> 2).view(np.int64) - shard * self._shard_range
        return offsets >> shift, (offsets & (1 << shift) - 1) >> max(
            shift - self.stored_bits, 0
        )

    def write_shard(
        self, shard: int, hashes: np.ndarray, values: np.ndarray, **metadata: np.ndarray
    ) -> None:
        """Write a shard. ``hashes`` must be distinct and sorted ascending, with one column of ``values`` each."""
        shift = (
            self._shard_range * _BUCKET_ENTRIES // max(len(hashes), _BUCKET_ENTRIES)
        ).bit_length() - 1
        buckets, tails = self._split(hashes, shard, shift)
        codes, uniques = pd.factorize(hash_rows(values))
        dictionary = np.zeros((self.width, len(uniques)), values.dtype)
        dictionary[:, codes] = values
        arrays = {
            "shift": np.array([shift]),
            "buckets": _downcast(
                lengths_to_offsets(
                    np.bincount(buckets, minlength=(self._shard_range >> shift) + 1)
                )
            ),
            "tails": np.append(tails, 0).astype(
                np.uint32 if self.stored_bits <= 32 else np.int64
            ),
            "codes": _downcast(codes),
            "palette": _downcast(dictionary),
        }
        array_files.save(self._location(shard), arrays | metadata)

    def note(self, shard: int, name: str) -> np.ndarray:
        """Read a metadata array stored alongside a shard's entries."""
        return _cached_mmap(self._location(shard))[name]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one column of values per distinct hash (zeros if missing) and each input hash's column index."""
        uniques, inverse = np.unique(hashes, return_inverse=True)
        values = np.zeros((self.width, len(uniques)), np.int64)
        shards = self.shard_of(uniques)
        for start, stop in pairwise(run_offsets(shards).tolist()):
            arrays = _cached_mmap(self._location(shards[start]))
            buckets, tails = self._split(
                uniques[start:stop], int(shards[start]), int(arrays["shift"][0])
            )
            low = arrays["buckets"][buckets].astype(np.intp)
            end = arrays["buckets"][buckets + 1].astype(np.intp)
            tails = tails.astype(arrays["tails"].dtype)
            high = np.maximum(end - 1, low)
            for bit in reversed(range(int((high - low).max()).bit_length())):
                probe = np.minimum(low + (1 << bit), high)
                low += (probe - low) * (arrays["tails"][probe] <= tails)
            hits = np.flatnonzero((arrays["tails"][low] == tails) & (low < end))
            values[:, start + hits] = arrays["palette"].take(
                arrays["codes"][low[hits]], axis=1
            )
        return values, inverse


class TableSubset:
    """The entries of a table fetched by :func:`with_table_subsets`. All other hashes are treated as missing."""

    def __init__(self, table: HashArrays, responses: list[dict]):
        blocks = [
            response["block"]
            for response in responses
            if response["table"] == table.prefix
        ]
        columns = packed_rows.unpack(blocks, 1 + table.width)
        self._hashes = pd.Index(columns[0])
        self._values = np.pad(columns[1:], ((0, 0), (0, 1)))

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._values, self._hashes.get_indexer(hashes.view(np.int64))


def with_table_subsets(
    df: DataFrame,
    tables: Sequence[HashArrays],
    get_hashes: Callable[[dict], Sequence[np.ndarray]],
    column: str,
) -> DataFrame:
    """Add a column with the entries each row needs from each table, for tables too large for one worker.

    Each row must have a unique ``bundle`` id. Lookups are shuffled by shard, so a task memory-maps only its own shards.
    """
    tables_by_prefix = {table.prefix: table for table in tables}

    def build_requests(batches: Batches) -> Iterator[Sequence]:
        for row in iter_rows(batches):
            for table, hashes in zip(
                tables, map(np.unique, get_hashes(row)), strict=True
            ):
                shards, blocks = packed_rows.pack_by_shard(
                    table.shard_of(hashes), hashes.view(np.int64)[None]
                )
                yield [row["bundle"]] * len(shards), [table.prefix] * len(
                    shards
                ), shards, blocks

    def fetch_entries(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            blocks = []
            for prefix, block in zip(
                batch["table"].to_pylist(), batch["block"].to_pylist(), strict=True
            ):
                (hashes,) = packed_rows.unpack([block], 1)
                values, indices = tables_by_prefix[prefix].look_up(
                    hashes.view(np.uint64)
                )
                blocks.append(packed_rows.pack(np.vstack([hashes, values[:, indices]])))
            yield batch["bundle"], batch["table"], blocks

    requests = map_batches(
        df, build_requests, "bundle bigint, table string, shard int, block binary"
    )
    requests_by_shard = requests.repartition("table", "shard").sortWithinPartitions(
        "table", "shard"
    )
    responses = map_batches(
        requests_by_shard, fetch_entries, "bundle bigint, table string, block binary"
    )
    return df.join(
        responses.groupBy("bundle").agg(
            collect_list(struct("table", "block")).alias(column)
        ),
        "bundle",
    )
