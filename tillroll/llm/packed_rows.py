"""Pack rows of small non-negative integers into compressed blocks, so a shuffle moves only a few bytes per row.

Each column is varint-encoded in byte planes: the low seven bits of every value, then the next seven bits of the
values that need them, and so on. Each plane is flushed as a separate Zstandard block. The first column is delta- and
zigzag-encoded, which keeps its values small if the rows are sorted by it.
"""

from itertools import pairwise

import numpy as np
import zstandard

from tillroll.llm.ragged import run_offsets


def pack(columns: np.ndarray) -> bytes:
    """Encode 64-bit integer columns as one compressed block."""
    deltas = np.diff(columns[0], prepend=0)
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [columns.shape[1].to_bytes(4, "little")]
    for column in (deltas << 1 ^ deltas >> 63, *columns[1:]):
        values = column.view(np.uint64)
        while len(values):
            has_more = values > 0x7F
            parts.append(
                compressor.compress(
                    values.astype(np.uint8) | has_more.view(np.uint8) * np.uint8(0x80)
                )
            )
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
            values = values.compress(has_more) >> 7
    return b"".join([*parts, compressor.flush()])


def pack_by_shard(
    shards: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Return the distinct shard ids and one packed block per shard. Rows must already be sorted by shard."""
    bounds = run_offsets(shards)
    return shards[bounds[:-1]], [
        pack(columns[:, start:stop]) for start, stop in pairwise(bounds)
    ]


def unpack(blocks: list[bytes], num_columns: int) -> np.ndarray:
    """Decode blocks into ``num_columns`` columns, concatenating their rows in block order."""
    row_counts = [int.from_bytes(block[:4], "little") for block in blocks]
    columns = np.zeros((num_columns, sum(row_counts)), np.uint64)
    start = 0
    for block, num_rows in zip(blocks, row_counts, strict=True):
        payload = np.frombuffer(
            zstandard.ZstdDecompressor().decompressobj().decompress(block[4:]), np.uint8
        )
        for values in columns[:, start : start + num_rows]:
            plane = payload[:num_rows]
            payload = payload[num_rows:]
            values[:] = plane & 0x7F
            rows, shift = np.flatnonzero(plane > 0x7F), 7
            while len(rows):
                plane = payload[: len(rows)]
                payload = payload[len(rows) :]
                values[rows] |= (plane & 0x7F).astype(np.uint64) << shift
                rows = rows.compress(plane > 0x7F)
                shift = shift + 7
        first_column = columns[0, start : start + num_rows]
        np.cumsum(first_column >> 1 ^ -(first_column & 1), out=first_column)
        start += num_rows
    return columns.view(np.int64)
