"""Ragged arrays: variable-length rows stored in one flat array for vectorized batch processing with NumPy."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

# Text chunk size small enough for the derived arrays to fit in the CPU cache.
CACHED_BYTES = 1 << 18


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return cumulative lengths with a leading zero: the start offset of each row, then the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, then the end of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def slices_by_size(sizes: np.ndarray, max_size: int = CACHED_BYTES) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The rows cover all of ``values``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(
        cls, rows: Sequence[Sequence[int]], dtype: type = np.int32
    ) -> "Ragged":
        offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Return a zero-copy view of the bytes of an Arrow string or binary array, which must not contain nulls."""
        if not len(texts):
            return cls.of_lists([], np.uint8)
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def concatenate(cls, parts: Sequence["Ragged"]) -> "Ragged":
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    @classmethod
    def merge(cls, mask: np.ndarray, if_true: "Ragged", if_false: "Ragged") -> "Ragged":
        """Interleave rows, taking the next row of ``if_true`` where ``mask`` is true and of ``if_false`` otherwise."""
        indices = np.where(mask, np.cumsum(mask), len(if_true) + np.cumsum(~mask)) - 1
        return cls.concatenate([if_true, if_false]).take(indices)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index or boolean mask."""
        selected = Ragged.of_bytes(
            self.to_binary().take(np.flatnonzero(rows) if rows.dtype == bool else rows)
        )
        return Ragged(
            selected.values.view(self.values.dtype),
            selected.offsets // self.values.itemsize,
        )

    def between(self, rows: slice) -> "Ragged":
        """Return a contiguous slice of rows without copying their values."""
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def joined(self, row_offsets: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of consecutive ``row_offsets`` into a single row."""
        return Ragged(self.values, self.offsets[row_offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        totals = np.zeros(
            (len(self), *self.values.shape[1:]), np.result_type(self.values, np.int64)
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.starts[non_empty], dtype=totals.dtype
        )
        return totals

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
