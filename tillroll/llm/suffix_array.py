"""Suffix arrays by induced sorting (SA-IS) and permuted longest-common-prefix (PLCP) arrays for one task's shard.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting", DCC 2009, and
Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array", CPM 2009. A suffix is *S-type* (smaller) if
it sorts before the next suffix, otherwise *L-type* (larger). An *LMS* (leftmost S-type) suffix is an S-type suffix
that follows an L-type one.
"""

import numpy as np

from tillroll.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from tillroll.llm.words import sliding_uint64

_EMPTY = -1
# Approximate suffix count at which vectorization pays off. In long runs of one symbol, fewer are ready at a time.
_MIN_VECTORIZED_SIZE = 48
_STEPS_PER_BATCH = 128
_COMPARISONS_PER_BATCH = 1 << 16


def _induce_pass(
    slots: np.ndarray, heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan ``slots`` once, placing each suffix's predecessor at the head of its bucket, if it has one in this pass.

    All suffixes before the first empty slot are in their final order, so they are processed as a batch.
    """
    slots_view, heads_view, buckets_view = map(
        memoryview, (slots, heads, predecessor_buckets)
    )
    indices = np.arange(len(slots))
    position, lookahead = 0, _STEPS_PER_BATCH
    while position < len(slots):
        ready = slots[position : position + lookahead]
        gap = ready.argmin()
        ready = ready[:gap] if ready[gap] == _EMPTY else ready
        lookahead = 2 * len(ready) + _STEPS_PER_BATCH
        if len(ready) < _MIN_VECTORIZED_SIZE:
            for suffix in slots_view[position : position + _STEPS_PER_BATCH]:
                if (bucket := buckets_view[suffix]) != _EMPTY:
                    slots_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
            position += _STEPS_PER_BATCH
            continue
        keys = predecessor_buckets[ready].astype(np.int64) << 32 | indices[: len(ready)]
        keys.sort()
        keys = keys[keys.searchsorted(0) :]
        buckets, ranks = keys >> 32, indices[: len(keys)]
        run_starts = ranks.copy()
        run_starts[1:] *= buckets[1:] != buckets[:-1]
        targets = heads[buckets] + ranks - np.maximum.accumulate(run_starts)
        slots[targets] = ready[keys & 0xFFFFFFFF] - 1
        np.maximum.at(heads, buckets, targets + 1)
        position += len(ready)


class _InducedSorter:
    """Induces the order of all suffixes of a text from the order of its LMS suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._text, self._size = text, len(text)
        self._last_symbol = int(text.max())
        type_counts = np.bincount(
            2 * text + is_s_type, minlength=2 * self._last_symbol + 2
        )
        self._larger_counts = type_counts[::2]
        self._smaller_counts = type_counts[1::2]
        self._larger_before, self._smaller_before = np.full(
            (2, len(text)), _EMPTY, np.int32
        )
        self._larger_before[1:] += (text[:-1] + 1) * ~is_s_type[:-1]
        self._smaller_before[1:] += (self._last_symbol + 1 - text[:-1]) * is_s_type[:-1]

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce the suffix order from ``lms_suffixes``, which must be sorted at least by their first symbol."""
        l_counts = self._larger_counts
        symbols = self._text[lms_suffixes]
        heads = lengths_to_offsets(
            l_counts + np.bincount(symbols, minlength=len(l_counts))
        )
        ascending = np.full(heads[-1], _EMPTY)
        ascending[np.cumsum(l_counts)[symbols] + np.arange(len(lms_suffixes))] = (
            lms_suffixes
        )
        is_l_type = ascending == _EMPTY
        _induce_pass(ascending, heads, self._larger_before)

        # S-type suffixes are induced from right to left, so this array holds the order in reverse.
        s_counts = self._smaller_counts[::-1]
        l_counts = l_counts[::-1]
        heads = lengths_to_offsets(s_counts + l_counts)
        descending = np.full(self._size, _EMPTY)
        descending[concat_ranges(heads[:-1] + s_counts, l_counts)] = ascending[
            is_l_type
        ][::-1]
        descending[-1] = self._size - 1
        _induce_pass(descending, heads, self._smaller_before)
        return descending[::-1]


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings, so that equal substrings share a rank."""
    same_len = np.flatnonzero(lengths[1:] == lengths[:-1])
    indices = concat_ranges(starts[same_len], lengths[same_len])
    mismatches = (
        text[indices]
        != text[
            indices
            + np.repeat(starts[same_len + 1] - starts[same_len], lengths[same_len])
        ]
    )
    is_new = np.ones(len(starts), bool)
    is_new[same_len + 1] = (
        Ragged(mismatches, lengths_to_offsets(lengths[same_len])).sums() > 0
    )
    return np.cumsum(is_new) - 1


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that has at least two symbols and ends with a unique 0 sentinel."""
    runs = run_offsets(text)
    run_symbols = text[runs[:-1]]
    is_s_type = np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(runs)
    )
    lms_starts = np.flatnonzero(is_s_type[1:] > is_s_type[:-1]) + 1
    sorter = _InducedSorter(text, is_s_type)

    lms_indices = np.full(len(text), _EMPTY, np.int32)
    lms_indices[lms_starts] = np.arange(len(lms_starts))
    by_first_symbol = (
        np.sort(text[lms_starts].astype(np.int64) << 32 | lms_starts) & 0xFFFFFFFF
    )
    order = lms_indices[sorter.induce(by_first_symbol)]
    order = order[order != _EMPTY].astype(np.intp)
    ranks = _rank_substrings(
        text, lms_starts[order], np.diff(lms_starts, append=lms_starts[-1])[order] + 1
    )
    if ranks[-1] + 1 < len(lms_starts):
        reduced_text = np.empty(len(lms_starts), np.int32)
        reduced_text[order] = ranks
        order = _sort_suffixes(reduced_text)
    return sorter.induce(lms_starts[order])


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order of the suffixes."""
    text = np.zeros(len(data) + 1, np.int32)
    text[:-1] = data
    text[:-1] += 1
    return _sort_suffixes(text)[1:] if len(data) else np.zeros(0, np.int64)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length of each pair of suffixes, comparing eight bytes at a time."""
    words = sliding_uint64(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths, active = np.zeros(len(left), np.int64), np.arange(len(left))
    while len(active):
        steps = 8 * np.arange(
            min(_COMPARISONS_PER_BATCH // len(active), len(data) // 8) + 1
        )
        offsets = lengths[active, None] + steps
        left_words, right_words = (
            words[np.minimum(side[active, None] + offsets, len(data))]
            for side in (left, right)
        )
        mismatches = (left_words ^ right_words).astype("<u8", copy=False).view(
            np.uint8
        ) != 0
        first_mismatch = mismatches.argmax(axis=1)
        all_equal = ~mismatches[np.arange(len(first_mismatch)), first_mismatch]
        lengths[active] += first_mismatch + all_equal * mismatches.shape[1]
        active = active[all_equal & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, the common prefix length of each suffix and its predecessor in the suffix array.

    If both are preceded by the same byte, the value is one less than at the previous text position. Only the
    remaining (irreducible) values are computed by direct comparison.
    """
    size = len(data)
    predecessors = np.empty(size, np.int64)
    predecessors[suffixes] = np.append(size, suffixes[:-1])[:size]
    preceding_bytes = np.append(np.int16(-1), data)
    irreducible = np.flatnonzero(
        (preceding_bytes[:-1] != preceding_bytes[predecessors]) | (predecessors == size)
    )
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)
