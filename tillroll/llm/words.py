"""Split batches of texts into words and compute 64-bit hashes of words and word shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.ragged import (
    Ragged,
    slices_by_size,
    lengths_to_offsets,
    concat_ranges,
)

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LONG_WORD_BYTES = 64
_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_rows(columns: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """Compute one hash per row of the given integer columns."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix64(column.astype(np.uint64) + hashes + GOLDEN_GAMMA)
    return hashes


def sliding_uint64(content: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 that starts at each byte offset, zero-padded past the end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``content[starts[i]:ends[i]]``, and text ``j`` has words ``offsets[j]`` to ``offsets[j + 1]``."""

    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        """Return the hash of each word, with one row per text."""
        lengths = self.ends - self.starts
        lanes = sliding_uint64(self.content)
        hashes = mix64(
            lengths.view(np.uint64) * GOLDEN_GAMMA
            ^ lanes[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        )
        active = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[active] - offset
            hashes[active] = mix64(
                hashes[active]
                ^ lanes[self.starts[active] + offset]
                & _PREFIX_MASKS[np.minimum(remaining, 8)]
            )
            active = active[remaining > 8]
        for i in active:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.content[self.starts[i] : self.ends[i]]
            )
        return Ragged(hashes, self.offsets)


def _find_word_runs(texts: Ragged, in_word: np.ndarray) -> Words:
    """Find the maximal runs of ``in_word`` bytes within each text."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return Words(texts.values, starts, ends, np.searchsorted(starts, texts.offsets))


def _in_byte_range(content: np.ndarray, first: str, last: str) -> np.ndarray:
    return content - np.uint8(ord(first)) <= ord(last) - ord(first)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing only A to Z."""
    raw = Ragged.of_bytes(texts)
    content = raw.values + _in_byte_range(raw.values, "A", "Z").view(
        np.uint8
    ) * np.uint8(32)
    return _find_word_runs(
        Ragged(content, raw.offsets),
        (content != ord(" ")) > _in_byte_range(content, "\t", "\r"),
    )


def normalized_words(texts: pa.Array, digits: bool = True) -> Words:
    """Split texts into Unicode-lowercased words, dropping ASCII, Latin-1 and General Punctuation symbols."""
    lowercased = Ragged.of_bytes(pc.utf8_lower(texts))
    content = lowercased.values
    in_word = _in_byte_range(content, "a", "z") | (content >= 0x80)
    if digits:
        in_word |= _in_byte_range(content, "0", "9")
    latin1_symbols = np.flatnonzero(content == 0xC2)
    lead_positions = np.flatnonzero(content == 0xE2)
    punctuation = lead_positions[content[lead_positions + 1] <= 0x81]
    in_word[latin1_symbols[:, None] + np.arange(2)] = False
    in_word[punctuation[:, None] + np.arange(3)] = False
    return _find_word_runs(lowercased, in_word)


def distinct_normalized_words(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Dictionary-encode a batch's alphabetic words. Return the distinct words as bytes and each text's word indices."""
    word_arrays, counts = [], []
    for chunk in slices_by_size(Ragged.of_bytes(texts).lengths):
        words = normalized_words(texts[chunk], digits=False)
        bounds = np.concatenate(
            [
                [0],
                np.column_stack([words.starts, words.ends]).ravel(),
                [len(words.content)],
            ]
        )
        word_arrays.append(
            Ragged(words.content, bounds)
            .to_binary()
            .take(np.arange(1, len(bounds) - 1, 2))
        )
        counts.append(np.diff(words.offsets))
    encoded = pa.concat_arrays(word_arrays).dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.intp)
    return Ragged.of_bytes(encoded.dictionary), Ragged(
        indices, lengths_to_offsets(np.concatenate(counts))
    )


def hash_shingles(words: Ragged, width: int, base: np.integer | int) -> Ragged:
    """Compute the polynomial hash, with the given ``base``, of each sliding window of ``width`` words.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    lengths = words.lengths
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    n_windows = max(len(padded) - width + 1, 0)
    hashes = padded[:n_windows].copy()
    for shift in range(1, width):
        hashes *= base
        hashes += padded[shift : shift + n_windows]
    return Ragged(
        hashes[
            concat_ranges(words.starts + np.arange(len(words)) * (width - 1), counts)
        ],
        lengths_to_offsets(counts),
    )


def shingles(words: Words, width: int) -> Ragged:
    """Return the hashes of each text's ``width``-word shingles, preserving order and duplicates."""
    hashes = hash_shingles(words.hashes(), width, GOLDEN_GAMMA)
    return Ragged(mix64(hashes.values), hashes.offsets)
