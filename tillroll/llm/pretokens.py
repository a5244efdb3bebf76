"""Pre-tokenization for byte-level BPE: special token handling, normalization and splitting.

The two common split patterns are implemented as vectorized operations over a whole batch. Character classes and
lowercase mappings are looked up in the tokenizers library and cached, so they match its Unicode version.
"""

import json
import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from tillroll.llm.ragged import (
    Ragged,
    slices_by_size,
    lengths_to_offsets,
    concat_ranges,
)

SIGN, LETTER, DIGIT, SPACE, _UNSEEN = range(5)
# Suffixes that form a separate pre-token together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Config of a tokenizer that preserves whitespace and attaches a space to the following word.
_BYTE_LEVEL_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    },
}
# Config of a tokenizer that lowercases text and drops whitespace.
_WHITESPACE_SPLIT_CONFIG = {
    "normalizer": {
        "normalizers": [
            {"type": "NFC"},
            {"pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ]
    },
    "pre_tokenizer": {
        "pretokenizers": [
            {
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]
    },
}
_SPECIAL_TOKEN_FLAGS = {
    "single_word": False,
    "lstrip": False,
    "rstrip": False,
    "normalized": False,
}
_CODE_POINTS = 0x110000
_MAY_COMPOSE = re.compile("[^\x00-\u02ff]")


def has_settings(found: object, wanted: object) -> bool:
    """Return whether the parsed JSON ``found`` recursively matches ``wanted``, ignoring extra keys."""
    if isinstance(wanted, dict):
        return isinstance(found, dict) and all(
            has_settings(found.get(key), wanted[key]) for key in wanted
        )
    if isinstance(wanted, list):
        return (
            isinstance(found, list)
            and len(found) == len(wanted)
            and all(map(has_settings, found, wanted))
        )
    return found == wanted


@dataclass(frozen=True)
class NormalizedBatch:
    """The code points of a batch of normalized texts. All offsets index into ``codes``."""

    codes: np.ndarray
    classes: np.ndarray
    text_offsets: np.ndarray
    special_starts: np.ndarray
    special_ends: np.ndarray
    # Positions of characters inserted by lowercasing, e.g. U+0130 becomes "i" plus a combining dot.
    added: np.ndarray


@dataclass(frozen=True)
class Pretokens:
    """The dictionary-encoded words of a batch, so that each distinct word is tokenized only once."""

    distinct: pa.Array
    numbers: Ragged
    # The row slice and normalized texts of each chunk.
    portions: list[tuple[slice, NormalizedBatch]]


class Pretokenizer:
    """Splits texts into the pre-tokens (words) that a tokenizer definition would pass to its model."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self.drops_space = has_settings(config, _WHITESPACE_SPLIT_CONFIG)
        tokens_supported = all(
            has_settings(token, _SPECIAL_TOKEN_FLAGS)
            for token in config["added_tokens"]
        )
        if not tokens_supported or not (
            self.drops_space or has_settings(config, _BYTE_LEVEL_CONFIG)
        ):
            raise ValueError(
                "the tokenizer's normalizer, split pattern or added tokens are not supported"
            )
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self.specials, key=len, reverse=True))
        )
        self._special = re.compile(f"({special_pattern or '(?!)'})")
        self._classes = np.full(_CODE_POINTS, _UNSEEN, np.uint8)
        self._lower = np.zeros(_CODE_POINTS, np.uint32)
        self._lower_tails: dict[int, list[int]] = {}

    def _classify(self, codes: np.ndarray) -> np.ndarray:
        classes = self._classes.take(codes)
        if classes.max(initial=0) < _UNSEEN:
            return classes
        removers = {
            char_class: normalizers.Replace(Regex(pattern), "")
            for char_class, pattern in (
                (LETTER, r"\p{L}"),
                (DIGIT, r"\p{N}"),
                (SPACE, r"\s"),
            )
        }
        lowercase = normalizers.Lowercase()
        for code in np.unique(codes[classes == _UNSEEN]).tolist():
            matches = (
                char_class
                for char_class, remover in removers.items()
                if not remover.normalize_str(chr(code))
            )
            self._classes[code] = next(matches, SIGN)
            self._lower[code], *tail = map(ord, lowercase.normalize_str(chr(code)))
            if tail:
                self._lower_tails[code] = tail
        return self._classes.take(codes)

    def parts(self, text: str) -> list[str]:
        """Split a text on special tokens, keeping them at odd indices. NFC-normalize the other parts if configured."""
        parts = (
            self._special.split(text)
            if any(token in text for token in self.specials)
            else [text]
        )
        if self.drops_space:
            parts[::2] = map(_normalize_nfc, parts[::2])
        return parts

    def split(self, texts: pa.Array, whole_specials: bool = True) -> Pretokens:
        """Split texts into UTF-8 encoded words.

        If ``whole_specials`` is false, a special token is split like ordinary text, but its end is still a boundary.
        """
        chunks = [
            (rows, self._normalize(texts[rows]))
            for rows in slices_by_size(Ragged.of_bytes(texts).lengths)
        ]
        words, counts = zip(
            *(self._words(batch, whole_specials) for _, batch in chunks), strict=True
        )
        encoded = pa.concat_arrays(words).dictionary_encode()
        word_ids = Ragged(
            encoded.indices.to_numpy(), lengths_to_offsets(np.concatenate(counts))
        )
        return Pretokens(encoded.dictionary, word_ids, chunks)

    def _normalize(self, texts: pa.Array) -> NormalizedBatch:
        """Locate special tokens and normalize the remaining text, without collapsing whitespace."""
        parts_by_text = [self.parts(text) for text in texts.to_pylist()]
        sizes = Ragged.of_lists(
            [list(map(len, parts)) for parts in parts_by_text], np.int64
        )
        codes = np.frombuffer(
            "".join(chain.from_iterable(parts_by_text)).encode("utf-32-le"), np.uint32
        )
        classes = self._classify(codes)
        bounds = lengths_to_offsets(sizes.values)
        added = np.zeros(0, np.int64)
        if self.drops_space:
            expanding = (
                np.flatnonzero(np.isin(codes, list(self._lower_tails)))
                if self._lower_tails
                else added
            )
            tails = Ragged.of_lists(
                [self._lower_tails[code] for code in codes[expanding].tolist()],
                np.uint32,
            )
            codes = self._lower.take(codes)
            if len(expanding):
                insert_at = np.repeat(expanding + 1, tails.lengths)
                codes, added = np.insert(
                    codes, insert_at, tails.values
                ), insert_at + np.arange(len(insert_at))
                bounds += np.searchsorted(insert_at, bounds, "right")
            classes = self._classify(codes)
        specials = np.flatnonzero(concat_ranges(0, sizes.lengths) % 2)
        return NormalizedBatch(
            codes,
            classes,
            bounds[sizes.offsets],
            bounds[specials],
            bounds[specials + 1],
            added,
        )

    def _words(
        self, text: NormalizedBatch, whole_specials: bool
    ) -> tuple[pa.Array, np.ndarray]:
        """Return all words of the batch in order, and the word count of each text."""
        codes, classes = text.codes, text.classes
        hard_boundaries = np.zeros(len(codes) + 1, bool)
        hard_boundaries[text.text_offsets] = hard_boundaries[text.special_ends] = True
        hard_boundaries[text.special_starts] |= whole_specials
        boundaries = hard_boundaries.copy()
        boundaries[1:-1] |= classes[1:] != classes[:-1]
        is_space = classes == SPACE
        if self.drops_space:
            boundaries[:-1] |= classes == DIGIT
        else:
            before_word = (is_space[:-1] > is_space[1:]) > hard_boundaries[1:-1]
            boundaries[:-2] |= before_word
            boundaries[1:-1] &= ~(before_word & (codes[:-1] == ord(" ")))
        _split_contractions(codes, boundaries, hard_boundaries)
        if whole_specials:
            boundaries[
                concat_ranges(
                    text.special_starts + 1, text.special_ends - text.special_starts - 1
                )
            ] = False

        boundaries = boundaries[:-1]
        starts = offsets = np.flatnonzero(
            boundaries > is_space if self.drops_space else boundaries
        )
        if self.drops_space:
            non_space_indices = np.flatnonzero(~is_space)
            codes = codes.take(non_space_indices)
            offsets = np.flatnonzero(boundaries.take(non_space_indices))
        words = _encode_utf8(codes, np.append(offsets, len(codes))).to_binary()
        return words, np.diff(np.searchsorted(starts, text.text_offsets))


def _normalize_nfc(text: str) -> str:
    """Normalize to NFC. Text entirely below U+0300, including precomposed Latin letters, is already normalized."""
    if len(text.encode("latin-1", "ignore")) == len(text) or not _MAY_COMPOSE.search(
        text
    ):
        return text
    return normalizers.NFC().normalize_str(text)


def _split_contractions(
    codes: np.ndarray, boundaries: np.ndarray, hard_boundaries: np.ndarray
) -> None:
    """Update ``boundaries`` in place so that a word-initial apostrophe and its contraction suffix form one word."""
    apostrophes = np.flatnonzero((codes == ord("'")) & boundaries[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[codes[matches + offset] == ord(letter)]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True


def _encode_utf8(codes: np.ndarray, offsets: np.ndarray) -> Ragged:
    """Encode rows of code points as rows of UTF-8 bytes."""
    encoded = np.frombuffer(str(codes.data, "utf-32-le").encode(), np.uint8)
    multibyte_indices = np.flatnonzero(codes >= 0x80)
    extra_bytes = (
        1 + (codes[multibyte_indices] >= 0x800) + (codes[multibyte_indices] >= 0x10000)
    )
    offset_counts = np.diff(
        np.searchsorted(offsets, multibyte_indices, "right"),
        prepend=0,
        append=len(offsets),
    )
    return Ragged(
        encoded, offsets + np.repeat(lengths_to_offsets(extra_bytes), offset_counts)
    )
