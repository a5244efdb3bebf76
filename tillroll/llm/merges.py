"""Exact, vectorized encoding and decoding with the vocabulary and merge rules of a byte-level BPE model."""

import heapq
import json

import numpy as np
import pandas as pd

from tillroll.llm.pretokens import has_settings
from tillroll.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Vectorized merging needs one pass per merge, so words longer than this are merged individually with a heap.
LONG_WORD_BYTES = 64

# Vocabularies map printable bytes to their Latin-1 characters and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class Merges:
    """A BPE merge table. In each word, the lowest-ranked adjacent pair merges first, with ties going to the leftmost."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if not has_settings(model, {"type": "BPE"}) or any(
            model.get(name) for name in unsupported_options
        ):
            raise ValueError("only plain byte-level BPE models are supported")
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self.size = max(*vocabulary.values(), *added_tokens) + 1

        self.byte_ids = np.array([vocabulary[char] for char in BYTE_ALPHABET], np.int32)
        self.last_byte_ids = np.array(
            [vocabulary[char + word_suffix] for char in BYTE_ALPHABET], np.int32
        )
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._rank_of = {
            vocabulary[a] * self.size + vocabulary[b]: rank
            for rank, (a, b) in enumerate(rules)
        }
        self._pairs = pd.Index(np.fromiter(self._rank_of, np.int64))
        self._no_rule = len(rules)
        self._pair_ranks = np.array([*self._rank_of.values(), self._no_rule])
        self._products = np.array([vocabulary[a + b] for a, b in rules], np.int32)

        self.ends_word = np.zeros(self.size, bool)
        byte_decoder, token_bytes = {
            ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)
        }, {}
        for token, token_id in vocabulary.items():
            self.ends_word[token_id] = bool(word_suffix) and token.endswith(word_suffix)
            token_bytes[token_id] = (
                token.removesuffix(word_suffix)
                .translate(byte_decoder)
                .encode("latin-1")
            )
        token_bytes |= added_tokens
        self.spellings = Ragged.of_lists(
            [token_bytes.get(token_id, b"") for token_id in range(self.size)], np.uint8
        )

    def encode(self, words: Ragged, complete: np.ndarray | None = None) -> Ragged:
        """Encode non-empty words from bytes to token ids. Words where ``complete`` is false get no end-of-word suffix."""
        symbols = self.byte_ids[words.values]
        last_positions = (
            words.offsets[1:] - 1
            if complete is None
            else words.offsets[1:][complete] - 1
        )
        symbols[last_positions] = self.last_byte_ids[words.values[last_positions]]
        unmerged = Ragged(symbols, words.offsets)
        is_short = words.lengths <= LONG_WORD_BYTES
        if is_short.all():
            return self._merge_together(unmerged)
        long_word_tokens = Ragged.of_lists(
            [self.merge_one(word.tolist()) for word in unmerged.take(~is_short)]
        )
        return Ragged.merge(
            is_short, self._merge_together(unmerged.take(is_short)), long_word_tokens
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer(left.astype(np.int64) * self.size + right)
        ]

    def _merge_together(self, words: Ragged) -> Ragged:
        """Apply one merge per word in each vectorized pass, moving fully merged words to the result."""
        result = np.empty_like(words.values)
        result_lengths = words.lengths
        symbols = words.values
        lengths = words.lengths
        pending = np.arange(len(words))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(pending):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self._no_rule
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 < self._no_rule
            keep = np.repeat(can_merge, lengths)
            finished = pending[~can_merge]
            result_lengths[finished] = lengths[~can_merge]
            result[concat_ranges(words.starts[finished], lengths[~can_merge])] = (
                symbols[~keep]
            )

            rank = best_pairs[can_merge] >> 32
            pos = best_pairs[can_merge] & 0xFFFFFFFF
            keep[pos + 1] = False
            symbols = symbols[keep]
            ranks = ranks[keep]
            lengths = lengths[can_merge] - 1
            pending = pending[can_merge]
            pos += lengths_to_offsets(lengths)[:-1] - offsets[:-1][can_merge]
            symbols[pos] = self._products[rank]
            changed = np.concatenate([pos - 1, pos])
            ranks[changed] = self._ranks(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )
        return Ragged(
            result[concat_ranges(words.starts, result_lengths)],
            lengths_to_offsets(result_lengths),
        )

    def merge_one(self, symbols: list[int]) -> list[int]:
        """Merge the symbols of a single word of any length, using a heap over a doubly linked list."""
        symbols, end = [*symbols, -1], len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 2))

        def rank_at(pos: int) -> int | None:
            if symbols[pos] < 0 or next_pos[pos] == end:
                return None
            return self._rank_of.get(symbols[pos] * self.size + symbols[next_pos[pos]])

        heap = [
            rank << 32 | pos for pos in range(end) if (rank := rank_at(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if rank_at(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = int(self._products[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed in (prev_pos[pos], pos):
                    if (rank := rank_at(changed)) is not None:
                        heapq.heappush(heap, rank << 32 | changed)
        return [symbol for symbol in symbols if symbol >= 0]

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of token ids. Invalid UTF-8 becomes U+FFFD, and an end-of-word suffix becomes a space."""
        token_bytes = self.spellings.take(ids.values)
        if self.ends_word.any():
            is_word_end = self.ends_word[ids.values]
            with_spaces = np.insert(
                token_bytes.values, token_bytes.offsets[1:][is_word_end], ord(" ")
            )
            token_bytes = Ragged(
                with_spaces, token_bytes.offsets + lengths_to_offsets(is_word_end)
            )
        return [
            str(text.data, "utf-8", "replace")
            for text in token_bytes.joined(ids.offsets)
        ]
