"""Detect credentials in text using fixed patterns and the guess cost of values found in password contexts.

Fixed-pattern matches are always reported: ``assign``, a key such as ``password`` with its value; ``access``, an
access key id; and ``hex``, a long hexadecimal string. Passwords also appear in other contexts: prose, command lines,
URLs and headers. Such a value is reported as ``password`` if it is not a placeholder and has a high guess cost.
Frequent corpus words count as easy guesses, so ordinary prose in any of the corpus's languages is not flagged.

Spans use zero-based code point offsets with an exclusive ``end``. Spans of different kinds may overlap. Null and
empty texts have no spans.
"""

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tillroll.llm import guess_cost
from tillroll.llm.batches import Batches, split_batches, map_batches, map_texts
from tillroll.llm.corpus import most_frequent_words, sanitized_text
from tillroll.llm.words import distinct_normalized_words

# Fixed patterns by kind: (regex, capture group of the value, minimum value length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, "password")

# Keywords that indicate a credential.
_NAME = (
    r"(?i:password|passwd|passphrase|passcode|\bpass\b|pwd|secret|token|(?:api|access|private)[_ -]?key|credentials?"
    r"|passwort|mot de passe|contraseña)"
)
_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;]))"""
# Contexts in which a password may appear. The last matched capture group holds the value.
CONTEXT_PATTERNS = (
    rf"""{_NAME}["']?(?:[ \t]*(?::=|=>|[:=])[ \t]*| (?:is|was|ist|est|es):? +){_VALUE}""",
    rf"--{_NAME} +{_VALUE}",
    rf"(?:Bearer|Authorization: Basic) +{_VALUE}",
    r"://[^\s/:@]+:([^\s/@]+)@",
)
# Common passwords and placeholders, ranked ahead of all other dictionary words.
COMMON_PASSWORDS = (
    "password",
    "123456",
    "12345678",
    "qwerty",
    "admin",
    "letmein",
    "welcome",
    "abc123",
    "changeme",
    "secret",
    "test",
    "example",
    "default",
    "your",
    "here",
    "none",
    "null",
    "true",
    "false",
    "required",
    "redacted",
    "placeholder",
    "token",
    "key",
    "api",
    "iloveyou",
    "monkey",
    "dragon",
    "master",
    "login",
)
DICTIONARY_WORDS = 100_000
# Minimum guess cost (log10) for reporting a value. It exceeds the cost of any single dictionary word.
MIN_GUESSES_LOG10 = 7.0

_COMPILED_SECRET_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), *rule)
    for kind, (pattern, *rule) in SECRET_PATTERNS.items()
}
_COMPILED_CONTEXT_PATTERNS = [
    re.compile(pattern, re.ASCII) for pattern in CONTEXT_PATTERNS
]
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, *_ in SECRET_PATTERNS.values()), *CONTEXT_PATTERNS]
)
# Variables, template fields and function calls, which reference a secret without exposing it.
_PLACEHOLDER = re.compile(r"\$[{(]|\$[A-Z_]+$|[<{]|%\w+%$|[A-Za-z_][\w.]*[\[(]")
_SPAN_FIELDS = "kind:string,start:int,end:int,value_start:int,guesses_log10:double,patterns:array<string>"


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts, replacing those that match no fixed or context pattern with None."""
    # Arrow's if_else with a null returns incorrect bytes for a sliced batch.
    match_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        texts[row].as_py() if is_match else None
        for row, is_match in enumerate(match_mask)
    ]


def _candidates(text: str) -> list[tuple[str, int, int, int]]:
    """Return ``(kind, start, value_start, end)`` for each fixed-pattern match and each candidate password."""
    fixed_spans = [
        (kind, match.start(), *match.span(group))
        for kind, (pattern, group, min_length) in _COMPILED_SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    value_spans = {
        match.span(match.lastindex)
        for pattern in _COMPILED_CONTEXT_PATTERNS
        for match in pattern.finditer(text)
    }
    value_spans -= {(value_start, end) for _, _, value_start, end in fixed_spans}
    return fixed_spans + [
        ("password", start, start, end)
        for start, end in value_spans
        if not _PLACEHOLDER.match(text[start:end])
    ]


def _word_counts(batches: Batches) -> Iterator[Sequence]:
    """Yield each batch's distinct words, their counts, and whether each appears in any candidate value.

    A word's count excludes the texts in which it appears in a candidate value.
    """
    for batch in split_batches(batches, 8 << 20):
        texts, num_rows = batch["text"], len(batch)
        candidate_values = [
            (
                " ".join(text[start:end] for _, _, start, end in _candidates(text))
                if text
                else ""
            )
            for text in _prefilter_texts(texts)
        ]
        vocab, word_ids = distinct_normalized_words(
            pa.concat_arrays([texts, pa.array(candidate_values, texts.type)])
        )
        text_words = word_ids.between(slice(0, num_rows))
        value_words = word_ids.between(slice(num_rows, 2 * num_rows))
        in_value = np.bincount(value_words.values, minlength=len(vocab)) > 0
        positions = np.flatnonzero(in_value[text_words.values])
        word_row_keys = text_words.values[positions] * num_rows + text_words.row_at(
            positions
        )
        excluded = positions[
            np.isin(
                word_row_keys, value_words.values * num_rows + value_words.row_numbers()
            )
        ]
        yield vocab.to_binary(), np.bincount(
            np.delete(text_words.values, excluded), minlength=len(vocab)
        ), in_value


def build_ranked_dictionary(
    docs: DataFrame, max_words: int = DICTIONARY_WORDS
) -> list[str]:
    """Return the common passwords followed by the ``max_words`` most frequent corpus words.

    Ties are broken lexicographically. All documents that contain a word in a candidate credential contribute a total
    of one to its count, so repeating or duplicating a secret does not make it an easy guess.
    """
    texts_df = docs.select(sanitized_text().alias("text"))
    counts_df = map_batches(
        texts_df, _word_counts, "word string, uses bigint, in_value boolean"
    )
    eligible_df = counts_df.filter(
        length("word").between(guess_cost.SHORTEST_WORD, guess_cost.LONGEST_WORD)
    )
    totals_df = eligible_df.groupBy("word").agg(
        (F.sum("uses") + F.max("in_value").cast("bigint")).alias("uses")
    )
    # A word that occurs only once or twice may itself be a secret.
    return list(
        dict.fromkeys(
            [*COMMON_PASSWORDS, *most_frequent_words(totals_df, max_words, min_uses=3)]
        )
    )


def find_secret_spans(
    text: str, ranks: Mapping[str, int], min_cost: float = MIN_GUESSES_LOG10
) -> list[tuple]:
    """Return the secret spans in a text, sorted by start offset and then in ``SECRET_KINDS`` order."""

    def score_candidate(kind: str, start: int, value_start: int, end: int) -> tuple:
        cost, segments = guess_cost.min_cost_segmentation(text[value_start:end], ranks)
        return (
            kind,
            start,
            end,
            value_start,
            cost,
            [segment.pattern for segment in segments],
        )

    candidates = (score_candidate(*candidate) for candidate in _candidates(text))
    spans = [
        span for span in candidates if span[0] in SECRET_PATTERNS or span[4] >= min_cost
    ]
    return sorted(
        spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]), span[2])
    )


def find_secrets(
    docs: DataFrame,
    dictionary: Sequence[str] | None = None,
    min_cost: float = MIN_GUESSES_LOG10,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, with the guess cost and matched patterns of each value.

    ``dictionary`` lists lowercase words, most frequent first, and is broadcast. It defaults to the result of
    ``build_ranked_dictionary``. Texts and values are never truncated. Every input row produces an output row,
    including duplicates and rows with null ids. Other columns are ignored, and empty input produces empty output.
    """
    words = build_ranked_dictionary(docs) if dictionary is None else dictionary
    ranks = docs.sparkSession.sparkContext.broadcast(
        {word: rank for rank, word in enumerate(words, start=1)}
    )

    def scan_batch(texts: pa.Array) -> Sequence:
        return [
            [
                find_secret_spans(text, ranks.value, min_cost) if text else []
                for text in _prefilter_texts(texts)
            ]
        ]

    return map_texts(docs, scan_batch, f"spans array<struct<{_SPAN_FIELDS}>>")
