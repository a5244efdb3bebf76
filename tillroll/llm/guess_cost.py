"""Estimate password strength as the number of guesses needed by an attacker who tries common patterns first.

The value is segmented into words, dates, repeats, keyboard walks and brute-force spans at minimum cost. The cost is
the log10 of the product of the parts' guess counts, with a penalty for each additional part. See Wheeler, "zxcvbn:
low-budget password strength estimation", USENIX Security 2016.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain, product
from typing import NamedTuple

import numpy as np

SHORTEST_WORD, LONGEST_WORD = 3, 20

# US keyboard rows as (unshifted keys, shifted keys, horizontal offset in key widths).
KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.75),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.25),
)
# Leetspeak characters and the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

_KEY_POSITIONS = {
    key: (row, offset + column)
    for row, (*layers, offset) in enumerate(KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
}
_ADJACENT_KEY_DIRECTIONS = {
    a + b: (b_row - a_row, b_column > a_column)
    for (a, (a_row, a_column)), (b, (b_row, b_column)) in product(
        _KEY_POSITIONS.items(), repeat=2
    )
    if abs(a_row - b_row) <= 1 and 0 < abs(a_column - b_column) <= 1
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_UNLEET = str.maketrans(LEET_SUBSTITUTIONS)

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DATE_PATTERNS = [(re.compile(f"(?=({_YEAR})())"), 200)] + [
    (re.compile(rf"(?=({first}([-./_]?){second}\2{third}))"), 366 * num_years)
    for year, num_years in ((_YEAR, 200), ("[0-9]{2}", 100))
    for first, second, third in (
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
        (year, _MONTH, _DAY),
    )
]

# Costs in log10 guesses: per brute-force character, per additional part, and per spelling variant.
_CHARACTER = 1.0
_PART = 0.5
_VARIANT = math.log10(4)
# Longer keyboard walks are split into several parts; longer repeating units are not detected as repeats.
_LONGEST_WALK, _LONGEST_UNIT = 16, 16


class Part(NamedTuple):
    """The span ``value[start:stop]``, matched by a single pattern."""

    start: int
    stop: int
    pattern: str
    cost: float


def _words(value: str, ranks: Mapping[str, int]) -> Iterator[Part]:
    lowered = value.translate(_LOWER)
    for spelling in dict.fromkeys([lowered, lowered.translate(_UNLEET)]):
        for start in range(len(value)):
            for stop in range(
                start + SHORTEST_WORD, min(start + LONGEST_WORD, len(value)) + 1
            ):
                if rank := ranks.get(spelling[start:stop]):
                    has_uppercase = value[start:stop] != lowered[start:stop]
                    num_variants = has_uppercase + (
                        lowered[start:stop] != spelling[start:stop]
                    )
                    yield Part(
                        start, stop, "word", math.log10(rank) + num_variants * _VARIANT
                    )


def _match_dates(value: str) -> Iterator[Part]:
    for pattern, guesses in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield Part(
                *match.span(1), "date", math.log10(guesses) + bool(match[2]) * _VARIANT
            )


def _match_repeats(value: str, ranks: Mapping[str, int]) -> Iterator[Part]:
    codes = np.frombuffer(value.encode("utf-32-le"), np.uint32)
    for period in range(1, min(_LONGEST_UNIT, len(value) // 2) + 1):
        runs = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, stop in runs[runs[:, 1] - runs[:, 0] >= period].tolist():
            repeats = (stop - start) // period + 1
            unit = value[start : start + period]
            if unit not in (unit + unit)[1:-1]:
                yield Part(
                    start,
                    start + repeats * period,
                    "repeat",
                    min_cost_segmentation(unit, ranks)[0] + math.log10(repeats),
                )


def _match_keyboard_walks(value: str) -> Iterator[Part]:
    directions = [
        _ADJACENT_KEY_DIRECTIONS.get(value[i : i + 2]) for i in range(len(value))
    ]
    for start in range(len(value)):
        turns = 0
        for last in range(start + 1, start + _LONGEST_WALK):
            if directions[last - 1] is None:
                break
            turns += last == start + 1 or directions[last - 1] != directions[last - 2]
            if last - start >= 2:
                yield Part(
                    start,
                    last + 1,
                    "keyboard",
                    math.log10(len(_KEY_POSITIONS) * (last - start) * 5**turns),
                )


def candidate_parts(value: str, ranks: Mapping[str, int]) -> Iterator[Part]:
    """Return all pattern matches in a value. ``ranks`` maps lowercase words to frequency rank (1 is most common)."""
    return chain(
        _words(value, ranks),
        _match_dates(value),
        _match_repeats(value, ranks),
        _match_keyboard_walks(value),
    )


def min_cost_segmentation(
    value: str, ranks: Mapping[str, int]
) -> tuple[float, list[Part]]:
    """Return the minimum cost of a value and the parts that achieve it, in time linear in the value's length."""
    parts_by_stop = defaultdict(list)
    for part in candidate_parts(value, ranks):
        parts_by_stop[part.stop].append(part)
    costs = [-_PART]
    backpointers = [None]
    brute_start = 0
    for stop in range(1, len(value) + 1):
        if costs[stop - 1] < costs[brute_start] + (stop - 1 - brute_start) * _CHARACTER:
            brute_start = stop - 1
        brute_force = Part(
            brute_start, stop, "brute force", (stop - brute_start) * _CHARACTER
        )
        best = min(
            [*parts_by_stop.pop(stop, ()), brute_force],
            key=lambda part: costs[part.start] + part.cost,
        )
        costs.append(costs[best.start] + best.cost + _PART)
        backpointers.append(best)

    parts, stop = [], len(value)
    while stop:
        parts.append(backpointers[stop])
        stop = parts[-1].start
    return max(costs[-1], 0.0), parts[::-1]
