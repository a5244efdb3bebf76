"""SetSketch: a mergeable, locality-sensitive summary of a set in 16-bit registers.

Each element draws an exponentially distributed arrival time for each register. A register stores its minimum time
as a truncated logarithm. The fraction of equal registers approximates the Jaccard similarity of two sets, and the
sketch of their union is the element-wise maximum. The base and rate are taken from Ertl, "SetSketch: filling the
gap between MinHash and HyperLogLog", VLDB 2021.
"""

import numpy as np

from tillroll.llm.ragged import Ragged
from tillroll.llm.words import GOLDEN_GAMMA, mix64

BASE = 1.001
RATE = 20.0

_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max
_DRAWS_PER_BATCH = 1 << 16
_SEARCH_STEPS = 30


def sketch(sets: Ragged, num_registers: int) -> np.ndarray:
    """Compute a row of registers for each row of 64-bit hashes. An empty set has all-zero registers.

    Each element generates increasing times with exponential spacings and assigns each to a pseudorandom register.
    It stops once its time exceeds every register minimum of its set, which in a large set is after the first draw.
    """
    min_times = np.full((len(sets), num_registers), np.inf)
    states = sets.values
    rows = sets.row_numbers()
    last_times = np.zeros(len(sets.values))
    while len(states):
        steps = (
            np.arange(
                1,
                min(_DRAWS_PER_BATCH // len(states), num_registers) + 2,
                dtype=np.uint64,
            )[:, None]
            * GOLDEN_GAMMA
        )
        draws = mix64(states + steps)
        times = np.log(((draws >> 24).view(np.int64) + 0.5) * 2.0**-40) / (
            -RATE * num_registers
        )
        times[0] += last_times
        np.cumsum(times, axis=0, out=times)
        register_indices = (draws.view(np.int64) & 0xFFFFFF) * num_registers >> 24
        np.minimum.at(
            min_times.reshape(-1),
            (rows * num_registers + register_indices).ravel(),
            times.ravel(),
        )
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[rows])
        states = states[active] + steps[-1]
        rows = rows[active]
        last_times = times[-1][active]
    return np.clip(
        np.floor(1 - np.log(min_times) / np.log(BASE)), 0, _MAX_REGISTER_VALUE
    ).astype("<u2")


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JointLikelihood:
    """Likelihood model for the Jaccard similarity of pairs of sketches of non-empty sets with known sizes.

    It uses the counts of larger, smaller and equal registers, which are more informative than the equal count alone.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._counts = [
            (left > right).sum(axis=1),
            (left < right).sum(axis=1),
            (left == right).sum(axis=1),
        ]
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self.highest_possible = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of each pair's register counts at the given similarity."""
        left_share = self._left_share
        right_share = 1 - self._left_share
        exclusive_shares = (
            left_share - right_share * similarity,
            right_share - left_share * similarity,
        )
        p_larger, p_smaller = (
            -np.log1p(-share * (BASE - 1) / BASE) / np.log(BASE)
            for share in exclusive_shares
        )
        probabilities = (p_larger, p_smaller, 1 - p_larger - p_smaller)
        return sum(
            count * np.log(np.maximum(p, 1e-300))
            for count, p in zip(self._counts, probabilities)
        )

    def estimate(self) -> np.ndarray:
        """Find each pair's maximum-likelihood similarity. Ternary search works as the log-likelihood is concave."""
        low = np.zeros_like(self.highest_possible)
        high = self.highest_possible
        for _ in range(_SEARCH_STEPS):
            mid_low = (2 * low + high) / 3
            mid_high = (low + 2 * high) / 3
            is_increasing = self.log_likelihood(mid_low) < self.log_likelihood(mid_high)
            low = np.where(is_increasing, mid_low, low)
            high = np.where(is_increasing, high, mid_high)
        return (low + high) / 2
