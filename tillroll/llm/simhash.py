"""SimHash fingerprints of weighted feature windows, and a multi-index for searching within a Hamming radius.

See Charikar, "Similarity estimation techniques from rounding algorithms", STOC 2002, and Norouzi, Punjani and
Fleet, "Fast search in Hamming space with multi-index hashing", CVPR 2012.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np

from tillroll.llm.ragged import Ragged, slices_by_size, lengths_to_offsets

_BLOCKS = 8
_BLOCK_VALUES = 256
_HITS_PER_BATCH = 1 << 20


def _split_blocks(values: np.ndarray) -> np.ndarray:
    return values.astype("<u8").view(np.uint8).reshape(-1, _BLOCKS)


def compute_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit SimHash for each window of features by a weighted majority vote on each bit."""
    signs = np.unpackbits(_split_blocks(hashes), axis=1).view(np.int8) * 2 - 1
    cumulative_votes = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(
        signs * weights.astype(np.int32)[:, None], axis=0, out=cumulative_votes[1:]
    )
    return (
        np.packbits(cumulative_votes[stops] > cumulative_votes[starts], axis=1)
        .view("<u8")
        .reshape(-1)
    )


@cache
def _probe_masks(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return block indices and XOR masks such that any two fingerprints within ``radius`` match on some probe.

    The per-block thresholds sum to more than the radius, so by the pigeonhole principle at least one block differs
    in fewer bits than its threshold.
    """
    thresholds = (radius + _BLOCKS - np.arange(_BLOCKS)) // _BLOCKS
    return np.nonzero(np.bitwise_count(np.arange(_BLOCK_VALUES)) < thresholds[:, None])


def build_index(fingerprints: np.ndarray, radius: int) -> Ragged:
    """Map each (block, value) bucket to the fingerprints whose block is within probe distance of that value."""
    blocks, masks = _probe_masks(radius)
    buckets = (
        (blocks * _BLOCK_VALUES + (_split_blocks(fingerprints)[:, blocks] ^ masks))
        .astype(np.int16)
        .ravel()
    )
    entries = np.argsort(buckets, kind="stable") // len(masks)
    return Ragged(
        entries.astype(np.int32),
        lengths_to_offsets(np.bincount(buckets, minlength=_BLOCKS * _BLOCK_VALUES)),
    )


def find_within_radius(
    index: Ragged, fingerprints: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all distinct (query, fingerprint) index pairs within the Hamming radius, in batches of bounded size."""
    buckets = _split_blocks(queries) + np.arange(_BLOCKS) * _BLOCK_VALUES
    for query_slice in slices_by_size(
        index.lengths[buckets].sum(axis=1), _HITS_PER_BATCH
    ):
        hits = index.take(buckets[query_slice].ravel())
        query_ids = hits.row_numbers() // _BLOCKS + query_slice.start
        in_radius = (
            np.bitwise_count(queries[query_ids] ^ fingerprints[hits.values]) <= radius
        )
        yield np.divmod(
            np.unique(
                query_ids[in_radius] * len(fingerprints) + hits.values[in_radius]
            ),
            len(fingerprints),
        )
