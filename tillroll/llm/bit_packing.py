"""Bit packing of token ids at a fixed width of 1 to 32 bits, least significant bit first, in byte-aligned blocks.

A group of eight n-bit ids occupies exactly n bytes. Each of the eight positions (lanes) therefore has the same
bit offset in every group, so packing and unpacking a lane is vectorized across all groups.
"""

import numpy as np

BLOCK_IDS = 4096

_GROUPS_PER_CHUNK = 1 << 14


def bits_for(vocabulary_size: int) -> int:
    """Return the minimum bit width needed to represent every id in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def _byte_layout(bit_width: int) -> list[tuple[int, int, int]]:
    """Return (lane, byte index, the byte's bit offset relative to the id) for each byte an id in a group spans."""
    if not 1 <= bit_width <= 32:
        raise ValueError("ids take 1 to 32 bits")
    spans = (
        (
            lane,
            range(lane * bit_width // 8, (lane * bit_width + bit_width - 1) // 8 + 1),
        )
        for lane in range(8)
    )
    return [
        (lane, byte, 8 * byte - lane * bit_width)
        for lane, byte_range in spans
        for byte in byte_range
    ]


def pack(ids: np.ndarray, bit_width: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit-pack ``ids`` and return the packed bytes and block offsets, including the final end offset."""
    if int(ids.min(initial=0)) < 0 or int(ids.max(initial=0)) >> bit_width:
        raise ValueError(f"an id does not fit {bit_width} bits")
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint32)
    groups.reshape(-1)[: len(ids)] = ids
    packed = np.zeros((len(groups), bit_width), np.uint8)
    for start in range(0, len(groups), _GROUPS_PER_CHUNK):
        lanes = groups[start : start + _GROUPS_PER_CHUNK].T
        target = packed[start : start + _GROUPS_PER_CHUNK].T
        for lane, byte, shift in _byte_layout(bit_width):
            target[byte] |= (
                lanes[lane] >> shift if shift >= 0 else lanes[lane] << -shift
            ).astype(np.uint8)
    return packed.reshape(-1), np.append(
        np.arange(0, packed.size, BLOCK_IDS // 8 * bit_width), packed.size
    )


def unpack(
    packed: np.ndarray, block_offsets: np.ndarray, bit_width: int, start: int, stop: int
) -> np.ndarray:
    """Unpack the ids at positions ``[start, stop)``, reading only the blocks that contain them."""
    start_block = start // BLOCK_IDS
    stop_block = -(-stop // BLOCK_IDS)
    packed_groups = packed[
        block_offsets[start_block] : block_offsets[stop_block]
    ].reshape(-1, bit_width)
    groups = np.zeros((len(packed_groups), 8), np.uint32)
    for lane, byte, shift in _byte_layout(bit_width):
        byte_values = packed_groups[:, byte].astype(np.uint32)
        groups[:, lane] |= byte_values << shift if shift >= 0 else byte_values >> -shift
    groups &= np.uint32((1 << bit_width) - 1)
    return groups.reshape(-1)[
        start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS
    ]
