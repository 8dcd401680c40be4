"""SimHash (Charikar, 2002): 64-bit fingerprints with a small Hamming distance for similar texts."""

from __future__ import annotations

import numpy as np

from repovitals.llm.arrays import sizes_to_offsets, concat_ranges

_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_BYTE_MAX = 255


def compute_majority_bits(hashes: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Return the bitwise strict majority of each consecutive group of unsigned hashes, as int64.

    Counts eight bit positions at once, one per byte of a 64-bit sum, in chunks small enough that
    no byte overflows. An empty group yields zero.
    """
    chunks_per_group = -(-group_sizes // _BYTE_MAX)
    chunk_starts = concat_ranges(
        sizes_to_offsets(group_sizes)[:-1], chunks_per_group, _BYTE_MAX
    )
    counts = np.zeros((len(chunk_starts) + 1, 8, 8), np.uint8)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> bit) & _LOWEST_BIT_OF_EACH_BYTE, chunk_starts)
        counts[1:, :, bit] = sums.view(np.uint8).reshape(-1, 8)
    prefix_sums = counts.reshape(-1, 64).cumsum(axis=0, dtype=np.int32)
    majority = (
        np.diff(prefix_sums[sizes_to_offsets(chunks_per_group)], axis=0)
        > group_sizes[:, None] // 2
    )
    return np.packbits(majority, bitorder="little").view(np.int64)


def bit_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between 64-bit fingerprints."""
    return np.bitwise_count((a ^ b).view(np.uint64))
