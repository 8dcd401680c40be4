"""SWAR (SIMD within a register) rank/select over byte masks, eight bytes per 64-bit word.

A mask flags a byte by setting its high bit. Bytes are never scanned individually, and the flagged
positions are never materialised (Vigna, "Broadword Implementation of Rank/Select Queries", 2008).
"""

from __future__ import annotations

import numpy as np

from repovitals.llm.arrays import LOW_BYTE_MASKS, sizes_to_offsets

_ONES = np.uint64(0x0101010101010101)
_HIGH_BITS = np.uint64(0x8080808080808080)
_LOW_BITS = ~_HIGH_BITS


def to_uint64_words(data: np.ndarray) -> np.ndarray:
    """Pack bytes into little-endian 64-bit words, padded with at least one zero byte."""
    words = np.zeros(len(data) // 8 + 1, "<u8")
    words.view(np.uint8)[: len(data)] = data
    return words


def byte_equality_mask(words: np.ndarray, byte: int) -> np.ndarray:
    """Flag the bytes equal to ``byte``. Only the low seven bits are added, so no carry crosses bytes."""
    difference = words ^ _ONES * np.uint64(byte)
    return ~(((difference & _LOW_BITS) + _LOW_BITS) | difference) & _HIGH_BITS


def character_ends(words: np.ndarray) -> np.ndarray:
    """Flag the last byte of each UTF-8 character: one not followed by a continuation byte."""
    starts = (~words | words << 1) & _HIGH_BITS
    ends = starts >> 8
    ends[:-1] |= starts[1:] << 56
    return ends


def set_mask_positions(mask: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a copy of the mask with the bytes at ``positions`` also flagged."""
    mask = mask.copy()
    mask.view(np.uint8)[positions] = 0x80
    return mask


class RankIndex:
    """A rank/select index over a byte mask, storing the number of flagged bytes before each word."""

    def __init__(self, mask: np.ndarray) -> None:
        self._marks = mask
        self._before = sizes_to_offsets(np.bitwise_count(mask))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of flagged bytes before each position."""
        word_index = positions >> 3
        return self._before[word_index] + np.bitwise_count(
            self._marks[word_index] & LOW_BYTE_MASKS[positions & 7]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the flagged byte with each of the given 1-based ranks."""
        word_index = np.searchsorted(self._before, ranks) - 1
        target_ranks = (ranks - self._before[word_index]).astype(np.uint64) * _ONES
        # Each byte of the product holds the inclusive prefix sum of the flags within the word.
        prefix_sums = (self._marks[word_index] >> 7) * _ONES
        at_least_target = ((prefix_sums | _HIGH_BITS) - target_ranks) & _HIGH_BITS
        return 8 * word_index + 8 - np.bitwise_count(at_least_target)
