"""Multi-pattern byte string search using the Wu-Manber algorithm (1994).

A window the length of the shortest pattern slides over the text. The hash of its last block gives
the distance it can shift without skipping a match. When the shift is zero, the hash of the first
and last blocks selects a bucket of candidate patterns, which are verified against the text.

The text is split into chunks with one window each, so NumPy advances thousands of windows per step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from repovitals.llm.arrays import (
    LOW_BYTE_MASKS,
    chunk_by_size,
    sliding_uint64,
    mix64,
    concat_ranges,
)

# Group patterns by length so that a few short patterns do not reduce every shift.
_LENGTH_CLASSES = (1, 8, 24, np.inf)
_MAX_WINDOW = 64
_CHUNK_SIZE = 512
_COMPARISONS_PER_BATCH = 1 << 20


class WuManber:
    """Matcher for the patterns ``data[start : start + length]``, which may overlap but not be empty."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._data = data
        self._starts = starts
        self._lengths = lengths
        self._patterns: np.ndarray | None = None
        length_classes = (
            np.flatnonzero((low <= lengths) & (lengths < high))
            for low, high in pairwise(_LENGTH_CLASSES)
        )
        self._tables = [
            _LookupTables(
                sliding_uint64(data),
                pattern_ids,
                starts[pattern_ids],
                int(lengths[pattern_ids].min()),
            )
            for pattern_ids in length_classes
            if len(pattern_ids)
        ]

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``data`` and pattern id of every match, in no particular order."""
        text = sliding_uint64(data)
        empty = np.empty(0, np.int64)
        match_positions, match_ids = [empty], [empty]
        for tables in self._tables:
            for positions, pattern_ids in tables.candidates(text):
                is_match = self._confirm(text, positions, pattern_ids)
                match_positions.append(positions[is_match])
                match_ids.append(pattern_ids[is_match])
        return np.concatenate(match_positions), np.concatenate(match_ids)

    def _confirm(
        self, text: np.ndarray, positions: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        """Verify candidates eight bytes at a time, dropping each at its first mismatch."""
        if self._patterns is None:
            self._patterns = sliding_uint64(self._data)
        starts = self._starts[pattern_ids]
        lengths = self._lengths[pattern_ids]
        is_match = np.zeros(len(positions), bool)
        pending = np.flatnonzero(positions + lengths < len(text))
        offset = 0
        while len(pending):
            remaining = lengths[pending] - offset
            diff = (
                text[positions[pending] + offset]
                ^ self._patterns[starts[pending] + offset]
            )
            is_equal = diff & LOW_BYTE_MASKS[np.minimum(remaining, 8)] == 0
            is_match[pending[is_equal & (remaining <= 8)]] = True
            pending = pending[is_equal & (remaining > 8)]
            offset = offset + 8
        return is_match


class _LookupTables:
    """The shift table and hash buckets for the first ``width`` bytes of a group of patterns."""

    def __init__(
        self, data: np.ndarray, pattern_ids: np.ndarray, starts: np.ndarray, width: int
    ):
        self.width = min(width, _MAX_WINDOW)
        self.block = min(8, (self.width + 1) // 2)
        self.last_block = self.width - self.block
        self.bits = min(24, (16 * len(starts) * self.width).bit_length())

        self.shifts = np.full(1 << self.bits, self.last_block + 1, np.uint8)
        for offset in range(self.last_block + 1):
            self.shifts[self._slots(data, starts + offset)] = self.last_block - offset
        keys = self._bucket_keys(data, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.numbers = pattern_ids[order].astype(np.int32)

    def candidates(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate matches as parallel arrays of positions and pattern ids."""
        positions = self.stops(text)
        keys = self._bucket_keys(text, positions)
        bucket_starts = np.searchsorted(self.keys, keys)
        has_bucket = self.keys.take(bucket_starts, mode="clip") == keys
        positions = positions[has_bucket]
        bucket_starts = bucket_starts[has_bucket]
        sizes = np.searchsorted(self.keys, keys[has_bucket], "right") - bucket_starts
        for batch in chunk_by_size(sizes, _COMPARISONS_PER_BATCH):
            yield np.repeat(positions[batch], sizes[batch]), self.numbers[
                concat_ranges(bucket_starts[batch], sizes[batch])
            ]

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return the window positions where the shift is zero."""
        limit = len(text) - self.width
        positions = np.arange(0, limit, _CHUNK_SIZE)
        chunk_ends = np.minimum(positions + _CHUNK_SIZE, limit)
        hits = [positions[:0]]
        while len(positions):
            shift = self.shifts[self._slots(text, positions + self.last_block)]
            hits.append(positions[shift == 0])
            positions = positions + np.maximum(shift, 1)
            if not (in_bounds := positions < chunk_ends).all():
                positions = positions[in_bounds]
                chunk_ends = chunk_ends[in_bounds]
        return np.concatenate(hits)

    def _slots(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        hashes = (data[positions] & LOW_BYTE_MASKS[self.block]) * np.uint64(
            0x9E3779B97F4A7C15
        )
        return (hashes >> (64 - self.bits)).view(np.int64)

    def _bucket_keys(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        mask = LOW_BYTE_MASKS[self.block]
        return mix64(data[positions + self.last_block] & mask) + (
            data[positions] & mask
        )
