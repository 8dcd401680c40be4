"""Candidate search over SimHash fingerprints using the pigeonhole principle.

Each line has several independent fingerprints, split into 8-bit blocks. Two fingerprints whose
Hamming distance is less than their block count must match on at least one block, and nearly all
pairs at twice that distance do too. Two lines are candidates if they match on a block of every
fingerprint and their overall Hamming distance is small.

Lines can therefore be bucketed by each block of the first fingerprint, oversized buckets split by
each block of the second, and so on. The partitioning depth affects cost, never the candidate set.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, pairwise
from typing import NamedTuple, Protocol

import numpy as np

from repovitals.llm import arrays
from repovitals.llm.simhash import bit_distance
from repovitals.llm.words import WordBuffer

# Above this many comparisons per line, splitting buckets is cheaper than scanning them.
CROWDED = 300

_NEIGHBOURS = 3
_STEP_BATCH_SIZE = 16
_SAMPLE_SIZE = 128
_BATCH_SIZE = 1 << 15
_PARTITION_BATCH_SIZE = 1 << 17
# Approximate per-line cost of a random-access gather relative to a sequential scan.
_GATHER_COST = 10
_SUFFICIENT_WORD_COUNT = 30
_MAX_STD_DEVS = 3.5
# Prevents floating-point error from truncating a quotient such as 4 / 0.8 to the wrong integer.
_EPSILON = 1e-6


class LineGroups(Protocol):
    """A grouping of lines that receives candidate pairs whose lines are in different groups."""

    labels: np.ndarray

    def offer(self, a: np.ndarray, b: np.ndarray) -> None:
        """Process candidate pairs, assigning the same label to lines that belong together."""


def hash_words(words: WordBuffer) -> np.ndarray:
    """Return a uint32 hash of each word, with the low bit set for words over three bytes long."""
    return words.hashes().astype(np.uint32) << 1 | (np.diff(words.edges) > 4)


def simhash_features(
    words: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit SimHash feature hashes and the number of features per line.

    Each occurrence of a word is hashed separately, so feature overlap equals word overlap. Short
    words appear in most lines and would skew the buckets. They are dropped gradually, in hash order,
    as a line's long-word count grows, because a hard cutoff would separate similar lines.
    """
    is_long = words & 1 == 1
    n_long = np.add.reduceat(
        is_long, arrays.sizes_to_offsets(sizes)[:-1], dtype=np.int64
    )
    keep_fraction = np.clip(
        1.5 - 1.5 * n_long / np.maximum(_SUFFICIENT_WORD_COUNT, sizes / 3), 0, 1
    )
    is_feature = is_long | (
        words
        < (keep_fraction * np.iinfo(np.uint32).max).astype(np.uint32).repeat(sizes)
    )
    entries = np.sort((arrays.segment_ids(sizes) << 32 | words)[is_feature])
    features = entries << 32
    repeats = np.flatnonzero(entries[1:] == entries[:-1]) + 1
    features[repeats] |= repeats - entries.searchsorted(entries[repeats])
    return arrays.mix64(features.view(np.uint64)), np.bincount(entries >> 32)


def compute_fingerprints(
    words: np.ndarray, sizes: np.ndarray, blocks: Sequence[int]
) -> np.ndarray:
    """Return one row of SimHash bytes per line, computed from its :func:`simhash_features`.

    ``words`` holds the word hashes from :func:`hash_words`.
    """
    hashes, counts = simhash_features(words, sizes)
    hashes = np.append(hashes, np.uint64(0))
    starts = arrays.sizes_to_offsets(counts)
    multipliers = (
        arrays.mix64(np.arange(1, sum(blocks) // 8 + 1, dtype=np.uint64))[:, None] | 1
    )
    fingerprints = np.empty((len(sizes), len(multipliers)), np.uint64)
    padded_sizes = 1 << np.ceil(np.log2(counts)).astype(np.int64)
    for padded_size in arrays.distinct(padded_sizes):
        indices, batch_size = (
            np.flatnonzero(padded_sizes == padded_size),
            2 * _BATCH_SIZE // padded_size // len(multipliers) + 1,
        )
        for lines in (
            indices[start : start + batch_size]
            for start in range(0, len(indices), batch_size)
        ):
            # One zero-padded column per line. The padding stays zero when it is rehashed.
            rows = np.arange(padded_size)[:, None]
            features = hashes.take(
                np.where(rows < counts[lines], starts[lines] + rows, -1)
            )
            features = features[:, None] * multipliers
            features ^= features >> 32
            fingerprints[lines] = _bits_above_threshold(counts[lines] // 2, features).T
    return fingerprints.view(np.uint8)


def fingerprint_slices(blocks: Sequence[int]) -> list[slice]:
    """Return the slice of each fingerprint within a row from :func:`compute_fingerprints`."""
    return [slice(*bounds) for bounds in pairwise(accumulate(blocks, initial=0))]


def first_matching_path(
    block_matches: np.ndarray, levels: Sequence[slice]
) -> np.ndarray | int:
    """Return, for each pair, the index of the path through the first matching block per level."""
    path = 0
    for blocks in levels:
        path = path * (blocks.stop - blocks.start) + block_matches[:, blocks].argmax(
            axis=1
        )
    return path


def max_match_length(sizes: np.ndarray, least: float) -> np.ndarray:
    """Return, for each line size, the largest word count that can reach similarity ``least``."""
    return np.minimum(sizes / least + _EPSILON, np.iinfo(np.int32).max).astype(np.int64)


def max_hamming_distance(num_bits: int, least: float) -> int:
    """Return a Hamming distance threshold that lines with similarity ``least`` rarely exceed."""
    flip_prob = math.acos(least) / math.pi
    return math.ceil(
        num_bits * flip_prob
        + _MAX_STD_DEVS * math.sqrt(num_bits * flip_prob * (1 - flip_prob))
    )


class _SortedBuckets(NamedTuple):
    """Lines sorted by ``key``. Each is compared with later lines whose key is at most its ``reach``.

    The key orders lines by bucket, then by size. ``level`` is the number of fingerprints they have
    been partitioned by, and ``path + (key >> shift)`` is the index of the block path through those.
    """

    line: np.ndarray
    key: np.ndarray
    reach: np.ndarray
    level: int = 0
    path: int = 0
    shift: int = 62


class CandidateSearch:
    """Finds candidate pairs among lines that share a block of the first ``depth`` fingerprints.

    Adjacent lines are compared first, which connects clusters of near-duplicates. A cluster is then
    compared only with lines outside it, so its cost is linear in its size.
    """

    def __init__(
        self,
        fingerprints: np.ndarray,
        sizes: np.ndarray,
        blocks: Sequence[int],
        depth: int,
        least: float,
    ) -> None:
        self._prints = np.ascontiguousarray(fingerprints).view(np.uint64)
        self._sizes = sizes
        self._longest = max_match_length(sizes, least)
        self._levels = fingerprint_slices(blocks)[depth:]
        self._limit = max_hamming_distance(8 * sum(blocks), least)
        # Prefilter on the last 128 bits, which rejects nearly all pairs before the full comparison.
        self._tails = np.ascontiguousarray(self._prints.T[-2:])
        self._tail_limit = max_hamming_distance(64 * len(self._tails), least)

    def run(self, groups: LineGroups) -> None:
        """Pass each candidate pair to ``groups`` unless its lines are already in the same group."""
        lines = np.argsort(self._sizes)
        max_key = self._sizes[lines].searchsorted(self._longest[lines], "right") - 1
        self._search(_SortedBuckets(lines, np.arange(len(lines)), max_key), groups)

    def _search(self, buckets: _SortedBuckets, groups: LineGroups) -> None:
        line, key, max_key = buckets[:3]
        suffixes, step = self._tails.take(line, axis=1), 1
        if (key[CROWDED:] <= max_key[:-CROWDED]).any():
            step = self._sweep(buckets, suffixes, range(1, _NEIGHBOURS + 1), groups)
            run_ids = np.cumsum(np.diff(groups.labels[line], prepend=-1) != 0)
            comparisons = run_ids[key.searchsorted(max_key, "right") - 1] - run_ids
            if comparisons.mean() > CROWDED and buckets.level < len(self._levels):
                return self._divide(buckets, groups)
        stop = step
        while step == stop:
            stop += _STEP_BATCH_SIZE
            step = self._sweep(buckets, suffixes, range(step, stop), groups)
        self._finish(buckets, suffixes, step, groups)

    def _sweep(
        self,
        buckets: _SortedBuckets,
        suffixes: np.ndarray,
        steps: range,
        groups: LineGroups,
    ) -> int:
        """Compare every line with the lines ``steps`` ahead, while a full scan is worth its cost.

        Returns the first step that was not processed.
        """
        steps = _select_sweep_steps(buckets, steps, groups.labels)
        line_count = len(buckets.line)
        if not steps:
            return steps.start
        distances = _hamming_distances_by_step(suffixes, steps)
        close = np.flatnonzero(distances.min(axis=0) <= self._tail_limit)
        step_indices, close_indices = np.nonzero(
            distances.take(close, axis=1) <= self._tail_limit
        )
        a = close.take(close_indices)
        b = a + step_indices + steps.start
        in_range = (b < line_count) & (
            buckets.key.take(b, mode="clip") <= buckets.reach.take(a)
        )
        self._offer(buckets, a[in_range], b[in_range], groups)
        return steps.stop

    def _finish(
        self,
        buckets: _SortedBuckets,
        suffixes: np.ndarray,
        step: int,
        groups: LineGroups,
    ) -> None:
        """Run the remaining comparisons for the few lines whose range extends ``step`` or more ahead."""
        left = np.flatnonzero(buckets.key[step:] <= buckets.reach[:-step])
        right = left + step
        stops = buckets.key.searchsorted(buckets.reach[left], "right")
        while len(left):
            if (stops - right).sum() > len(buckets.line):
                right = _skip_same_group(groups.labels, buckets.line, left, right)
            counts = np.clip(
                stops - right, 0, max(_BATCH_SIZE, len(buckets.line)) // len(left)
            )
            b = arrays.concat_ranges(right, counts)
            left_suffixes = suffixes.take(left, axis=1).repeat(counts, axis=1)
            close = np.flatnonzero(
                self._are_close(left_suffixes, suffixes.take(b, axis=1))
            )
            self._offer(
                buckets,
                left[counts.cumsum().searchsorted(close, "right")],
                b[close],
                groups,
            )
            has_more = (right := right + counts) < stops
            left = left[has_more]
            right = right[has_more]
            stops = stops[has_more]

    def _divide(self, buckets: _SortedBuckets, groups: LineGroups) -> None:
        """Partition the buckets by each block of the next fingerprint and search recursively."""
        blocks = self._levels[buckets.level]
        paths = buckets.key >> buckets.shift
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(paths)) + 1, len(paths)]
        ):
            line, key, max_key = (column[start:stop] for column in buckets[:3])
            values = self._prints.take(line, axis=0).view(np.uint8)[:, blocks].T.copy()
            path = (buckets.path + int(paths[start])) * len(values)
            # Each new key packs the block index, the block value and the line's previous position.
            position_bits = len(line).bit_length()
            batch_size = max(1, _PARTITION_BATCH_SIZE // len(line))
            positions = np.arange(
                len(line), dtype=np.int32 if position_bits < 23 else np.int64
            )
            window_sizes = (key.searchsorted(max_key, "right") - 1 - positions).astype(
                positions.dtype
            )
            for first_block in range(0, len(values), batch_size):
                batch = values[first_block : first_block + batch_size]
                # A stable sort of single bytes is a counting sort.
                order = batch.argsort(kind="stable")
                keys = np.array(list(map(np.take, batch, order)), positions.dtype)
                keys |= np.arange(len(keys), dtype=keys.dtype)[:, None] << 8
                keys <<= position_bits
                keys |= order.astype(keys.dtype)
                keys, order = keys.ravel(), order.ravel()
                path_fields = buckets.level + 1, path + first_block, position_bits + 8
                sub_buckets = _SortedBuckets(
                    line.take(order),
                    keys,
                    keys + window_sizes.take(order),
                    *path_fields,
                )
                self._search(sub_buckets, groups)

    def _are_close(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return reduce(np.add, map(bit_distance, a, b)) <= self._tail_limit

    def _offer(
        self, buckets: _SortedBuckets, a: np.ndarray, b: np.ndarray, groups: LineGroups
    ) -> None:
        """Filter pairs to candidates and submit each only from the first bucket its lines share."""
        keys = buckets.key.take(a)
        a = buckets.line.take(a)
        b = buckets.line.take(b)
        unconnected = np.flatnonzero(groups.labels.take(a) != groups.labels.take(b))
        diff_bits = self._prints.take(a[unconnected], axis=0) ^ self._prints.take(
            b[unconnected], axis=0
        )
        close = np.flatnonzero(np.bitwise_count(diff_bits).sum(axis=1) <= self._limit)
        if not len(close):
            return
        indices = unconnected[close]
        block_matches = diff_bits.take(close, axis=0).view(np.uint8) == 0
        a = a[indices]
        b = b[indices]
        paths = buckets.path + (keys[indices] >> buckets.shift)
        is_candidate = (
            first_matching_path(block_matches, self._levels[: buckets.level]) == paths
        )
        for blocks in self._levels[buckets.level :]:
            is_candidate &= block_matches[:, blocks].any(axis=1)
        _submit_candidate_pairs(a[is_candidate], b[is_candidate], groups)


def _select_sweep_steps(
    buckets: _SortedBuckets, steps: range, labels: np.ndarray
) -> range:
    """Return the prefix of ``steps`` at which many lines pair with a line from another group.

    This is estimated from an evenly spaced sample, which affects how pairs are enumerated but never
    which pairs are found.
    """
    line, key, max_key = buckets[:3]
    left = np.arange(0, len(line), len(line) // _SAMPLE_SIZE + 1)
    right = left + np.arange(steps.start, steps.stop)[:, None]
    needs_comparison = (right < len(line)) & (
        key.take(right, mode="clip") <= max_key.take(left)
    )
    needs_comparison &= labels.take(line.take(right, mode="clip")) != labels.take(
        line.take(left)
    )
    should_scan = _GATHER_COST * needs_comparison.sum(axis=1) > len(left)
    return steps[: [*should_scan, False].index(False)]


def _hamming_distances_by_step(suffixes: np.ndarray, steps: range) -> np.ndarray:
    """Return, per step, the Hamming distance from each column to the one that far ahead, if any.

    All steps are computed for one chunk before moving to the next, for CPU cache locality.
    """
    words = suffixes.ravel()
    distances = np.zeros((len(steps), len(words)), np.uint8)
    buffer = np.empty(_BATCH_SIZE, np.uint64)
    for start in range(0, len(words), _BATCH_SIZE):
        for step, row in zip(steps, distances):
            shifted = words[start + step : start + step + _BATCH_SIZE]
            chunk = slice(start, start + len(shifted))
            np.bitwise_count(
                np.bitwise_xor(words[chunk], shifted, buffer[: len(shifted)]),
                row[chunk],
            )
    return reduce(np.add, distances.reshape(len(steps), *suffixes.shape).swapaxes(0, 1))


def _submit_candidate_pairs(a: np.ndarray, b: np.ndarray, groups: LineGroups) -> None:
    """Submit pairs to ``groups``. Large batches try one pair per pair of groups first.

    The rest are submitted only if still unconnected. A line missed by the neighbour pass pairs with
    much of its cluster at once, and a single check is enough to connect it.
    """
    if len(a) > CROWDED:
        low, high = np.sort([groups.labels[a], groups.labels[b]], axis=0).astype(
            np.int64
        )
        first_indices = np.unique(low << 32 | high, return_index=True)[1]
        groups.offer(a[first_indices], b[first_indices])
        remaining = groups.labels[a] != groups.labels[b]
        remaining[first_indices] = False
        a, b = a[remaining], b[remaining]
    if len(a):
        groups.offer(a, b)


def _skip_same_group(
    labels: np.ndarray, lines: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Advance each ``right`` position past the run of lines in ``left``'s group, if many are in one."""
    same_group = labels[lines[left]] == labels[lines[right]]
    if _GATHER_COST * same_group.sum() > len(left):
        run_ends = np.flatnonzero(np.diff(labels[lines], append=-1) != 0) + 1
        right[same_group] = run_ends[run_ends.searchsorted(right[same_group], "right")]
    return right


def _bits_above_threshold(thresholds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return, for each column, the bits that are set in more rows than the column's threshold.

    The row count must be a power of 2. A bit-sliced adder repeatedly adds one half of the rows to
    the other, for all 64 bits at once: ``bit_planes[k]`` holds bit ``k`` of every count. The sums
    overwrite ``hashes`` in place, which keeps them in the CPU cache.
    """
    bit_planes = [hashes]
    while half := len(bit_planes[0]) // 2:
        a, b = bit_planes[0][:half], bit_planes[0][half:]
        carry = a & b
        a ^= b
        for plane in bit_planes[1:]:
            a, b = plane[:half], plane[half:]
            a ^= b
            # The carry propagates where the two bits differ; otherwise it takes their shared value.
            carry_diff = carry ^ b
            carry_diff &= a
            a ^= carry
            carry = np.bitwise_xor(carry_diff, b, out=b)
        bit_planes = [*(plane[:half] for plane in bit_planes), carry]
    exceeds = np.uint64(0)
    for bit_index, (plane,) in enumerate(bit_planes):
        exceeds = np.where(
            thresholds >> bit_index & 1, exceeds & plane, exceeds | plane
        )
    return exceeds
