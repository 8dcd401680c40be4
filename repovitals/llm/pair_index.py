"""Vectorized BPE merging over many words, using an inverted index of pair positions.

Instead of searching each word for its best pair, ranks are processed once in ascending order and
each merge is applied at all of its positions. A merge only changes the adjacent pairs, so the cost
scales with the number of merges, regardless of word length.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from repovitals.llm import arrays

NO_RANK = -1
_GAP, _MERGED_AWAY = -1, -2
# Pairs of ids below this use a dense lookup table. Vocabularies list their base symbols first.
_LOW_IDS = 512


class MergeTable:
    """BPE merge rules as ``(left, right, result)`` token ids, in rank order.

    A merge must not use a token produced by itself or by a later merge. Trained vocabularies
    satisfy this, and it makes a single pass over the ranks equivalent to merging word by word.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        last_rank_by_result = {
            result: rank for rank, (_, _, result) in enumerate(merges)
        }
        for rank, (left, right, _) in enumerate(merges):
            if (
                max(
                    last_rank_by_result.get(left, -1),
                    last_rank_by_result.get(right, -1),
                )
                >= rank
            ):
                raise ValueError(f"merge {rank} uses a token that a later merge makes")
        self.left, self.right, self.result = np.array(merges, np.int32).reshape(-1, 3).T
        pairs = _encode_pairs(self.left, self.right)
        order = np.argsort(pairs, kind="stable")
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, NO_RANK).astype(np.int32)
        low_ids = np.append(np.arange(_LOW_IDS), _GAP)
        self._low_ranks = self._searched(low_ids[:, None], low_ids)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each token pair, or :data:`NO_RANK` if it has no merge rule."""
        if left.max(initial=0) < _LOW_IDS and right.max(initial=0) < _LOW_IDS:
            return self._low_ranks[left, right]
        return self._searched(left, right)

    def order_of(self, ranks: np.ndarray) -> np.ndarray:
        """Return the indices that sort ``ranks``. NumPy uses radix sort if they fit in 16 bits."""
        return (
            (ranks - NO_RANK)
            .astype(np.min_scalar_type(len(self._ranks)))
            .argsort(kind="stable")
        )

    def _searched(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = _encode_pairs(left, right)
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_RANK)


class PairIndex:
    """Words of ``sizes`` symbols in one linked list, with an index from rank to pair positions.

    Index entries are invalidated lazily. When a pair is broken up, its position gets a new rank,
    and the stale entry is skipped when the old rank is processed.
    """

    def __init__(
        self, symbols: np.ndarray, sizes: np.ndarray, merges: MergeTable
    ) -> None:
        self._merges = merges
        self._tokens = np.insert(
            symbols.astype(np.int32), arrays.sizes_to_offsets(sizes), _GAP
        )
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._rank_at = np.full(len(positions), NO_RANK, np.int32)
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._enter(positions[:-1])

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain; return the tokens and each word's offset into them."""
        while self._active:
            self._merge(heapq.heappop(self._active))
        tokens = self._tokens[self._tokens != _MERGED_AWAY]
        separators = np.flatnonzero(tokens == _GAP)
        return np.delete(tokens, separators), separators - np.arange(len(separators))

    def _merge(self, rank: int) -> None:
        positions = np.concatenate(self._occurrences.pop(rank))
        positions = positions[self._rank_at[positions] == rank]
        if not len(positions):
            return
        if self._merges.left[rank] == self._merges.right[rank]:
            positions = self._without_overlaps(np.sort(positions))
        right = self._after[positions]
        following = self._after[right]
        self._tokens[positions], self._tokens[right] = (
            self._merges.result[rank],
            _MERGED_AWAY,
        )
        self._rank_at[right] = NO_RANK
        self._after[positions], self._before[following] = following, positions
        # A left neighbour that still has this rank was just merged and is already in `positions`.
        preceding = self._before[positions]
        self._enter(
            np.concatenate([preceding[self._rank_at[preceding] != rank], positions])
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of a repeated token, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs that start at ``positions`` under their current ranks."""
        ranks = self._merges.ranks_of(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        self._rank_at[positions] = ranks
        order = self._merges.order_of(ranks)
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(ranks != np.append(NO_RANK, ranks[:-1]))
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), None])
        ):
            if rank not in self._occurrences:
                self._occurrences[rank] = []
                heapq.heappush(self._active, rank)
            self._occurrences[rank].append(positions[start:stop])


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair into an int64 key, which is negative if either token is a word separator."""
    return left.astype(np.int64) << 32 | right
