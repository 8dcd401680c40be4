"""Levenshtein edit distance between word sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Iterable, Sequence
from itertools import compress, count
from operator import ne

_BAND = 4096
# Up to this many edits, Ukkonen's diagonal algorithm is faster than computing the full DP matrix.
_FEW_EDITS = 64


def edit_similarity(a: Sequence[Hashable], b: Sequence[Hashable]) -> float:
    """Return ``1 - edit_distance / max_length``, or 1 if both sequences are empty."""
    max_len = max(len(a), len(b))
    return (max_len - edit_distance(a, b)) / max_len if max_len else 1.0


def is_similar(a: Sequence[Hashable], b: Sequence[Hashable], least: float) -> bool:
    """Return whether :func:`edit_similarity` meets the threshold ``least``.

    Exits early once the required edits exceed what the threshold allows. Each item missing from
    the other sequence costs one edit, and this lower bound is often enough to reject a pair.
    """
    shorter, longer = sorted((a, b), key=len)
    max_len = len(longer)
    max_edits = bisect_left(
        range(1, max_len + 1),
        True,
        key=lambda edits: (max_len - edits) / max_len < least,
    )
    min_edits = len(longer) - min(
        len(shorter), sum(map(set(shorter).__contains__, longer))
    )
    if min_edits > max_edits:
        return False
    # Try the tighter limit first, since it has fewer diagonals to explore.
    limits = sorted(
        {min(limit, max_edits, _FEW_EDITS) for limit in (min_edits + 2, max_edits)}
    )
    if any(_is_within_distance(shorter, longer, limit) for limit in limits):
        return True
    return max_edits > _FEW_EDITS and edit_distance(shorter, longer) <= max_edits


def edit_distance(a: Sequence[Hashable], b: Sequence[Hashable]) -> int:
    """Return the minimum number of insertions, deletions and substitutions from ``a`` to ``b``.

    Strips the common prefix and suffix, then applies Myers's bit-parallel algorithm (1999), which
    encodes a DP matrix column as two bit vectors. Rows are processed in bands to keep them short.
    """
    prefix_len = _common_prefix_length(a, b, min(len(a), len(b)))
    a, b = a[prefix_len:], b[prefix_len:]
    suffix_len = _common_prefix_length(reversed(a), reversed(b), min(len(a), len(b)))
    a, b = sorted((a[: len(a) - suffix_len], b[: len(b) - suffix_len]), key=len)

    # Horizontal deltas along the bottom row of the last processed band; initially all +1.
    deltas = [1] * len(b)
    for band_start in range(0, len(a), _BAND):
        deltas = _advance_band(a[band_start : band_start + _BAND], b, deltas)
    return len(a) + sum(deltas)


def _is_within_distance(
    shorter: Sequence[Hashable], longer: Sequence[Hashable], max_edits: int
) -> bool:
    """Check that the distance is at most ``max_edits`` with Ukkonen's diagonal algorithm (1985)."""
    n_rows = len(shorter)
    length_diff = len(longer) - len(shorter)
    # Diagonals below the main diagonal have negative indices, so they wrap to the end of the list.
    furthest_row = [-1] + [-2] * (2 * max_edits + 2)
    for edits in range(max_edits + 1):
        remaining_edits = max_edits - edits
        diagonals = range(
            max(-edits, length_diff - remaining_edits),
            min(edits, length_diff + remaining_edits) + 1,
        )
        lower = furthest_row[diagonals.start - 1] if diagonals else None
        for diagonal in diagonals:
            current = furthest_row[diagonal]
            upper = furthest_row[diagonal + 1]
            row = (current if current > upper else upper) + 1
            row = row if row > lower else lower
            end = n_rows if diagonal <= length_diff else n_rows + length_diff - diagonal
            while row < end and shorter[row] == longer[row + diagonal]:
                row += 1
            if row >= end and diagonal == length_diff:
                return True
            lower, furthest_row[diagonal] = current, row if row < end else end
    return False


def _advance_band(
    band: Sequence[Hashable], b: Sequence[Hashable], deltas_in: list[int]
) -> list[int]:
    match_masks: dict[Hashable, int] = {}
    for position, item in enumerate(band):
        match_masks[item] = match_masks.get(item, 0) | 1 << position
    high_bit = len(band) - 1
    band_mask = (1 << len(band)) - 1
    v_pos, v_neg, deltas_out = band_mask, 0, []
    for item, delta in zip(b, deltas_in):
        eq_mask = match_masks.get(item, 0)
        x_vertical = eq_mask | v_neg
        eq_mask |= delta < 0
        x_horizontal = (((eq_mask & v_pos) + v_pos) ^ v_pos) | eq_mask
        h_pos = (v_neg | ~(x_horizontal | v_pos)) & band_mask
        h_neg = v_pos & x_horizontal
        deltas_out.append((h_pos >> high_bit) - (h_neg >> high_bit))
        h_pos = h_pos << 1 | (delta > 0)
        h_neg = h_neg << 1 | (delta < 0)
        v_pos = (h_neg | ~(x_vertical | h_pos)) & band_mask
        v_neg = h_pos & x_vertical
    return deltas_out


def _common_prefix_length(
    a: Iterable[Hashable], b: Iterable[Hashable], min_len: int
) -> int:
    return next(compress(count(), map(ne, a, b)), min_len)
