"""Exact Hamming-distance search over fingerprints with a vantage-point tree (Yianilos, 1993).

Each node partitions its fingerprints by distance from a vantage point. Those beyond the radius go
to the outer branch, and those within the radius plus the search distance go to the inner branch,
so the branches overlap. By the triangle inequality, an inner-only fingerprint cannot match an
outer-only one, so no cross-branch comparison is needed: every close pair shares a leaf.

The upper levels are Spark expressions whose leaves are overlapping shards. Each task then builds
the remaining levels locally for its shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.llm.buckets import BucketCompareFn, compare_in_buckets
from repovitals.llm.simhash import bit_distance

SHARD_SIZE = 1 << 17

_LEAF_SIZE = 256
_PAIRS_PER_BATCH = 1 << 20
# A split only pays off if the larger branch holds at most this fraction of the node.
_MAX_BRANCH_FRACTION = 0.8
# Shard sizes vary, so only shards exceeding this multiple of the target size are split further.
_SHARD_SLACK = 4


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return all fingerprint pairs ``a < b`` within Hamming distance ``max_distance``.

    ``fingerprints`` should be a materialized table of distinct ``fingerprint`` values.
    """
    compare_fn = partial(_find_pairs_in_shard, max_distance=max_distance)
    return _search(
        fingerprints, max_distance, shard_size, compare_fn, "fingerprint"
    ).distinct()


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``node`` edges ``(a, b)`` with the same connected components as :func:`find_close_pairs`.

    Each shard emits fewer edges than it has fingerprints, regardless of how many pairs are close.
    """
    compare_fn = partial(_find_edges_in_shard, max_distance=max_distance)
    return _search(fingerprints, max_distance, shard_size, compare_fn, "node")


def iter_close_pair_indices(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all close pairs in an array, in batches. Pairs may be duplicated."""
    rng = np.random.default_rng(0)
    stack = [np.arange(len(fingerprints))]
    while stack:
        indices = stack.pop()
        values = fingerprints[indices]
        if len(indices) > _LEAF_SIZE:
            distances = bit_distance(values, values[rng.integers(len(values))])
            radius, branch_fraction = _find_best_radius(
                np.bincount(distances), max_distance
            )
            if branch_fraction <= _MAX_BRANCH_FRACTION:
                stack += [
                    indices[distances <= radius + max_distance],
                    indices[distances > radius],
                ]
                continue
        batch_size = max(1, _PAIRS_PER_BATCH // max(1, len(indices)))
        for start in range(0, len(indices), batch_size):
            distances = bit_distance(
                values[start : start + batch_size, None], values[start:]
            )
            row, column = np.divmod(
                np.flatnonzero(distances <= max_distance), distances.shape[1]
            )
            if (upper_triangle := row < column).any():
                yield indices[start + row[upper_triangle]], indices[
                    start + column[upper_triangle]
                ]


def _search(
    rows: DataFrame,
    max_distance: int,
    shard_size: int,
    compare_fn: BucketCompareFn,
    pair_col: str,
) -> DataFrame:
    """Assign rows to shards and run ``compare_fn`` on each to emit pairs of ``pair_col`` values."""
    if not 0 <= max_distance <= 64:
        raise ValueError(f"max_distance must be from 0 to 64, not {max_distance}")
    branches = [
        F.sequence(
            (_hamming_distance(vantage) > radius + max_distance).cast("long"),
            (_hamming_distance(vantage) > radius).cast("long"),
        )
        for vantage, radius in _build_upper_levels(rows, max_distance, shard_size)
    ]

    def extend_paths(paths: Column, branch_bits: Column) -> Column:
        return F.flatten(
            F.transform(
                branch_bits, lambda bit: F.transform(paths, lambda path: 2 * path + bit)
            )
        )

    levels = F.array(*branches).cast("array<array<long>>")
    shard_ids = F.aggregate(levels, F.array(F.lit(0)).cast("array<long>"), extend_paths)
    sharded = rows.select(
        "*", F.expr("fingerprint AS member"), F.explode(shard_ids).alias("bucket")
    )
    schema = "a {0}, b {0}".format(dict(rows.dtypes)[pair_col])
    return compare_in_buckets(
        sharded, F.lit(1), _SHARD_SLACK * shard_size, compare_fn, schema
    )


def _build_upper_levels(
    rows: DataFrame, max_distance: int, shard_size: int
) -> list[tuple[int, int]]:
    """Choose a vantage point and radius per level until shard size and parallelism targets are met.

    All nodes on a level share them, so a few dozen numbers describe a tree with millions of shards.
    Radii come from distance histograms over all fingerprints: at most 65 bins for each of 62 levels.
    """
    vantage_points = (
        rows.select("fingerprint").orderBy(F.xxhash64("fingerprint")).take(62)
    )
    if not vantage_points:
        return []
    distances = F.array(*(_hamming_distance(vantage) for (vantage,) in vantage_points))
    histograms = np.zeros((len(vantage_points), 65), np.int64)
    counts = rows.select(F.posexplode(distances)).groupBy("pos", "col").count()
    for level, distance, count in counts.collect():
        histograms[level, distance] = count

    levels, expected_size = [], histograms[0].sum()
    min_depth = math.log2(rows.sparkSession.sparkContext.defaultParallelism)
    for (vantage,), histogram in zip(vantage_points, histograms):
        if expected_size <= shard_size and len(levels) >= min_depth:
            break
        radius, branch_fraction = _find_best_radius(histogram, max_distance)
        if branch_fraction <= _MAX_BRANCH_FRACTION:
            levels.append((vantage, radius))
            overlap = (
                histogram[radius + 1 : radius + 1 + max_distance].sum()
                / histogram.sum()
            )
            expected_size *= (1 + overlap) / 2
    return levels


def _find_best_radius(histogram: np.ndarray, max_distance: int) -> tuple[int, float]:
    """Return the radius that minimizes the larger branch, and that branch's fraction of the node."""
    cdf = np.cumsum(histogram) / histogram.sum()
    inner_fractions = cdf[np.minimum(np.arange(len(cdf)) + max_distance, len(cdf) - 1)]
    max_fractions = np.maximum(inner_fractions, 1 - cdf)
    return int(max_fractions.argmin()), float(max_fractions.min())


def _hamming_distance(vantage: int) -> Column:
    return F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(vantage).cast("long")))


def _find_pairs_in_shard(
    shard: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    values = np.sort(shard["fingerprint"].to_numpy())
    for a, b in iter_close_pair_indices(values, max_distance):
        yield pa.record_batch({"a": values[a], "b": values[b]})


def _find_edges_in_shard(
    shard: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    shard, roots = shard.take(pc.array_sort_indices(shard["node"])), np.arange(
        len(shard)
    )
    for a, b in iter_close_pair_indices(shard["fingerprint"].to_numpy(), max_distance):
        while (
            disjoint := (a := _find_roots(roots, a)) != (b := _find_roots(roots, b))
        ).any():
            a, b = a[disjoint], b[disjoint]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
    roots = _find_roots(roots, np.arange(len(shard)))
    non_roots = np.flatnonzero(roots != np.arange(len(shard)))
    yield pa.record_batch(
        {"a": shard["node"].take(non_roots), "b": shard["node"].take(roots[non_roots])}
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find roots of ``nodes``, applying path compression to ``parents`` in place."""
    while ((roots := parents[nodes]) != (grandparents := parents[roots])).any():
        parents[nodes] = grandparents
    return roots
