"""Edges between similar lines, with at most one edge per line and bucket.

Lines are shuffled into their :mod:`~repovitals.llm.pigeonhole` buckets twice. The first pass
shuffles only packed fingerprints, to find the few lines that have a candidate match. The second
shuffles those lines with their words and verifies edit similarity within each bucket. The full set
of pairs is never materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repovitals.llm import arrays
from repovitals.llm.buckets import (
    compare_in_buckets,
    compare_in_salted_buckets,
    find_oversized_buckets,
)
from repovitals.llm.edit_distance import is_similar
from repovitals.llm.pigeonhole import (
    CandidateSearch,
    first_matching_path,
    fingerprint_slices,
    max_match_length,
)
from repovitals.operators.bloom import apply_bloom_filter
from repovitals.sources.storage import scratch_table

# (path index, block indices) pairs. A path selects the blocks that make up a bucket key.
BlockPaths = Sequence[tuple[int, Sequence[int]]]

# A task can hold this many times more lines when their words are left out.
_PRINTS_PER_LINE = 32
_PATHS_PER_SHUFFLE = 4
_PROBE_SHARE = 64
_CANDIDATE_THRESHOLD = 5
# Fingerprints are incompressible. Storing them separately from ids and sizes lets the shuffle
# codec skip them quickly.
_PACKED_SCHEMA = "bucket long, member long, entries binary, prints binary"
_ENTRY_DTYPE = np.dtype([("id", "<i8"), ("size", "<i4")])


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity threshold, recall and per-task size settings for line matching.

    Lines are similar if at least ``min_similarity`` of the longer line's words need no edit.
    ``blocks`` gives the length of each SimHash fingerprint in 8-bit blocks. The default has over
    90% recall at a similarity of exactly 0.8, and over 99% from 0.9 up. Longer fingerprints improve
    recall but cost more; additional fingerprints keep buckets small in a larger corpus.
    ``bucket_size`` limits how many lines a task compares at once and never affects the result.
    """

    min_similarity: float = 0.8
    bucket_size: int = 1 << 15
    blocks: tuple[int, ...] = (16, 24, 24)

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1 or self.bucket_size < 1:
            raise ValueError(
                "min_similarity must lie in (0, 1] and bucket_size be at least 1"
            )
        if not self.blocks or any(count < 8 or count % 8 for count in self.blocks):
            raise ValueError(
                f"blocks must be positive multiples of 8, not {self.blocks}"
            )


def find_spanning_edges(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return edges ``(a, b)`` between the ``place`` values of similar lines.

    ``lines`` must be a materialized table of ``(id, place, words, size, prints)``.
    """
    capacity = matching.bucket_size * _PRINTS_PER_LINE
    line_count = lines.count()
    depth = 1
    while depth < len(matching.blocks) and line_count > capacity / 2 * 256**depth:
        depth += 1
    block_ranges = (
        range(level.start, level.stop)
        for level in fingerprint_slices(matching.blocks)[:depth]
    )
    paths = list(enumerate(product(*block_ranges)))

    def pack_lines(df: DataFrame, path_subset: BlockPaths) -> DataFrame:
        pack_fn = partial(_pack_buckets, path_subset, matching.min_similarity)
        return df.select("id", "size", "prints").mapInArrow(pack_fn, _PACKED_SCHEMA)

    # The sample only determines which buckets are salted across multiple tasks.
    sample = pack_lines(
        lines.filter(F.pmod(F.xxhash64("id"), _PROBE_SHARE) == 0), paths
    )
    max_sample_bytes = capacity * sum(matching.blocks) / _PROBE_SHARE
    oversized_buckets = find_oversized_buckets(
        sample, F.length("prints"), max_sample_bytes
    )

    def find_candidates(start: int) -> DataFrame:
        entries = pack_lines(lines, paths[start : start + _PATHS_PER_SHUFFLE])
        entries = entries.withColumn("key", F.col("bucket"))
        filter_fn = partial(_filter_candidates, matching, depth)
        return scratch_table(
            compare_in_salted_buckets(
                entries, oversized_buckets, filter_fn, "id long, bucket long"
            )
        )

    candidates = reduce(
        DataFrame.union, map(find_candidates, range(0, len(paths), _PATHS_PER_SHUFFLE))
    )
    prefiltered = apply_bloom_filter(lines, candidates, "id")
    candidates = candidates.groupBy("id").agg(F.collect_set("bucket").alias("buckets"))
    candidates = scratch_table(prefiltered.join(candidates.hint("shuffle_hash"), "id"))
    members = candidates.selectExpr(
        "explode(buckets) AS bucket", "id AS member", "place", "words", "prints"
    )
    place_type = lines.schema["place"].dataType.simpleString()
    link_fn = partial(_link_similar_lines, matching, depth)
    return compare_in_buckets(
        members,
        F.lit(1),
        matching.bucket_size,
        link_fn,
        f"a {place_type}, b {place_type}",
    )


class CandidateMarker:
    """Assigns label 0 to the lines that need word-level verification in this bucket.

    A pair can share many buckets and is verified only in the one where ``is_first`` is true. A line
    with many candidates is always marked, so the search can skip the rest of its cluster.
    """

    def __init__(
        self, count: int, is_first: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> None:
        self.labels = np.arange(1, count + 1, dtype=np.int32)
        self._is_first = is_first
        self._candidates = np.zeros(count, np.int64)

    def offer(self, a: np.ndarray, b: np.ndarray) -> None:
        """Count the given candidate pairs and mark the lines that need verification."""
        lines = np.concatenate([a, b])
        np.add.at(self._candidates, lines, 1)
        has_many_candidates = self._candidates[lines] >= _CANDIDATE_THRESHOLD
        self.labels[lines[has_many_candidates | np.tile(self._is_first(a, b), 2)]] = 0


class LineUnionFind:
    """Union-find over lines of word hashes. Each label is the lowest line index in its group."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray, least: float) -> None:
        self.labels = np.arange(len(sizes))
        self._words = words
        self._sizes = sizes
        self._least = least
        self._starts = arrays.sizes_to_offsets(sizes)

    def offer(self, a: np.ndarray, b: np.ndarray) -> None:
        """Union the similar pairs. Upper and lower bounds on edit distance resolve most pairs."""
        unresolved = []
        for chunk in arrays.chunk_by_size(
            self._sizes[a], min(len(self._words), arrays.SLICE_SIZE)
        ):
            unconnected = self.labels[a[chunk]] != self.labels[b[chunk]]
            left = a[chunk][unconnected]
            right = b[chunk][unconnected]
            matched = self._agree_in_place(left, right)
            self._connect(left[matched], right[matched])
            left, right = left[~matched], right[~matched]
            unresolved.append(
                np.column_stack([left, right])[self._share_enough(left, right)]
            )
        self._check_one_by_one(np.concatenate(unresolved))

    def _check_one_by_one(self, pairs: np.ndarray) -> None:
        """Verify pairs by edit distance, skipping lines already connected by an earlier pair."""
        parents: dict[int, int] = {}

        def find_root(label: int) -> int:
            while label in parents:
                parents[label] = parents.get(parents[label], parents[label])
                label = parents[label]
            return label

        pairs = pairs[self.labels[pairs[:, 0]] != self.labels[pairs[:, 1]]]
        for lines, labels in zip(pairs.tolist(), self.labels[pairs].tolist()):
            low, high = sorted(map(find_root, labels))
            if low != high and is_similar(*map(self._line, lines), self._least):
                parents[high] = low
        self._connect(*np.array(list(parents.items()), np.int64).reshape(-1, 2).T)

    def _line(self, index: int) -> list[int]:
        return self._words[self._starts[index] : self._starts[index + 1]].tolist()

    def _agree_in_place(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        min_sizes, max_sizes = np.sort([self._sizes[a], self._sizes[b]], axis=0)
        words_a, words_b = (
            self._words.take(arrays.concat_ranges(self._starts[n], min_sizes))
            for n in (a, b)
        )
        match_counts = np.add.reduceat(
            words_a == words_b, arrays.sizes_to_offsets(min_sizes)[:-1], dtype=np.int64
        )
        return match_counts / max_sizes >= self._least

    def _share_enough(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that share enough words, in any order, to be similar.

        Words are counted in hash slots. Collisions can only cause false positives.
        """
        max_sizes = np.maximum(self._sizes[a], self._sizes[b])
        num_slots = 2 << np.ceil(np.log2(max_sizes)).astype(np.int64)
        offsets = arrays.sizes_to_offsets(num_slots)

        def count_words(lines: np.ndarray) -> np.ndarray:
            sizes = self._sizes[lines]
            words = self._words.take(arrays.concat_ranges(self._starts[lines], sizes))
            slot_indices = offsets[:-1].repeat(sizes) + (
                words >> 1 & (num_slots - 1).repeat(sizes)
            )
            return np.bincount(slot_indices, minlength=offsets[-1])

        overlap = np.add.reduceat(
            np.minimum(count_words(a), count_words(b)), offsets[:-1]
        )
        return overlap / max_sizes >= self._least

    def _connect(self, a: np.ndarray, b: np.ndarray) -> None:
        while (unconnected := (a := self.labels[a]) != (b := self.labels[b])).any():
            a, b = a[unconnected], b[unconnected]
            np.minimum.at(self.labels, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := self.labels[self.labels]) != self.labels).any():
                self.labels = grandparents


def _fingerprint_matrix(fingerprints: pa.Array) -> np.ndarray:
    return arrays.to_byte_buffer(fingerprints)[0].reshape(len(fingerprints), -1)


def _pack_buckets(
    paths: BlockPaths, least: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack lines into one row per batch and bucket, skipping lines too short to allow an edit."""
    for batch in filter(len, batches):
        fingerprints = _fingerprint_matrix(batch["prints"])
        sizes = batch["size"].to_numpy()
        ids = batch["id"].to_numpy()
        entries = np.empty(len(batch), _ENTRY_DTYPE)
        entries["id"], entries["size"] = ids, sizes
        eligible = np.flatnonzero(max_match_length(sizes, least) > sizes)
        entry_bytes, by_block = (
            entries.view(np.uint8).reshape(len(batch), -1),
            fingerprints.T,
        )
        for path_index, blocks in paths:
            values = [by_block[block].take(eligible) for block in blocks]
            order = np.lexsort(values)
            buckets = np.full(len(eligible), path_index)
            for value in values:
                buckets = buckets << 8 | value[order]
            order = eligible[order]
            bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
            offsets = np.append(bucket_starts, len(order))
            packed = {
                "bucket": buckets[bucket_starts],
                "member": ids[order[bucket_starts]],
            }
            for name, rows in (("entries", entry_bytes), ("prints", fingerprints)):
                data = rows.take(order, axis=0).ravel()
                packed[name] = arrays.from_byte_buffer(
                    data, offsets * rows.shape[1], pa.binary()
                )
            yield pa.record_batch(packed)


def _filter_candidates(
    matching: LineMatchConfig, depth: int, bucket: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    entries = arrays.to_byte_buffer(bucket["entries"])[0].view(_ENTRY_DTYPE)
    if len(entries) < 2:
        return
    fingerprints = arrays.to_byte_buffer(bucket["prints"])[0].reshape(len(entries), -1)
    sizes = entries["size"].astype(np.int64)
    path = bucket["key"][0].as_py() >> 8 * depth
    levels = fingerprint_slices(matching.blocks)[:depth]
    marker = CandidateMarker(
        len(sizes),
        lambda a, b: first_matching_path(fingerprints[a] == fingerprints[b], levels)
        == path,
    )
    CandidateSearch(
        fingerprints, sizes, matching.blocks, depth, matching.min_similarity
    ).run(marker)
    ids = entries["id"][marker.labels == 0]
    yield pa.record_batch({"id": ids, "bucket": pa.repeat(bucket["key"][0], len(ids))})


def _link_similar_lines(
    matching: LineMatchConfig, depth: int, bucket: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    bucket = bucket.sort_by("place")
    data, offsets = arrays.to_byte_buffer(bucket["words"])
    sizes = np.diff(offsets) // 4
    min_similarity = matching.min_similarity
    groups = LineUnionFind(data.view(np.uint32), sizes, min_similarity)
    CandidateSearch(
        _fingerprint_matrix(bucket["prints"]),
        sizes,
        matching.blocks,
        depth,
        min_similarity,
    ).run(groups)
    linked = np.flatnonzero(groups.labels != np.arange(len(sizes)))
    places = bucket["place"]
    yield pa.record_batch(
        {"a": places.take(linked), "b": places.take(groups.labels[linked])}
    )
