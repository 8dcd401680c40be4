"""Pairwise comparison of rows within buckets, with salting to handle skewed buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.operators.skew import skew_join
from repovitals.sources.storage import materialize_with_counts

BucketCompareFn = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]

_OUTPUT_BATCH_ROWS = 4096


def compare_in_buckets(
    df: DataFrame,
    weight: Column,
    capacity: int,
    compare_fn: BucketCompareFn,
    schema: str,
) -> DataFrame:
    """Run ``compare_fn`` on groups of rows that cover every pair with the same ``bucket``.

    A bucket whose total ``weight`` exceeds ``capacity`` is salted by the hash of ``member`` into
    parts of about half the capacity, and each pair of parts forms its own group. No row pair is
    missed, but some may be compared repeatedly. Single-row groups are skipped. Scans ``df`` twice.
    """
    oversized_df = find_oversized_buckets(df, weight, capacity)
    return compare_in_salted_buckets(
        df,
        oversized_df,
        lambda group: compare_fn(group) if len(group) > 1 else (),
        schema,
    )


def find_oversized_buckets(
    df: DataFrame, weight: Column, capacity: float
) -> DataFrame | None:
    """Return the salt count (``parts``) of each ``bucket`` over capacity, or None if none is."""
    num_salts = F.least(F.ceil(2 * F.sum(weight) / capacity), F.count("*")).alias(
        "parts"
    )
    oversized_df = df.groupBy("bucket").agg(num_salts).filter("parts > 2")
    oversized_df, counts = materialize_with_counts(oversized_df, buckets="true")
    return oversized_df if counts["buckets"] else None


def compare_in_salted_buckets(
    df: DataFrame,
    oversized_df: DataFrame | None,
    compare_fn: BucketCompareFn,
    schema: str,
) -> DataFrame:
    """Compare rows like :func:`compare_in_buckets`, but without skipping single-row groups.

    ``oversized_df`` is the precomputed result of :func:`find_oversized_buckets`.
    """
    if oversized_df is not None:
        df = _replicate_to_salt_pairs(skew_join(df, oversized_df, "bucket"))

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(
            result
            for group in _group_batches_by_bucket(batches)
            for result in compare_fn(group)
        )

    sorted_df = df.drop("member").repartition("bucket").sortWithinPartitions("bucket")
    return sorted_df.mapInArrow(compare_groups, schema)


def _replicate_to_salt_pairs(df: DataFrame) -> DataFrame:
    num_salts = F.coalesce("parts", F.lit(1))
    salt = F.pmod(F.xxhash64("member"), num_salts)
    other_salt = F.col("other")
    replicated_df = df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_key = F.xxhash64(
        "bucket", F.least(salt, other_salt), F.greatest(salt, other_salt)
    )
    filtered_df = replicated_df.filter((num_salts == 1) | (salt != other_salt))
    return filtered_df.withColumn("bucket", salted_key).drop("parts", "other")


def _group_batches_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_bucket_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch["bucket"].to_numpy()
            boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for start, stop in pairwise([0, *boundaries, len(keys)]):
                yield keys[start], batch[start:stop]

    for _, bucket_slices in groupby(iter_bucket_slices(), itemgetter(0)):
        yield pa.concat_batches([bucket_slice for _, bucket_slice in bucket_slices])


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= _OUTPUT_BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
