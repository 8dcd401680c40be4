"""Fixed-size, hash-based sampling for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.sources.storage import scratch_table


def approx_hash_sample(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Sample approximately ``size`` rows by hash, or return all rows if there are at most ``size``."""
    return df.filter(F.pmod(hash_col, max(df.count(), 1)) < size)


def bounded_sample(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Materialise an :func:`approx_hash_sample`, capped at ``size`` rows even if hashes collide.

    The sample passes through a single task, so keep its rows narrow.
    """
    return scratch_table(
        approx_hash_sample(df, hash_col, size)
        .orderBy(hash_col.cast("long"))
        .limit(size)
    )
