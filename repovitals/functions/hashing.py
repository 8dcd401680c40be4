"""Random-looking choices that depend only on a key and a seed, not on order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAMPLE_RESOLUTION = 1 << 40


def random_sort_key(key: Column | str, seed: int) -> Column:
    """A 64-bit number that puts keys in a random order."""
    return F.xxhash64(F.lit(seed).cast("bigint"), key)


def in_sample(key: Column | str, fraction: float, seed: int) -> Column:
    """Whether a key is among a random ``fraction`` of all keys.

    Rows with the same key stay together. With one seed, a smaller sample lies within a larger one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie from 0 to 1, not {fraction}")
    return F.pmod(random_sort_key(key, seed), F.lit(_SAMPLE_RESOLUTION)) < round(
        fraction * _SAMPLE_RESOLUTION
    )


def md5_bucket(key: Column | str, buckets: int, seed: int) -> Column:
    """A bucket from the first 32 bits of ``md5("<seed>:<key>")``, which any tool can reproduce."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast(
        "int"
    )
