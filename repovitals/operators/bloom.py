"""A Bloom filter built from Spark expressions, used to drop unmatched rows before a shuffle.

Spark injects runtime Bloom filters only for inner joins on a filtered table, and never below an
aggregation over exploded arrays.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MAX_BYTES = 64 << 20

# Each key hashes to one block and sets one bit per word (Putze, Sanders and Singler, 2007).
_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
# With fewer bits per key, the false positive rate is so high that most rows would pass.
_MIN_BITS_PER_KEY = 3


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    bits_per_key: int = BITS_PER_KEY,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, with a default false positive rate of about 0.1%.

    ``df`` is not shuffled. The filter is built by a distributed aggregation and broadcast, and it
    never exceeds ``max_bytes``. If ``keys_df`` is too large for that limit, the false positive rate
    rises and eventually the filter is skipped, so an exact join must follow. Null is treated as a
    regular key.
    """
    if bits_per_key < _MIN_BITS_PER_KEY:
        raise ValueError(
            f"bits_per_key must be at least {_MIN_BITS_PER_KEY}, not {bits_per_key}"
        )
    typed_keys_df = keys_df.select(F.col(key).cast(df.schema[key].dataType))
    n_keys = max(typed_keys_df.count(), 1)
    n_blocks = min(
        math.ceil(n_keys * bits_per_key / _BLOCK_BITS), 8 * max_bytes // _BLOCK_BITS
    )
    if n_blocks * _BLOCK_BITS < n_keys * _MIN_BITS_PER_KEY:
        return df

    block_id = F.pmod(F.xxhash64(key), F.lit(n_blocks))
    masks = _key_bit_masks(key)
    word_aggs = (F.bit_or(mask).alias(name) for name, mask in masks.items())
    bloom_df = typed_keys_df.groupBy(block_id.alias("_block")).agg(*word_aggs)
    all_bits_set = reduce(
        and_, (F.col(name).bitwiseAND(mask) != 0 for name, mask in masks.items())
    )
    return df.join(
        F.broadcast(bloom_df), (block_id == F.col("_block")) & all_bits_set, "left_semi"
    )


def _key_bit_masks(key: str) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, selected by six bits of a second hash."""
    position_template = f"int(shiftright(xxhash64(1, `{key}`), {{}}) & 63)"
    return {
        f"_word_{i}": F.expr(f"shiftleft(1L, {position_template.format(6 * i)})")
        for i in range(_WORDS_PER_BLOCK)
    }
