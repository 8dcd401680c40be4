"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from repovitals.session import is_broadcastable, get_shuffle_partitions

# Any task can handle this many rows, regardless of the mean partition size.
MIN_TASK_ROWS = 10_000
_SAMPLE_FRACTION = 0.01
# Salts are hashed to partitions, so several per partition are needed for an even distribution.
_SALTS_PER_TASK = 8


def find_hot_keys(
    df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> dict[Any, int]:
    """Map each value of ``key`` that would overload a task to the number of salts it needs.

    A key is hot if it has at least 1.5 times the rows of a mean shuffle partition, and it gets
    salts in proportion to its row count. There are therefore fewer hot keys than partitions, and
    the result is never truncated.

    The result only affects how rows are distributed across tasks, never the join output, so a
    sampled estimate is sufficient. If the key is derived by an expensive step, pass that step as
    ``transform`` so that it runs only on the sample.
    """
    if is_broadcastable(df):
        return {}
    estimated_rows = (F.count("*") / _SAMPLE_FRACTION).alias("_rows")
    counts_df = (
        transform(df.sample(_SAMPLE_FRACTION, seed=0)).groupBy(key).agg(estimated_rows)
    )
    total_count, max_count = (
        counts_df.agg(F.sum("_rows"), F.max("_rows")).fillna(0).first()
    )
    return find_hot_keys_from_counts(counts_df, total_count, max_count)


def find_hot_keys_from_counts(
    counts_df: DataFrame, total_count: float, max_count: float
) -> dict[Any, int]:
    """Like :func:`find_hot_keys`, but from per-key row counts and their sum and maximum."""
    rows_per_task = max(
        MIN_TASK_ROWS, total_count / get_shuffle_partitions(counts_df.sparkSession)
    )
    if max_count < 1.5 * rows_per_task:
        return {}
    hot_counts = (
        counts_df.toDF("key", "rows")
        .filter(F.col("rows") >= 1.5 * rows_per_task)
        .collect()
    )
    return {
        value: math.ceil(_SALTS_PER_TASK * count / rows_per_task)
        for value, count in hot_counts
    }


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot: Mapping[Any, int] | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup_df, on, how)`` when ``df`` may be skewed on the first join key.

    Rows with a hot key are salted, and only their matches in ``lookup_df`` are replicated for each
    salt. Adaptive query execution cannot do this when ``lookup_df`` is an aggregate, which it
    usually is here. Falls back to a plain join if there are no hot keys or Spark will broadcast
    ``lookup_df`` anyway. If ``df`` is expensive to compute, run :func:`find_hot_keys` on a
    materialised table and pass the result as ``hot``.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(f"cannot salt a {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    if hot is None:
        hot = {} if is_broadcastable(lookup_df) else find_hot_keys(df, join_keys[0])
    if not hot:
        return df.join(lookup_df, join_keys, how)

    n_salts = _salt_count(F.col(join_keys[0]), df.schema[join_keys[0]].dataType, hot)
    # The partition id spreads duplicate rows and, unlike a random number, is stable across retries.
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), "*"), n_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def with_frequency(
    df: DataFrame, input_col: str, output_col: str, among: DataFrame | None = None
) -> DataFrame:
    """Frequency-encode ``input_col``, adding the row count of each value as ``output_col``.

    Rows are counted in ``among``, which defaults to ``df``. Null values get a null count.
    """
    reference_df = df if among is None else among
    return skew_join(
        df,
        reference_df.groupBy(input_col).agg(F.count("*").alias(output_col)),
        input_col,
    )


def _salt_count(key: Column, key_type: DataType, hot: Mapping[Any, int]) -> Column:
    values_by_salt_count = defaultdict(list)
    for value, n_salts in hot.items():
        if value is not None:
            values_by_salt_count[n_salts].append(_to_literal(value).cast(key_type))
    case_expr = F.when(key.isNull(), hot.get(None, 1))
    for n_salts, values in values_by_salt_count.items():
        case_expr = case_expr.when(key.isin(values), n_salts)
    return case_expr.otherwise(1)


def _to_literal(value: Any) -> Column:
    return (
        F.struct(*map(_to_literal, value)) if isinstance(value, tuple) else F.lit(value)
    )
