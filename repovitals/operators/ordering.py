"""Ranks and running totals that avoid shuffling an entire group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repovitals.sources.storage import checkpoint_df

RANGE_COL = "_range"
_GROUP_COL = "_group"


def top_k(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each map task emits at most ``k`` rows per
    group. This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows evenly by ``order_by`` and add the partition id as ``RANGE_COL``."""
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_COL, F.spark_partition_id()
    )


def exclusive_running_sum(
    weight_col: str, by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum ``weight_col`` over the preceding rows of the group, which must fit in one task."""
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(weight_col).over(window), F.lit(0))


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive running sum and the group total of each count column ``w``.

    The new columns are ``w_before`` and ``w_total``. Groups may be of any size: sums are computed
    within range partitions, then offset using a table with one row per group and partition.
    ``order_by`` must be unique within a group, and the ``by`` columns must not be null.
    """
    if not by:
        single_group_df = df.withColumn(_GROUP_COL, F.lit(0))
        return with_running_totals(
            single_group_df, order_by, weight_cols, [_GROUP_COL]
        ).drop(_GROUP_COL)

    partitioned_df = checkpoint_df(partition_by_range(df, [*by, *order_by]))
    partition_cols = [*by, RANGE_COL]
    subtotals_df = partitioned_df.groupBy(*partition_cols).agg(
        *(F.sum(w).alias(w) for w in weight_cols)
    )
    # A group has at most one range per shuffle partition, so these windows are small.
    offsets_df = subtotals_df.select(
        *partition_cols,
        *(
            exclusive_running_sum(w, by, [RANGE_COL]).alias(f"{w}_before")
            for w in weight_cols
        ),
        *(
            F.sum(w).over(Window.partitionBy(*by)).alias(f"{w}_total")
            for w in weight_cols
        ),
    )
    return partitioned_df.join(offsets_df, partition_cols).withColumns(
        {
            f"{w}_before": F.col(f"{w}_before")
            + exclusive_running_sum(w, partition_cols, order_by)
            for w in weight_cols
        }
    )
