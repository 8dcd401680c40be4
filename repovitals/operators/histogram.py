"""Equal-width histograms for multiple columns and cohorts at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from repovitals.functions.scalars import finite_or_null
from repovitals.operators.columns import unpivot_features
from repovitals.sources.storage import checkpoint_df

# Prevents floating-point error from pushing a value on a bin edge into the previous bin.
EDGE_TOLERANCE = 1e-9

_SERIES_KEYS = ["feature", "cohort"]


def compute_histograms(
    df: DataFrame,
    features: Sequence[str],
    cohorts: Mapping[str, Column],
    bins: int | Mapping[str, int],
    log: bool = False,
) -> DataFrame:
    """Compute a histogram of the finite values per feature and cohort, including empty bins.

    ``cohorts`` maps names to conditions, which may overlap, and ``bins`` may differ by cohort.
    Each series spans its own minimum to maximum, padded by 0.5 on both sides if they are equal;
    its last bin includes the maximum. With ``log``, bins have equal width on a log10 scale and
    only positive values are counted. A series with no values produces no rows.

    Returns ``feature``, ``cohort``, ``bin_no``, the edges ``lo`` and ``hi``, and ``count``.
    """
    if isinstance(bins, int):
        bins = dict.fromkeys(cohorts, bins)
    matching_cohorts = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in cohorts.items()))
    )
    cohorts_df = checkpoint_df(
        df.select(*features, F.explode(matching_cohorts).alias("cohort"))
    )
    scaled_value = finite_or_null(F.log10("value") if log else F.col("value"))
    values_df = (
        unpivot_features(cohorts_df, ["cohort"], features)
        .withColumn("value", scaled_value)
        .dropna()
    )

    padding_sql = "if(min(value) = max(value), 0.5D, 0D)"
    bins_by_cohort = F.create_map(
        *(F.lit(item) for pair in bins.items() for item in pair)
    )
    ranges_df = values_df.groupBy(_SERIES_KEYS).agg(
        F.expr(f"min(value) - {padding_sql} AS low"),
        F.expr(f"max(value) + {padding_sql} AS high"),
        bins_by_cohort[F.col("cohort")].alias("bins"),
    )

    # Integers are binned exactly because the multiplication happens before the division.
    integer_features = [
        name for name in features if isinstance(df.schema[name].dataType, IntegralType)
    ]
    tolerance = F.when(
        F.col("feature").isin([] if log else integer_features), 0
    ).otherwise(EDGE_TOLERANCE)
    raw_bin_no = F.floor(F.expr("bins * (value - low) / (high - low)") + tolerance)
    bin_no = F.least(raw_bin_no, F.expr("bins - 1")).cast("int").alias("bin_no")
    # Safe to broadcast: there is at most one range per requested feature and cohort.
    counts_df = (
        values_df.join(F.broadcast(ranges_df), _SERIES_KEYS)
        .groupBy(*_SERIES_KEYS, bin_no)
        .count()
    )

    def bin_edge(index_sql: str) -> Column:
        edge = F.expr(f"low + (high - low) * ({index_sql}) / bins")
        return F.pow(F.lit(10.0), edge) if log else edge

    all_bins_df = ranges_df.withColumn(
        "bin_no", F.expr("explode(sequence(0, bins - 1))")
    )
    return all_bins_df.join(counts_df, [*_SERIES_KEYS, "bin_no"], "left").select(
        *_SERIES_KEYS,
        "bin_no",
        bin_edge("bin_no").alias("lo"),
        bin_edge("bin_no + 1").alias("hi"),
        F.expr("coalesce(count, 0) AS count"),
    )
