"""Approximate statistics from mergeable sketches: one pass, fixed memory, no raw-value shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repovitals.features.commits import commit_links
from repovitals.features.names import ALL_FEATURES
from repovitals.functions.scalars import finite_or_null
from repovitals.operators.columns import (
    create_literal_df,
    unpivot_features,
    union_by_name,
)

# 2^14 registers: a standard error under 1% in at most 16 KB, and far less at low cardinality.
HLL_BITS = 14
PERCENTILES = (1, 25, 50, 75, 99)

# A multi-terabyte scan produces too many sketches for a single task to merge, so they are first
# pre-aggregated into this many groups.
_MERGE_GROUPS = 256


def approx_commit_author_counts(commits: DataFrame) -> DataFrame:
    """Return each repository's exact commit count and approximate distinct author count.

    Null author names count as one author.
    """
    estimate = f"hll_sketch_estimate(hll_sketch_agg(xxhash64(author_name), {HLL_BITS}))"
    return (
        commit_links(commits)
        .groupBy("repo_url")
        .agg(
            F.expr("count(*) AS n_commits"),
            F.expr(f"least({estimate}, count(*)) AS approx_members"),
        )
    )


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Return exact non-null and null counts and an approximate distinct count for each column."""

    def build_sketch_expr(name: str) -> str:
        hashed = f"if(`{name}` IS NULL, NULL, xxhash64(`{name}`))"
        return f"""struct('{name}' AS column_name,
            count(`{name}`) AS n_values,
            count_if(`{name}` IS NULL) AS n_null,
            hll_sketch_agg({hashed}, {HLL_BITS}) AS sketch)"""

    sketches = F.expr(
        f"array({', '.join(map(build_sketch_expr, df.columns))}) AS sketches"
    )
    partial_df = (
        _with_merge_group(df)
        .groupBy("_group")
        .agg(sketches)
        .select(F.inline("sketches"))
    )
    columns_df = create_literal_df(
        df.sparkSession, "column_name string", zip(df.columns)
    )
    n_values = "coalesce(sum(n_values), 0)"
    estimate = "hll_sketch_estimate(hll_union_agg(sketch))"
    return (
        union_by_name([partial_df, columns_df])
        .groupBy("column_name")
        .agg(
            F.expr(f"{n_values} AS n_values"),
            F.expr("coalesce(sum(n_null), 0) AS n_null"),
            F.expr(f"least({estimate}, {n_values}) AS approx_unique"),
        )
    )


def approx_frequent_values(commits: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy-hitter repositories and authors with about ``min_share`` or more of commit links.

    Every name that reaches ``min_share`` is returned, and none below half of it. The error in each
    count is less than ``min_share / 4`` times the total.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the total.
    n_counters = round(16 / min_share)
    top_k = round(2 / min_share)
    names_df = commit_links(commits).selectExpr(
        "stack(2, 'repo', repo_url, 'author', author_name) AS (kind, name)"
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {top_k})"
    )
    return (
        _with_merge_group(names_df)
        .groupBy("_group", "kind")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"approx_top_k_accumulate(name, {n_counters}) AS sketch"),
        )
        .groupBy("kind")
        .agg(F.expr("sum(n) AS n_total"), F.expr(f"{top_k_expr} AS top"))
        .selectExpr("kind", "inline(top) AS (name, approx_count)", "n_total")
        .filter(f"name IS NOT NULL AND approx_count >= {0.75 * min_share}D * n_total")
    )


def approx_feature_quantiles(
    df: DataFrame,
    features: Sequence[str] = ALL_FEATURES,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of each feature's finite values per split.

    The relative rank error is at most 1 / ``accuracy``.
    """
    long_df = unpivot_features(df, ["split"], features)
    long_df = long_df.withColumn("value", finite_or_null(F.col("value")))
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = long_df.groupBy("split", "feature").agg(
        F.count("value").alias("n_values"),
        F.percentile_approx("value", probabilities, accuracy).alias("estimates"),
    )
    exploded_percentiles = F.posexplode(F.lit(list(percentiles))).alias(
        "position", "percentile_no"
    )
    return quantiles_df.select("*", exploded_percentiles).selectExpr(
        "split",
        "feature",
        "percentile_no",
        "n_values",
        "estimates[position] AS estimate",
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
