"""Connected components, computed in a number of iterations logarithmic in the component size.

Each iteration is written to shared storage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repovitals.operators.skew import find_hot_keys_from_counts, skew_join
from repovitals.session import estimate_size_bytes
from repovitals.sources.storage import scratch_table

# Broadcasts pass through the driver twice per iteration, so allow them only for small edge sets.
_MAX_BROADCAST_BYTES = 1 << 20


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, label each ``node`` with the smallest node in its ``component``.

    The smallest node of each component is omitted from the result. In each iteration, every node
    takes its smallest neighbour as its parent; the edge to the parent is rewired to the
    grandparent, and any other edge to the parents of its endpoints (Liu and Tarjan, "Simple
    Concurrent Labeling Algorithms for Connected Components", 2019). The edge count never grows,
    and each component converges to a star graph.

    A single degree count before each iteration both checks convergence and finds hot keys to salt.
    """
    current_df = scratch_table(_deduplicate_edges(edges_df))
    while True:
        degrees_df = _compute_degrees(current_df)
        n_unconverged, total_degree, max_degree = degrees_df.selectExpr(
            "count_if(has_parent AND degree > 1)", "sum(degree)", "max(degree)"
        ).first()
        if not n_unconverged:
            return current_df.selectExpr("high AS node", "low AS component")
        hot_keys = find_hot_keys_from_counts(
            degrees_df.select("node", "degree"), total_degree, max_degree
        )
        current_df = scratch_table(_rewire_to_parents(current_df, hot_keys))


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    return canonical_df.distinct()


def _compute_degrees(edges_df: DataFrame) -> DataFrame:
    endpoints_df = edges_df.select(
        F.posexplode(F.array("high", "low")).alias("end", "node")
    )
    has_parent = F.bool_or(F.col("end") == 0).alias("has_parent")
    return endpoints_df.groupBy("node").agg(F.count("*").alias("degree"), has_parent)


def _rewire_to_parents(edges_df: DataFrame, hot_keys: Mapping[Any, int]) -> DataFrame:
    parents_df = edges_df.groupBy("high").agg(F.min("low"))
    if estimate_size_bytes(edges_df) > _MAX_BROADCAST_BYTES:
        parents_df = parents_df.hint("merge")
    joined_df = edges_df
    for endpoint in ("high", "low"):
        joined_df = skew_join(
            joined_df,
            parents_df.toDF(endpoint, f"{endpoint}_parent"),
            endpoint,
            hot=hot_keys,
        )
    rewired_df = joined_df.selectExpr(
        "if(low = high_parent, high, high_parent) AS a",
        "coalesce(low_parent, low) AS b",
    )
    return _deduplicate_edges(rewired_df)
