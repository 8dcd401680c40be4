"""Traversal of linked chains of arbitrary length, such as first-parent commit histories."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from repovitals.operators.columns import union_by_name
from repovitals.operators.skew import skew_join
from repovitals.sources.storage import materialize_with_counts, scratch_table

# Arrow batches a task processes at a time: 500,000 rows at Spark's default batch size.
BATCHES_PER_BLOCK = 50


def traverse_chains(edges_df: DataFrame, nearby: Sequence[str] = ()) -> DataFrame:
    """Follow the ``next`` pointers from every ``node`` to the end of its chain.

    ``edges_df`` has one row per node. Returns ``node``, the ``last`` node reached, the number of
    ``steps``, and whether the chain is ``broken`` because the last node's ``next`` is unknown. All
    three are null for a path that runs into a cycle.

    Rows are range-partitioned and sorted into blocks by the ``nearby`` columns, and each path is
    first traversed within its block. Only the nodes where paths enter a block take part in the
    iterative joins that follow. The better ``nearby`` co-locates chains, the fewer such nodes
    there are; it never affects the result.
    """
    sort_cols = [*nearby, "node"]
    sorted_df = edges_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    paths_df = scratch_table(_traverse_within_blocks(sorted_df.select("node", "next")))
    entry_paths_df = paths_df.join(
        paths_df.selectExpr("next AS node").distinct(), "node", "left_semi"
    )
    resolved_df = _extend_paths(
        paths_df, _resolve_by_pointer_jumping(scratch_table(entry_paths_df))
    )
    return resolved_df.selectExpr(
        "node",
        "if(steps IS NULL, NULL, last) AS last",
        "steps",
        "if(steps IS NULL, NULL, next IS NOT NULL) AS broken",
    )


def _traverse_within_blocks(edges_df: DataFrame) -> DataFrame:
    """Return each node's partial path: its ``last`` node, that node's ``next``, and its ``steps``.

    A path is ``done`` once it is known that it cannot be extended. Cycles are marked done, with
    null steps.
    """

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, BATCHES_PER_BLOCK)):
            nodes, next_nodes = pa.Table.from_batches(block).columns
            next_idx = pc.index_in(next_nodes, nodes).fill_null(-1).to_numpy()
            has_local_next = next_idx >= 0
            last_idx = np.where(has_local_next, next_idx, np.arange(len(next_idx)))
            steps = has_local_next.astype(np.int64)
            for _ in range(len(next_idx).bit_length()):
                last_idx, steps = last_idx[last_idx], steps + steps[last_idx]
            is_cyclic = has_local_next[last_idx]
            exit_targets = next_nodes.take(last_idx)
            paths = {
                "node": nodes,
                "last": nodes.take(last_idx),
                "next": exit_targets,
                "steps": pa.array(steps, mask=is_cyclic),
                "done": pc.or_(exit_targets.is_null(), is_cyclic),
            }
            yield from pa.table(paths).to_batches()

    node_type = dict(edges_df.dtypes)["node"]
    return edges_df.mapInArrow(
        traverse_partition,
        f"node {node_type}, last {node_type}, next {node_type}, steps long, done boolean",
    )


def _resolve_by_pointer_jumping(paths_df: DataFrame) -> DataFrame:
    """Resolve the paths by pointer jumping, which doubles their length in each iteration.

    Unresolved acyclic paths occur at every length up to the maximum, so an iteration that resolves
    none proves that the rest are cyclic. Resolved paths are not rewritten.
    """
    resolved_dfs: list[DataFrame] = []
    while True:
        all_paths_df = union_by_name([*resolved_dfs, paths_df])
        resolved_dfs.append(paths_df.filter("done"))
        extended_df = _extend_paths(paths_df.filter("NOT done"), all_paths_df)
        paths_df, counts = materialize_with_counts(
            extended_df, done="done", going="NOT done"
        )
        if not (counts["done"] and counts["going"]):
            cycles_df = paths_df.filter("NOT done").selectExpr("node", "true AS done")
            return union_by_name([*resolved_dfs, paths_df.filter("done"), cycles_df])


def _extend_paths(paths_df: DataFrame, suffixes_df: DataFrame) -> DataFrame:
    """Extend each path with the suffix that starts at its ``next``, or mark it done if none does."""
    suffixes_df = suffixes_df.selectExpr(
        "node AS next", "struct(last, next, steps, done) AS onward"
    )
    return skew_join(paths_df, suffixes_df, "next").selectExpr(
        "node",
        "if(onward IS NULL, last, onward.last) AS last",
        "if(onward IS NULL, next, onward.next) AS next",
        "if(onward IS NULL, steps, steps + 1 + onward.steps) AS steps",
        "coalesce(onward.done, true) AS done",
    )
