"""Read the trees of a fitted Spark ML ensemble from the node table that Spark saves."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from repovitals.sources import files
from repovitals.sources.storage import new_scratch_path


class TreeNode(NamedTuple):
    """A split node that routes ``feature <= threshold`` left, or a leaf with no ``children``.

    ``statistics`` summarizes the node's training rows: for a classifier, the weight of each class.
    """

    prediction: float
    statistics: list[float]
    feature: int | None = None
    threshold: float | None = None
    children: tuple[TreeNode, ...] = ()

    def walk(self) -> Iterator[TreeNode]:
        """Traverse the subtree in pre-order, which yields leaves in leaf index order."""
        yield self
        for child in self.children:
            yield from child.walk()


def read_trees(spark: SparkSession, model: MLWritable) -> list[TreeNode]:
    """Return the root of each tree. Assumes continuous features; the config bounds the tree sizes."""
    model_path = new_scratch_path(spark, "trees")
    model.save(model_path)
    files.discard_at_exit(spark, model_path)
    node_table = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .toArrow()
    )
    nodes_by_id = {
        (node["treeID"], node["id"]): node for node in node_table.to_pylist()
    }

    def build_subtree(tree_id: int, node_id: int) -> TreeNode:
        node = nodes_by_id[tree_id, node_id]
        leaf = TreeNode(node["prediction"], node["impurityStats"])
        if node["leftChild"] < 0:
            return leaf
        (threshold,) = node["split"]["leftCategoriesOrThreshold"]
        children = build_subtree(tree_id, node["leftChild"]), build_subtree(
            tree_id, node["rightChild"]
        )
        feature = node["split"]["featureIndex"]
        return leaf._replace(feature=feature, threshold=threshold, children=children)

    return [
        build_subtree(tree_id, 0)
        for tree_id, node_id in sorted(nodes_by_id)
        if node_id == 0
    ]
