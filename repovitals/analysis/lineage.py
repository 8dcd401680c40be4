"""Repository and commit lineage: shared history, fork families and parent chains.

These reports use all commits, regardless of date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repovitals.functions.lists import STRING_LIST
from repovitals.operators.chains import traverse_chains
from repovitals.operators.components import connected_components
from repovitals.operators.overlap import compute_pairwise_overlaps
from repovitals.operators.skew import find_hot_keys, skew_join
from repovitals.session import is_broadcastable
from repovitals.sources.storage import checkpoint_df, scratch_table


def shared_commit_pairs(repos: DataFrame, commits: DataFrame) -> DataFrame:
    """Return pairs of ``repos`` that share commits, with their commit sets' Jaccard similarity."""

    def explode_repo_names(df: DataFrame) -> DataFrame:
        repo_name = F.explode(STRING_LIST.decode("repo_names")).alias("holder")
        return df.select(F.expr("commit_sha AS item"), repo_name)

    hot_keys = (
        {}
        if is_broadcastable(repos)
        else find_hot_keys(commits, "holder", explode_repo_names)
    )
    pairs = compute_pairwise_overlaps(
        explode_repo_names(commits),
        repos.selectExpr("repo_url AS holder"),
        hot=hot_keys,
    )
    return pairs.selectExpr(
        "holder_a AS repo_a",
        "holder_b AS repo_b",
        "n_shared",
        "n_a",
        "n_b",
        "n_shared / (n_a + n_b - n_shared) AS similarity",
    )


def fork_families(repos: DataFrame, commits: DataFrame) -> DataFrame:
    """Assign every repository in the commit log to a fork family.

    A family is a connected component of repositories linked by shared commits, identified by its
    smallest repository name. Families that span both train and test can cause label leakage.
    """
    # Linking each name in a list to the smallest one needs n edges instead of n * n.
    repo_lists = commits.select(STRING_LIST.decode("repo_names").alias("names"))
    repo_lists = repo_lists.withColumn("b", F.array_min("names"))
    edges = checkpoint_df(
        repo_lists.selectExpr("explode(array_distinct(names)) AS a", "b").distinct()
    )
    nodes = edges.selectExpr("a AS node").distinct()
    # Both sides of each join grow with the repository count, so avoid broadcasting via the driver.
    members = scratch_table(
        nodes.join(
            connected_components(edges).hint("merge"), "node", "left"
        ).selectExpr("node AS repo_url", "coalesce(component, node) AS family")
    )

    split_counts = repos.groupBy("repo_url").agg(
        F.expr("count_if(split = 'train') AS n_train"),
        F.expr("count_if(split = 'test') AS n_test"),
    )
    families = (
        members.join(split_counts.hint("merge"), "repo_url", "left")
        .groupBy("family")
        .agg(
            F.expr("count(*) AS family_size"),
            F.expr("coalesce(sum(n_train), 0) AS n_train"),
            F.expr("coalesce(sum(n_test), 0) AS n_test"),
        )
    )
    joined_df = skew_join(
        members, families.hint("merge"), "family", hot=find_hot_keys(members, "family")
    )
    return joined_df.select("repo_url", *families.columns)


def first_parent_depth(commits: DataFrame) -> DataFrame:
    """Return each commit's first-parent depth in the log and whether it ends at a missing parent.

    If rows for the same commit have conflicting first parents, the smallest is used. Commits whose
    parent chain contains a cycle get nulls.
    """
    parents = commits.select(
        F.expr("commit_sha AS node"),
        F.get(STRING_LIST.decode("parent"), 0).alias("next"),
        F.hash(F.array_min(STRING_LIST.decode("repo_names"))).alias("repo"),
        "author_date",
    )
    edges = parents.groupBy("node").agg(
        *(F.min(name).alias(name) for name in parents.columns[1:])
    )
    # Locality hint: a commit's parent is almost always slightly older and in the same repository.
    return traverse_chains(edges, nearby=["repo", "author_date"]).selectExpr(
        "node AS commit_sha",
        "last AS oldest_sha",
        "steps AS depth",
        "broken AS has_gap",
    )
