"""Exact pairwise set intersection sizes, optimised for many items having identical holders."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repovitals.operators.skew import find_hot_keys, skew_join
from repovitals.session import get_shuffle_partitions
from repovitals.sources.storage import checkpoint_df, scratch_table

BLOCK_SIZE = 256


def compute_pairwise_overlaps(
    memberships_df: DataFrame,
    holders_df: DataFrame,
    block_size: int = BLOCK_SIZE,
    hot: Mapping[Any, int] | None = None,
) -> DataFrame:
    """Count the items shared by each pair in ``holders_df``, given ``(item, holder)`` rows.

    Returns ``holder_a < holder_b``, ``n_shared``, and the set sizes ``n_a`` and ``n_b`` for every
    pair that shares an item. Disjoint pairs are never generated. Holders not in ``holders_df``
    are filtered out first; pass the hot holder keys as ``hot`` if they are known.

    Items with identical holders are collapsed into one weighted item, so a long history shared by
    the same forks costs as much as a single commit. Each item's holders are then split into blocks
    of about ``block_size``, so no task has to cross join more than two blocks at a time.
    """
    distinct_holders_df = scratch_table(holders_df.select("holder").distinct())
    filtered_df = skew_join(
        memberships_df.select("item", "holder"),
        distinct_holders_df,
        "holder",
        "left_semi",
        hot,
    )
    members_df = scratch_table(filtered_df.distinct())
    set_sizes_df = members_df.groupBy("holder").agg(F.expr("count(*) AS n_items"))

    weighted_df = skew_join(
        members_df, _deduplicate_holder_sets(members_df), "item", "inner"
    )
    weighted_df = skew_join(
        weighted_df,
        set_sizes_df,
        "holder",
        "inner",
        hot=find_hot_keys(members_df, "holder"),
    )
    n_blocks_sql = f"int(ceil(n_holders / {block_size}))"
    blocks_df = weighted_df.groupBy(
        "item",
        "weight",
        F.expr(f"{n_blocks_sql} AS n_blocks"),
        F.expr(f"pmod(hash(holder), {n_blocks_sql}) AS block"),
    ).agg(F.expr("collect_list(struct(holder, n_items)) AS holders"))

    pairs_df = _generate_block_pairs(checkpoint_df(blocks_df))
    return pairs_df.groupBy(
        F.expr("a.holder AS holder_a"),
        F.expr("b.holder AS holder_b"),
        F.expr("a.n_items AS n_a"),
        F.expr("b.n_items AS n_b"),
    ).agg(F.expr("sum(weight) AS n_shared"))


def _deduplicate_holder_sets(members_df: DataFrame) -> DataFrame:
    """Keep one item per distinct set of two or more holders, weighted by that set's item count.

    A set is identified by its size and an order-independent 128-bit digest, which avoids sorting
    or collecting its holders.
    """
    digests_df = members_df.groupBy("item").agg(
        F.expr("count(*) AS n_holders"),
        F.expr("bit_xor(xxhash64(1, holder)) AS digest_1"),
        F.expr("bit_xor(xxhash64(2, holder)) AS digest_2"),
    )
    by_holder_set = digests_df.filter("n_holders > 1").groupBy(
        "n_holders", "digest_1", "digest_2"
    )
    weighted_df = by_holder_set.agg(
        F.expr("min(item) AS item"), F.expr("count(*) AS weight")
    )
    return weighted_df.select("item", "n_holders", "weight")


def _generate_block_pairs(blocks_df: DataFrame) -> DataFrame:
    left_df = blocks_df.withColumn(
        "other", F.expr("explode(sequence(block, n_blocks - 1))")
    )
    right_df = blocks_df.selectExpr("item", "block AS other", "holders AS others")
    # Block pairs are cheap to shuffle but costly to explode, so partitions must not be coalesced.
    n_partitions = get_shuffle_partitions(blocks_df.sparkSession)
    block_pairs_df = left_df.join(right_df, ["item", "other"]).repartition(
        n_partitions, "item", "block", "other"
    )
    return (
        block_pairs_df.withColumn("x", F.explode("holders"))
        .withColumn("y", F.explode("others"))
        .filter("block != other OR x < y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b", "weight")
    )
