"""Test generic operators against brute-force results, using large-data query plans."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from repovitals.operators.chains import traverse_chains
from repovitals.operators.columns import (
    create_literal_df,
    map_column,
    fill_nulls_with_zero,
)
from repovitals.operators.components import connected_components
from repovitals.operators.histogram import compute_histograms
from repovitals.operators.ordering import with_running_totals, top_k
from repovitals.operators.overlap import compute_pairwise_overlaps
from repovitals.operators.skew import find_hot_keys, skew_join, with_frequency
from tests.support import assert_rows_equal, configured, get_executed_plan, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return rows split evenly between duplicates with key 0, null keys and unique keys."""
    return spark.range(90_000, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key",
        "if(id % 3 = 0, 0, id) AS payload",
    )


def test_detects_hot_keys(skewed):
    assert set(find_hot_keys(skewed, "key")) == {0, None}


def test_salt_count_scales_with_key_frequency_not_partition_count(spark):
    key_expr = (
        "CASE WHEN id < 10000 THEN -1 WHEN id < 310000 THEN -2 ELSE id END AS key"
    )
    settings = {
        "spark.sql.shuffle.partitions": "20000",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with configured(spark, settings):
        hot_keys = find_hot_keys(spark.range(900_000).selectExpr(key_expr), "key")
    assert list(hot_keys) == [-2] and hot_keys[-2] == pytest.approx(8 * 30, rel=0.1)


def test_hot_keys_are_not_truncated(spark):
    settings = {
        "spark.sql.shuffle.partitions": "20000",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with configured(spark, settings):
        assert (
            len(
                find_hot_keys(
                    spark.range(33_000_000).selectExpr("id % 1100 AS key"), "key"
                )
            )
            == 1100
        )


def test_skew_join_salts_hot_struct_keys(spark, skewed):
    df = skewed.selectExpr("struct(key, 'x' AS tag) AS key")
    lookup = spark.range(3).selectExpr(
        "struct(id AS key, 'x' AS tag) AS key", "id AS found"
    )
    joined = skew_join(df, lookup, "key", "inner").groupBy("found").count()
    assert_rows_equal(joined, [(0, 30_000), (1, 1)])
    assert "_salt" in get_executed_plan(joined)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_join_matches_regular_join_and_balances_partitions(spark, skewed, how):
    lookup = spark.range(100_000).selectExpr("id DIV 2 AS key", "id AS found")
    joined = skew_join(skewed, lookup, "key", how)
    assert Counter(collect_rows(joined)) == Counter(
        collect_rows(skewed.join(lookup, "key", how))
    )
    hot_rows_per_partition = Counter(
        partition
        for key, partition in collect_rows(joined.select("key", F.spark_partition_id()))
        if key == 0
    )
    assert max(hot_rows_per_partition.values()) < hot_rows_per_partition.total() / 3


def test_skew_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        skew_join(skewed, skewed, "key", "full")


def test_with_frequency_handles_hot_keys_and_nulls(skewed):
    counts = with_frequency(skewed, "key", "n").groupBy("n").count()
    assert_rows_equal(counts, [(30_000, 30_000), (1, 30_000), (None, 30_000)])


def test_running_totals_span_range_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aaaab"), i, rng.randrange(9)) for i in range(2_000)]
    df = create_literal_df(spark, "g string, i int, w int", rows)
    expected = [
        (
            g,
            i,
            sum(w for h, j, w in rows if h == g and j > i),
            sum(w for h, _, w in rows if h == g),
        )
        for g, i, _ in rows
    ]
    totals = with_running_totals(df, [F.desc("i")], ["w"], by=["g"])
    assert_rows_equal(totals.select("g", "i", "w_before", "w_total"), expected)


def test_top_k_limits_groups_before_the_shuffle(spark):
    top = top_k(
        spark.range(1_000).selectExpr("id % 2 AS g", "id"), ["g"], [F.desc("id")], 2
    )
    assert_rows_equal(top, [(0, 998, 1), (0, 996, 2), (1, 999, 1), (1, 997, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(top)


def test_histograms_match_numpy(spark):
    rng = random.Random(2)
    values = [rng.lognormvariate(0, 2) - 0.1 for _ in range(500)]
    df = create_literal_df(spark, "x double", zip([*values, None, math.nan, math.inf]))
    for log_scale, numpy_input in [
        (False, values),
        (True, np.log10([x for x in values if x > 0])),
    ]:
        counts, edges = np.histogram(numpy_input, 7)
        edges = 10**edges if log_scale else edges
        bins = compute_histograms(
            df, ["x"], {"all": F.lit(True), "none": F.lit(False)}, 7, log_scale
        )
        expected = [
            ("x", "all", i, edges[i], edges[i + 1], counts[i]) for i in range(7)
        ]
        assert_rows_equal(bins, expected)


def test_histograms_bin_integers_exactly_and_pad_constant_column_range(spark):
    max_value = 10**12
    rows = [(value, 3) for value in (0, max_value // 2 - 1, max_value // 2, max_value)]
    bins = compute_histograms(
        create_literal_df(spark, "x long, c int", rows),
        ["x", "c"],
        {"": F.lit(True)},
        2,
    )
    expected = [
        ("x", 0.0, 5e11, 2),
        ("x", 5e11, 1e12, 2),
        ("c", 2.5, 3.0, 0),
        ("c", 3.0, 3.5, 4),
    ]
    assert_rows_equal(bins.select("feature", "lo", "hi", "count"), expected)


def test_connected_components_on_paths_hubs_and_random_edges(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(300), 300)
    edges = list(zip(shuffled, shuffled[1:]))
    edges += [(i, i + 1) for i in range(300, 500)]
    edges += [(999, i) for i in range(600, 900)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(260)
    ]
    edges += [(2000, 2000), edges[0], edges[0][::-1]]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_rows_equal(
        connected_components(create_literal_df(spark, "a int, b int", edges)), expected
    )


def test_connected_components_with_salted_hub_and_struct_nodes(spark, as_if_large):
    edges = spark.range(40_000).selectExpr(
        "struct(id AS n) AS a", "struct(20000L AS n) AS b"
    )
    components = connected_components(edges).groupBy("component.n")
    assert_rows_equal(
        components.agg(F.count("*"), F.count_distinct("node.n")), [(0, 39_999, 39_999)]
    )


@pytest.mark.parametrize("place", ["node", "hash(node)"])
def test_traverse_chains_handles_branches_dangling_links_and_cycles_across_partitionings(
    spark, place
):
    rng = random.Random(4)
    links = {i: i - 1 for i in range(300)}
    links |= {i: rng.choice([None, -5, *range(300, 500)]) for i in range(300, 500)}
    links |= {500: 500, 501: 502, 502: 501, 503: 502, 504: None}
    links |= {i: 800 + (i + 1) % 200 for i in range(800, 1000)}
    links |= {i: 150 for i in range(600, 800)}

    def find_chain_end(node):
        for steps in range(len(links) + 1):
            if links[node] not in links:
                return node, steps, links[node] is not None
            node = links[node]
        return None, None, None

    df = create_literal_df(spark, "node int, next int", links.items())
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        actual = traverse_chains(df.withColumn("place", F.expr(place)), ["place"])
    assert_rows_equal(actual, [(node, *find_chain_end(node)) for node in links])


def test_graph_operators_handle_empty_input(spark):
    assert (
        connected_components(create_literal_df(spark, "a int, b int", [])).count() == 0
    )
    assert (
        traverse_chains(create_literal_df(spark, "node int, next int", [])).count() == 0
    )


@pytest.mark.parametrize("block_size", [3, 256])
def test_overlaps_are_exact_for_any_block_size(spark, block_size):
    rng = random.Random(5)
    rows = [(rng.randrange(60), rng.randrange(40)) for _ in range(200)]
    rows += [(item, holder) for item in range(100, 110) for holder in range(5, 35)]
    item_sets = {h: {item for item, holder in rows if holder == h} for h in range(30)}
    expected = [
        (a, b, len(item_sets[a]), len(item_sets[b]), len(item_sets[a] & item_sets[b]))
        for a, b in combinations(item_sets, 2)
        if item_sets[a] & item_sets[b]
    ]
    memberships = create_literal_df(spark, "item int, holder int", rows * 2)
    holders = create_literal_df(spark, "holder int", zip([*item_sets, 3, None]))
    assert_rows_equal(
        compute_pairwise_overlaps(memberships, holders, block_size), expected
    )


def test_map_column_skips_nulls_and_overwrites_existing_column(spark):
    df = create_literal_df(
        spark, "n bigint, out string", [(2**60 + 1, "old"), (None, "old")]
    )
    mapped = map_column(df, "n", "out", lambda n: [n, n + 1], "array<bigint>")
    assert mapped.dtypes == [("n", "bigint"), ("out", "array<bigint>")]
    assert_rows_equal(mapped, [(2**60 + 1, [2**60 + 1, 2**60 + 2]), (None, None)])


def test_vectorised_function_is_called_once_per_batch_without_nulls(spark):
    def double_and_add_batch_size(values):
        assert values.dtype == "int64"
        return values * 2 + len(values)

    rows = [(n, None if n % 2 or n >= 20 else 2**60 + n) for n in range(30)]
    df = create_literal_df(spark, "id bigint, n bigint", rows).coalesce(1)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        mapped = map_column(
            df, "n", "n", double_and_add_batch_size, "bigint", vectorised=True
        )
        assert collect_rows(mapped) == [(row_id, n and 2 * n + 5) for row_id, n in rows]
    with pytest.raises(Exception, match="1 results for 10 values"):
        map_column(
            df, "n", "out", lambda values: values[:1], "bigint", vectorised=True
        ).collect()


def test_fill_nulls_with_zero_preserves_nan_and_other_columns(spark):
    df = create_literal_df(spark, "a double, b int", [(None, None), (math.nan, 1)])
    assert_rows_equal(fill_nulls_with_zero(df, ["a"]), [(0.0, None), (math.nan, 1)])
