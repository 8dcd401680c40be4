"""Tests for feature table values and the query plan that computes them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from datetime import date

import pytest

from repovitals.features.commits import (
    commit_aggregates,
    join_commit_links,
    with_commit_features_as_of,
)
from repovitals.features.names import (
    ALL_FEATURES,
    FEATURE_SETS,
    FINAL_FEATURES,
    MODEL_FEATURES,
)
from repovitals.features.table import (
    assemble_features,
    changed_values,
    compute_features,
    build_aggregation_steps,
)
from repovitals.functions.times import Recency
from repovitals.model.matrix import build_model_matrix
from repovitals.operators.columns import create_literal_df
from repovitals.sources.inputs import Inputs
from repovitals.sources.schemas import EXPORT_SCHEMAS, to_ddl
from repovitals.sources.storage import checkpoint_df
from tests.samples import GOLDEN, GOLDEN_FEATURES, SHARED_MERGE
from tests.support import assert_rows_equal, get_executed_plan, write_exports


@pytest.fixture(scope="module")
def odd_features(spark, odd_folder):
    return checkpoint_df(compute_features(Inputs(spark, odd_folder)))


def test_features_match_golden_values(spark, golden_folder):
    assert tuple(GOLDEN_FEATURES) == ALL_FEATURES
    features_df = compute_features(Inputs(spark, golden_folder)).select(
        "repo_id", *ALL_FEATURES
    )
    assert_rows_equal(
        features_df, zip(["r1", "r2", "r3", "r4", "r5"], *GOLDEN_FEATURES.values())
    )


def test_empty_inputs_zero_fill_all_but_final_features(spark, tmp_path):
    folder = write_exports(tmp_path, {"train_repos": GOLDEN["train_repos"][:1]})
    (row,) = compute_features(Inputs(spark, folder)).collect()
    assert all(row[name] == 0 for name in ALL_FEATURES if name not in FINAL_FEATURES)
    non_null = {name: row[name] for name in FINAL_FEATURES if row[name] is not None}
    expected = {"author_timezonedelta_ave": math.nan, "owner_cnt": 1}
    assert non_null == pytest.approx(expected, nan_ok=True)


@pytest.mark.usefixtures("as_if_large")
def test_hot_keys_are_sampled_before_any_join(spark, golden_folder, monkeypatch):
    aggregates = [
        checkpoint_df(step.compute())
        for step in build_aggregation_steps(Inputs(spark, golden_folder))
    ]
    sampled_plans = []
    original_sample = type(aggregates[0]).sample

    def spy_sample(df, *args, **kwargs):
        sampled_plans.append(get_executed_plan(df))
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(type(aggregates[0]), "sample", spy_sample)
    assemble_features(*aggregates)
    assert sampled_plans and not any("Join" in plan for plan in sampled_plans)


def test_recency_window_is_configurable(spark, golden_folder):
    features_df = compute_features(
        Inputs(spark, golden_folder), Recency(date(2021, 6, 8), 7)
    )
    row = features_df.filter("repo_id = 'r1'").first()
    assert (row.n_recent_commits, row.n_recent_stars) == (3, 3)


@pytest.mark.usefixtures("as_if_large")
def test_author_ratios_handle_ties(spark):
    rng = random.Random(6)
    authors = [None, "", "a", "A"]
    links = [(f"o/{rng.randrange(300)}", rng.choice(authors)) for _ in range(1500)]
    rows = [
        ("c", "2020-01-01 00:00:00", author, 0, "", "[]", repr([repo]))
        for repo, author in links
    ]
    expected = []
    for repo in {repo for repo, _ in links}:
        counts = sorted(
            Counter(author for name, author in links if name == repo).values(),
            reverse=True,
        )
        expected.append(
            (repo, len(counts), counts[0] / sum(counts), sum(counts[:2]) / sum(counts))
        )
    actual_df = commit_aggregates(
        create_literal_df(spark, to_ddl(EXPORT_SCHEMAS["commits"]), rows)
    )
    author_columns = (
        "n_commit_members",
        "first_author_ratio",
        "first_or_second_author_ratio",
    )
    assert_rows_equal(actual_df.select("repo_url", *author_columns), expected)


@pytest.mark.usefixtures("as_if_large")
def test_as_of_features_handle_skewed_and_null_join_keys(spark, golden_folder):
    repos_df = spark.range(60_000).selectExpr(
        "id", "if(id % 2 = 0, 'acme/alpha', NULL) AS repo_url"
    )
    dates = [date(2021, 6, 1), date(2021, 12, 1)]
    as_of_df = with_commit_features_as_of(
        repos_df, Inputs(spark, golden_folder)["commits"], dates
    )
    expected = [
        (dates[0], 1, 30_000),
        (dates[1], 3, 30_000),
        *((as_of, 0, 30_000) for as_of in dates),
    ]
    assert_rows_equal(as_of_df.groupBy("as_of", "n_commits").count(), expected)


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_matches_all_duplicate_commits(spark):
    commits_df = create_literal_df(
        spark, to_ddl(EXPORT_SCHEMAS["commits"]), [SHARED_MERGE] * 30_000
    )
    repos_df = create_literal_df(
        spark, "repo_url string, id int", [("acme/alpha", 1), ("acme/alpha", 2)]
    )
    match_counts_df = (
        join_commit_links(commits_df, ["commit_sha"], repos_df).groupBy("id").count()
    )
    assert_rows_equal(match_counts_df, [(1, 30_000), (2, 30_000)])
    assert "_salt" in get_executed_plan(match_counts_df)


@pytest.mark.usefixtures("as_if_large")
def test_plan_stays_in_jvm_and_scans_each_log_once(spark, golden_folder):
    steps = build_aggregation_steps(Inputs(spark, golden_folder))
    plan = get_executed_plan(assemble_features(*(step.compute() for step in steps)))
    assert not re.search("Python|Cartesian|NestedLoop|Window|SinglePartition", plan)
    # Only the Bloom filter of listed repository names is broadcast, and its size is bounded.
    assert plan.count("BroadcastExchange") == 1 and re.search(
        "BroadcastHashJoin .*_block", plan
    )
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sum("author_date" in scan for scan in scans) == 1
    assert sum("closed_at" in scan for scan in scans) == 1
    assert not any("commit_sha" in scan or "issue_id" in scan for scan in scans)


def test_commit_aggregation_uses_two_shuffles(spark, golden_folder):
    plan = get_executed_plan(commit_aggregates(Inputs(spark, golden_folder)["commits"]))
    assert plan.count("Exchange hashpartitioning") == 2


def test_model_matrix_encodes_missing_and_infinite_values_as_sentinels(odd_features):
    source_by_key = {row[:2]: row for row in odd_features.collect()}
    matrix = build_model_matrix(odd_features).collect()
    assert len(matrix) == len(source_by_key)
    for row in matrix:
        source = source_by_key[row[:2]]
        missing = sorted(
            n for n in MODEL_FEATURES if source[n] is None or math.isnan(source[n])
        )
        assert (row.missing, row.label) == (missing, source.active)
        for name in MODEL_FEATURES:
            assert math.isfinite(row[name])
            if name in missing:
                assert row[name] < -(2**63)
            else:
                assert (
                    row[name] > 2**63
                    if math.isinf(source[name])
                    else row[name] == source[name]
                )


def test_changed_values_treats_null_nan_and_infinity_as_comparable(odd_features):
    assert changed_values(odd_features, odd_features).count() == 0
    modified_df = odd_features.fillna(True, ["has_dockerfile"]).filter(
        "repo_id = '007'"
    )
    changes_df = changed_values(odd_features.filter("repo_id = '007'"), modified_df)
    assert_rows_equal(changes_df, [("train", "007", "has_dockerfile", None, 1.0)])


def test_feature_sets_are_nested_with_expected_sizes():
    sets = [set(names) for names in FEATURE_SETS.values()]
    assert [len(names) for names in sets] == [3, 9, 15, 25]
    assert all(
        smaller < larger
        for smaller, larger in zip(sets, [*sets[1:], set(ALL_FEATURES)])
    )
