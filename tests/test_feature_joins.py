"""Test shuffle reduction in feature table joins: Bloom filtering by name and bucketing by id."""

from __future__ import annotations

import pytest

from repovitals.features.commits import (
    AUTHOR_GROUP_KEYS,
    commit_aggregates,
    commit_totals,
)
from repovitals.features.table import (
    assemble_features,
    compute_features,
    build_aggregation_steps,
)
from repovitals.operators.bloom import apply_bloom_filter
from repovitals.operators.columns import create_literal_df
from repovitals.plans.feature_build import build_in_stages
from repovitals.plans.stages import RAN, Stages
from repovitals.queries.sql import load_statement
from repovitals.sources import bucketed
from repovitals.sources.bucketed import BUCKETS_SETTING
from repovitals.sources.inputs import Inputs
from tests.samples import GOLDEN
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    configured,
    get_executed_plan,
    write_export,
    write_exports,
)


def names(spark, count):
    return spark.range(count).selectExpr("concat('owner/', id) AS repo_url")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = names(spark, 220_000)
    keys_df = names(spark, 20_000)
    filtered_df = apply_bloom_filter(df, keys_df, "repo_url")
    assert (
        keys_df.subtract(filtered_df).isEmpty()
        and 20_000 <= filtered_df.count() < 20_400
    )


def test_oversized_bloom_filter_is_shrunk_or_skipped(spark):
    df = names(spark, 50_000)
    keys_df = names(spark, 10_000)
    filtered_df = apply_bloom_filter(df, keys_df, "repo_url", max_bytes=8000)
    assert (
        keys_df.subtract(filtered_df).isEmpty()
        and 10_400 < filtered_df.count() < 20_000
    )
    assert apply_bloom_filter(df, keys_df, "repo_url", max_bytes=1000) is df


def test_bloom_filter_handles_nulls_mismatched_types_and_empty_key_set(spark):
    df = create_literal_df(spark, "n bigint", [(None,), (1,), (1,), (2,)])
    keys_df = create_literal_df(spark, "n int", [(None,), (1,), (1,)])
    assert_rows_equal(apply_bloom_filter(df, keys_df, "n"), [(None,), (1,), (1,)])
    assert apply_bloom_filter(df, keys_df.limit(0), "n").isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_most_unlisted_repos_are_filtered_before_author_shuffle(spark):
    commits = spark.range(100_000).selectExpr(
        "string(id) AS commit_sha",
        "'2021-01-01 00:00:00' AS author_date",
        "string(id % 7) AS author_name",
        "0L AS author_timezonedelta",
        "'' AS message",
        "'[]' AS parent",
        """concat('["owner/', id DIV 2, '"]') AS repo_names""",
    )
    repos = names(spark, 1000)
    author_totals = commit_totals(commits, AUTHOR_GROUP_KEYS, wanted=repos)
    plan = get_executed_plan(author_totals)
    assert plan.index("Exchange hashpartitioning(repo_url") < plan.index(
        "BroadcastHashJoin"
    )
    assert 2000 <= author_totals.count() < 2300
    filtered_df = commit_aggregates(commits, wanted=repos)
    unfiltered_df = commit_aggregates(commits)
    assert_rows_equal(
        repos.join(filtered_df, "repo_url"), repos.join(unfiltered_df, "repo_url")
    )


def test_backfills_commits_for_newly_listed_repo(spark, tmp_path):
    folder = write_exports(tmp_path / "in", GOLDEN)
    build_in_stages(Inputs(spark, folder), Stages(spark, f"{tmp_path}/work"))
    updated_repos = [*GOLDEN["test_repos"], ("new", "ghost", "x")]
    write_export(tmp_path / "in" / "test_repos.parquet", "test_repos", updated_repos)
    features_df = build_in_stages(
        Inputs(spark, folder), Stages(spark, f"{tmp_path}/work")
    )
    assert features_df.filter("repo_id = 'new'").first().n_commits > 0


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("bytes_per_bucket", [1, 1 << 24])
def test_repo_id_joins_avoid_shuffle_with_stages_from_different_runs(
    spark, tmp_path, monkeypatch, bytes_per_bucket
):
    monkeypatch.setattr(bucketed, "BYTES_PER_BUCKET", bytes_per_bucket)
    inputs = Inputs(spark, write_exports(tmp_path / "in", GOLDEN))
    work_dir = f"{tmp_path}/it's work"
    build_in_stages(inputs, Stages(spark, work_dir))
    write_export(tmp_path / "in" / "pulls.parquet", "pulls", GOLDEN["pulls"][1:])
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        build_in_stages(inputs, Stages(spark, work_dir))
    staged_df = assemble_features(
        *(
            Stages(spark, work_dir).stored(step.name)
            for step in build_aggregation_steps(inputs)
        )
    )
    for features_df in (staged_df, compute_features(inputs)):
        plan = get_executed_plan(features_df)
        assert (
            plan.count("SortMergeJoin [repo_id") == 2
            and "hashpartitioning(repo_id" not in plan
        )
        assert_matches_sql(
            features_df, f"{tmp_path}/in", load_statement("feature_table")
        )
    assert not spark.catalog.listTables(pattern="repovitals_*")


def test_bucket_count_change_rebuilds_all_bucketed_stages(
    spark, golden_folder, tmp_path
):
    build_in_stages(Inputs(spark, golden_folder), Stages(spark, str(tmp_path)))
    with configured(spark, {BUCKETS_SETTING: "5"}):
        build_in_stages(
            Inputs(spark, golden_folder), stages := Stages(spark, str(tmp_path))
        )
    reused_stages = [
        name for name, outcome in stages.outcomes.items() if outcome != RAN
    ]
    assert reused_stages == ["commit_aggregates"]


def test_bucketing_can_be_disabled(spark, odd_folder):
    with configured(spark, {BUCKETS_SETTING: "0"}):
        features_df = compute_features(Inputs(spark, odd_folder))
    assert "spark_catalog" not in get_executed_plan(features_df)
    assert_matches_sql(features_df, odd_folder, load_statement("feature_table"))
