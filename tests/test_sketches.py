"""Tests that approximate aggregates match exact results within their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from repovitals.analysis import sketches
from repovitals.sources.inputs import Inputs
from tests.samples import EDGE_CASE_TABLES
from tests.support import assert_rows_equal, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def log(spark):
    """Build a commit log with heavy-tailed repos and authors that far outnumber sketch counters."""
    return spark.range(300_000, numPartitions=12).selectExpr(
        "string(id) AS commit_sha",
        "'2021-01-01 00:00:00' AS author_date",
        "nullif(string(int(pow(1e6, pmod(hash(id, 1), 1000003) / 1000003))), '2') AS author_name",
        "0L AS author_timezonedelta",
        "string(NULL) AS message",
        "'[]' AS parent",
        """'["' || int(pow(1e5, pmod(hash(id, 2), 1000003) / 1000003)) || '"]' AS repo_names""",
    )


@pytest.fixture(scope="module")
def links(log):
    rows = collect_rows(log.select("repo_names", "author_name"))
    return [(repo_names[2:-2], author) for repo_names, author in rows]


def test_approx_author_counts_are_within_error_bounds(log, links):
    commit_counts = Counter(repo for repo, _ in links)
    author_counts = Counter(repo for repo, _ in set(links))
    estimates = collect_rows(sketches.approx_commit_author_counts(log))
    assert {repo: n for repo, n, _ in estimates} == commit_counts
    for repo, n_commits, estimate in estimates:
        assert 1 <= estimate <= n_commits
        assert abs(estimate - author_counts[repo]) <= 1 + 0.05 * author_counts[repo]


def test_frequent_values(log, links):
    exact_counts = Counter(("repo", repo) for repo, _ in links)
    exact_counts += Counter(
        ("author", author) for _, author in links if author is not None
    )
    rows = collect_rows(sketches.approx_frequent_values(log))
    approx_counts = {(kind, name): count for kind, name, count, _ in rows}
    assert {row[-1] for row in rows} == {len(links)}
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * len(links)
    } <= set(approx_counts)
    for key, count in approx_counts.items():
        assert exact_counts[key] >= 0.001 * len(links) >= abs(count - exact_counts[key])


def test_column_profile(log, links):
    profile = {
        row[0]: row[1:] for row in collect_rows(sketches.approx_column_profile(log))
    }
    authors = [author for _, author in links if author is not None]
    expected_distinct = pytest.approx(len(set(authors)), rel=0.05)
    assert profile["author_name"] == (
        len(authors),
        len(links) - len(authors),
        expected_distinct,
    )
    assert profile["message"] == (0, len(links), 0)
    assert 0.95 * len(links) <= profile["commit_sha"][2] <= len(links)


def test_low_cardinality_counts_are_exact_and_include_empty_strings(spark, odd_folder):
    commits_df = Inputs(spark, odd_folder)["commits"]
    expected = [
        (
            name,
            len(values) - values.count(None),
            values.count(None),
            len(set(values) - {None}),
        )
        for name, values in zip(commits_df.columns, zip(*EDGE_CASE_TABLES["commits"]))
    ]
    assert_rows_equal(sketches.approx_column_profile(commits_df), expected)
    counts_df = sketches.approx_commit_author_counts(commits_df).filter(
        "repo_url IN ('a/b/c', 'acme/alpha')"
    )
    assert_rows_equal(counts_df, [("a/b/c", 3, 2), ("acme/alpha", 5, 3)])


@pytest.mark.parametrize("n_rows", [3, 200_000])
def test_quantiles(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "'train' AS split",
        "if(id % 10 = 1, double('inf'), floor(exp(pmod(hash(id), 9973) / 999))) AS x",
        "double('nan') AS nothing",
    )
    values = np.array([x for _, x, _ in collect_rows(df) if math.isfinite(x)])
    rows = sketches.approx_feature_quantiles(df, ["x", "nothing"]).collect()
    assert len(rows) == 10
    for row in rows:
        if row.feature == "nothing":
            assert (row.n_values, row.estimate) == (0, None)
            continue
        quantile = row.percentile_no / 100
        assert row.n_values == len(values) and row.estimate in values
        assert (values < row.estimate).sum() <= (quantile + 0.001) * len(values) + 1
        assert (values <= row.estimate).sum() >= (quantile - 0.001) * len(values) - 1
