"""Test profiling and activity reports on five repositories against hand-computed values."""

from __future__ import annotations

from datetime import date
from math import sqrt

import pytest

from repovitals.cli import QUERIES
from tests.support import assert_rows_equal


@pytest.fixture
def report(spark, golden_folder):
    return lambda name: QUERIES[name](spark, golden_folder)


def test_feature_summary(report):
    # Train repos have 4, 1 and 0 commits, with mean timezone offsets of 1, 1 and NaN (0/0).
    # Test repos have 1 and 0 commits.
    actual = report("feature_summary").filter(
        "feature IN ('n_commits', 'author_timezonedelta_ave')"
    )
    expected = [
        ("train", "n_commits", 0, 0, 0, 3, 0.0, 4.0, 5 / 3, sqrt(13 / 3)),
        ("test", "n_commits", 0, 0, 0, 2, 0.0, 1.0, 0.5, sqrt(0.5)),
        ("train", "author_timezonedelta_ave", 0, 1, 0, 2, 1.0, 1.0, 1.0, 0.0),
        ("test", "author_timezonedelta_ave", 0, 1, 0, 1, 9.0, 9.0, 9.0, None),
    ]
    assert_rows_equal(actual, expected)


def test_feature_correlations(report):
    correlations = {
        row[:2]: row[2:] for row in report("feature_correlations").collect()
    }
    # Pearson correlation of labels 1, 0, 0 with commit counts 4, 1, 0: (7/3) / sqrt(2/3 * 26/3).
    assert correlations["active", "n_commits"] == (3, pytest.approx(7 / sqrt(52)))
    assert correlations["active", "readme_size"] == (3, pytest.approx(1))
    assert correlations["readme_size", "readme_size_cnt"] == (3, pytest.approx(-1))
    # Only the first repository has a finite ratio of files to stars.
    assert correlations["active", "star_file_ratio"] == (1, None)


def test_split_drift(report):
    actual = report("split_drift").filter(
        "feature IN ('n_commits', 'readme_size', 'file_size')"
    )
    # Train vs. test fractions: at most 1 commit, 2/3 vs. 1; no README, 2/3 vs. 1/2; no files, 1/3 vs. 0.
    expected = [("n_commits", 1 / 3), ("readme_size", 1 / 6), ("file_size", 1 / 3)]
    assert_rows_equal(
        actual, [(name, 3, 2, 0, 0, distance) for name, distance in expected]
    )


def test_active_rate_by_decile(report):
    actual = report("active_rate_by_decile").filter(
        "feature IN ('n_commits', 'readme_size')"
    )
    expected = [
        ("n_commits", 0, 1, 0, 0.0, 0.0, 0.0),
        ("n_commits", 3, 1, 0, 0.0, 1.0, 1.0),
        ("n_commits", 6, 1, 1, 1.0, 4.0, 4.0),
        ("readme_size", 0, 2, 0, 0.0, 0.0, 0.0),
        ("readme_size", 6, 1, 1, 1.0, 100.0, 100.0),
    ]
    assert_rows_equal(actual, expected)


def test_recent_activity_windows(report):
    # Counts of commits, authors, stars and closed issues.
    # The 31-day window starts at 00:00 on December 1 (exclusive).
    activity_counts = {
        ("r1", 7): (0, 0, 1, 0),
        ("r1", 31): (1, 1, 2, 0),
        ("r1", 92): (2, 1, 3, 1),
        ("r1", 365): (4, 3, 3, 1),
        ("r4", 31): (1, 1, 0, 0),
        ("r4", 92): (1, 1, 0, 1),
        ("r4", 365): (1, 1, 0, 1),
    }
    keys = [(f"r{n}", days) for n in range(1, 6) for days in (7, 31, 92, 365)]
    expected = [(*key, *activity_counts.get(key, (0, 0, 0, 0))) for key in keys]
    assert_rows_equal(report("recent_activity_windows").drop("split"), expected)


def test_monthly_repo_activity(report):
    expected = [
        ("train", "r1", date(2021, 6, 1), 2, 0, 0, None),
        ("train", "r1", date(2021, 12, 1), 2, 2, 1, 5),
        ("train", "r1", date(2022, 2, 1), 0, 1, 0, 1),
        ("train", "r2", date(1969, 12, 1), 1, 0, 0, None),
        ("train", "r2", date(2020, 1, 1), 0, 1, 0, 50 * 12),
        ("test", "r4", date(2020, 1, 1), 0, 2, 0, None),
        ("test", "r4", date(2021, 12, 1), 1, 0, 1, 22),
    ]
    assert_rows_equal(report("monthly_repo_activity"), expected)


def test_owner_activity(report):
    # The merge commit shared by two acme repositories is counted once; bob's commit has no date.
    expected = [
        ("acme", 3, 2, 1, 5, 4, 1638316801.0, 4, 3),
        ("bob", 1, 1, 0, 0, 0, 0.0, 0, 0),
        ("cara", 1, 0, 0, 0, 0, 0.0, 0, 0),
    ]
    assert_rows_equal(report("owner_activity"), expected)


def test_join_coverage(report):
    expected = [
        ("repo_meta", 5, 0, 5, 0, 0, 0),
        ("issues", 4, 0, 3, 0, 1, 1),
        ("pulls", 3, 0, 2, 0, 2, 1),
        ("commits", 7, 1, 4, 1, 1, 1),
    ]
    assert_rows_equal(report("join_coverage"), expected)


def test_describe_repo_lists(report):
    expected = [
        ("train", "repo_id", 3, 3, "r1", 1),
        ("train", "owner", 3, 2, "acme", 2),
        ("train", "repo", 3, 3, "alpha", 1),
        ("train", "active", 3, 2, "false", 2),
        ("test", "repo_id", 2, 2, "r4", 1),
        ("test", "owner", 2, 2, "acme", 1),
        ("test", "repo", 2, 2, "delta", 1),
    ]
    assert_rows_equal(report("describe_repo_lists"), expected)
