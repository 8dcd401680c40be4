"""Tests for exact deduplication, using grouping by full text as a reference."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import pytest

from repovitals.llm import exact_dedup, queries
from repovitals.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_matches_sql_file,
    clashes_are_kept,
    make_corpus,
    records,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_folder, get_executed_plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("prefix_chars", [1, 128])
def test_groups_whitespace_variants_as_duplicates(spark, prefix_chars):
    texts = [
        None,
        *(
            "".join(chars)
            for n in range(5)
            for chars in product("ab \n\x0b\xa0", repeat=n)
        ),
    ]
    texts += ["x " * 500_000 + suffix for suffix in ("a", "b", " a")] + ["hot"] * 800
    dedup_keys = [re.sub("[ \t-\r]+", " ", text or "") for text in texts]
    group_sizes = Counter(dedup_keys)
    first_ids = {key: n for n, key in reversed(list(enumerate(dedup_keys)))}
    expected = [
        (n, first_ids[key], group_sizes[key], n == first_ids[key])
        for n, key in enumerate(dedup_keys)
    ]
    assert_rows_equal(
        find_exact_duplicates(make_corpus(spark, enumerate(texts)), (), prefix_chars),
        expected,
    )


def test_handles_duplicate_rows_and_duplicate_or_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "bb"),
        (None, "a"),
        (None, "c"),
        (None, "c"),
        (None, "ddd"),
    ]
    docs = add_conflicting_columns(make_corpus(spark, rows), "kept", "rank")
    actual = records(find_exact_duplicates(docs, docs.columns))
    expected = [(1, 1, 3, True), (1, 1, 3, False), (1, 1, 1, True), (None, 1, 3, False)]
    expected += [(None, None, 2, True), (None, None, 2, False), (None, None, 1, True)]
    assert_rows_equal([tuple(row.values())[:4] for row in actual], expected)
    assert all(map(clashes_are_kept, actual))
    expected_deduplicated = [
        (*rows[n], *CONFLICTING_COLUMNS, "kept", "rank") for n in (0, 2, 4, 6)
    ]
    assert_rows_equal(drop_exact_duplicates(docs), expected_deduplicated)


def test_computes_full_hash_only_for_candidates_without_python_udfs(spark, monkeypatch):
    captured_dfs = []
    original_scratch_table = exact_dedup.scratch_table

    def spy_scratch_table(df):
        captured_dfs.append(df)
        return original_scratch_table(df)

    monkeypatch.setattr(exact_dedup, "scratch_table", spy_scratch_table)
    texts = ["own length", "ab1", "ab2", "ab2", "cd1"]
    captured_dfs.append(
        find_exact_duplicates(make_corpus(spark, enumerate(texts)), prefix_chars=2)
    )
    assert not any(
        re.search("Python|Pandas|Arrow", get_executed_plan(df)) for df in captured_dfs
    )
    (hashed_df,) = [df for df in captured_dfs if "full_hash" in df.columns]
    assert_rows_equal(
        hashed_df.where("full_hash IS NOT NULL").select("row.doc_id"),
        [(1,), (2,), (3,)],
    )


def test_handles_empty_corpus(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    folder = get_data_folder("sf0.01")
    actual = queries.exact_duplicate_groups(spark, folder)
    assert_matches_sql_file(actual, folder, "exact_duplicate_groups")
