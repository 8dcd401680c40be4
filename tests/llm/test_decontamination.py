"""Tests for benchmark decontamination and Wu-Manber search, using brute force as a reference."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repovitals.llm import queries, wu_manber
from repovitals.llm.decontamination import drop_contaminated, find_contamination
from repovitals.operators.columns import create_literal_df
from tests.llm.support import (
    assert_matches_sql_file,
    clashes_are_kept,
    make_corpus,
    records,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_folder, get_executed_plan

TEN_WORDS = "one two three four five six seven eight nine ten"


def make_benchmark(spark, items):
    return create_literal_df(spark, "item_id long, text string", items)


def make_matcher(patterns):
    lengths = np.array([len(pattern) for pattern in patterns])
    data = np.frombuffer(b"".join(patterns), np.uint8)
    return wu_manber.WuManber(data, np.cumsum(lengths) - lengths, lengths)


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_hits(text, items, width=10):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        n = min(width, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                item_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, item_ids - {None})),
        len(hit_positions),
        bool(hit_positions),
    )


@settings(deadline=None)
@given(st.integers(), st.lists(st.integers(1, 80), min_size=1, max_size=12))
def test_wu_manber_finds_all_occurrences(seed, lengths):
    rng = random.Random(seed)
    text = bytes(rng.choices(b"\x00ab", [1, 8, 1], k=1500))
    patterns = [
        text[(start := rng.randrange(1500)) : start + length] for length in lengths
    ]
    actual = make_matcher(patterns).find(np.frombuffer(text, np.uint8))
    expected = [
        (start, n)
        for start in range(1500)
        for n, p in enumerate(patterns)
        if text.startswith(p, start)
    ]
    assert sorted(zip(*actual)) == expected


def test_wu_manber_skips_most_positions(monkeypatch):
    rng = random.Random(0)
    lookup_counts = []
    original_slots = wu_manber._LookupTables._slots
    matcher = make_matcher([rng.randbytes(50) for _ in range(1000)])

    def spy_slots(tables, data, positions):
        lookup_counts.append(len(positions))
        return original_slots(tables, data, positions)

    monkeypatch.setattr(wu_manber._LookupTables, "_slots", spy_slots)
    matcher.find(np.frombuffer(rng.randbytes(100_000), np.uint8))
    assert sum(lookup_counts) < 100_000 / 30


@pytest.mark.parametrize("shard_bytes", [10**6, 400])
def test_finds_overlapping_ngrams_with_single_or_multiple_shards(spark, shard_bytes):
    rng = random.Random(7)

    def random_text(word_limit):
        words = rng.choices(
            ["a", "AB", "b", "é", "É", "ba9"], k=rng.randrange(word_limit)
        )
        return "".join(word + rng.choice([" ", "_", ",\n"]) for word in words)

    items = [(item_id, "b a " + random_text(12)) for item_id in range(40)]
    rows = [(doc_id, random_text(40)) for doc_id in range(200)]
    actual = find_contamination(
        make_corpus(spark, rows), make_benchmark(spark, items), 4, shard_bytes
    )
    assert_rows_equal(
        actual, [(*row, *expected_hits(row[1], items, 4)) for row in rows]
    )


def test_handles_edge_case_rows(spark):
    items = [
        (10, TEN_WORDS),
        (10, TEN_WORDS),
        (9, f"zero {TEN_WORDS}"),
        (None, "no id"),
        (1, None),
        (2, "?!"),
    ]
    texts = [
        None,
        "",
        TEN_WORDS.upper(),
        TEN_WORDS[:18],
        TEN_WORDS[19:],
        f"t{TEN_WORDS}",
        f"{TEN_WORDS}t",
        "so: no-id",
    ]
    rows = [
        *enumerate(texts),
        (None, TEN_WORDS),
        (None, TEN_WORDS),
        (20, "filler " * 200_000 + TEN_WORDS),
    ]
    docs = add_conflicting_columns(make_corpus(spark, rows), "n_hit", "contaminated")
    actual = records(find_contamination(docs, make_benchmark(spark, items)))
    columns = "doc_id", "n_words", "hit_words", "item_ids", "n_hit", "contaminated"
    expected = [(doc_id, *expected_hits(text, items)) for doc_id, text in rows]
    assert [tuple(map(row.get, columns)) for row in actual] == expected
    assert actual[2]["item_ids"] == ["10", "9"] and all(map(clashes_are_kept, actual))

    clean_df = drop_contaminated(docs, make_benchmark(spark, items))
    assert_rows_equal(clean_df, docs.filter("doc_id IN (0, 1, 3, 4, 5, 6)"))
    assert (plan := get_executed_plan(clean_df)).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in plan


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_corpus(spark, []), make_benchmark(spark, [(1, TEN_WORDS)])
        ).collect()
        == []
    )
    assert_rows_equal(
        drop_contaminated(
            make_corpus(spark, [(1, TEN_WORDS)]), make_benchmark(spark, [])
        ),
        [(1, TEN_WORDS)],
    )


def test_query_matches_reference_sql(spark):
    folder = get_data_folder("sf0.01")
    actual = queries.benchmark_contamination(spark, folder)
    assert_matches_sql_file(actual, folder, "benchmark_contamination")
