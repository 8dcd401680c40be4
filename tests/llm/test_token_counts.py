"""Tests for per-section token counts against a brute-force loop over all tokens and spans."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from repovitals.llm import queries
from repovitals.llm.token_counts import (
    ASSIGNMENT_RULES,
    count_tokens_by_field,
    count_tokens_by_section,
)
from repovitals.operators.columns import create_literal_df
from tests.llm.support import (
    clashes_are_kept,
    make_corpus,
    records,
    add_conflicting_columns,
)
from tests.support import get_data_folder, collect_rows

SPANS_SCHEMA = "text string, spans array<struct<name: string, start: int, end: int>>"


def counts_of(row):
    return [(section["name"], section["n_tokens"]) for section in row["sections"]]


@pytest.mark.parametrize("rule", ASSIGNMENT_RULES)
def test_counts_match_reference_for_random_spans(spark, tokenizer, rule):
    rng, rows = random.Random(1), []
    for _ in range(60):
        text = "".join(
            rng.choices([" international", " a", "語", "🙂", "\n\n", "é", "."], k=12)
        )
        span_bounds = [sorted(rng.choices(range(len(text) + 1), k=2)) for _ in range(8)]
        rows.append((text, [("part", *bounds) for bounds in span_bounds]))
    counts_df = count_tokens_by_section(
        create_literal_df(spark, SPANS_SCHEMA, rows), tokenizer, F.col("spans"), rule
    )

    for row in records(counts_df):
        token_ranges = [
            range(*span) for span in tokenizer.library.encode(row["text"]).offsets
        ]
        anchor_offsets = [
            {"first": t[0], "middle": t[len(t) // 2], "last": t[-1]}[rule]
            for t in token_ranges
        ]
        assert row["n_tokens"] == len(token_ranges)
        for span, section in zip(row["spans"], row["sections"], strict=True):
            span_offsets = set(range(span["start"], span["end"]))
            n_crossing = sum(
                0 < len(span_offsets.intersection(token)) < len(token)
                for token in token_ranges
            )
            expected = {
                "n_tokens": sum(offset in span_offsets for offset in anchor_offsets),
                "n_crossing": n_crossing,
            }
            assert section == span | expected


def test_handles_null_and_out_of_bounds_spans(spark, tokenizer):
    spans = [("all", None, None), ("beyond", -5, 99), ("backwards", 5, 2)]
    df = create_literal_df(spark, SPANS_SCHEMA, [("one two", spans), ("one two", None)])
    first, second = records(count_tokens_by_section(df, tokenizer, F.col("spans")))
    assert counts_of(first) == [("all", 2), ("beyond", 2), ("backwards", 0)]
    assert (second["n_tokens"], second["sections"]) == (2, [])


@pytest.mark.parametrize(("rule", "title", "body"), [("first", 2, 1), ("middle", 1, 2)])
def test_token_spanning_two_fields_follows_assignment_rule(
    spark, tokenizer, rule, title, body
):
    df = create_literal_df(
        spark, "title string, body string", [("Hello", "world again"), (None, None)]
    )
    populated_row, null_row = records(
        count_tokens_by_field(df, tokenizer, ["title", "body"], " ", rule)
    )
    assert counts_of(populated_row) == [("title", title), ("body", body)]
    assert counts_of(null_row) == [("title", 1), ("body", 0)]


def test_field_counts_handle_edge_case_rows(spark, tokenizer):
    df = create_literal_df(
        spark, "title string, body string", [("a", "word " * 300_000)] * 2
    )
    df = add_conflicting_columns(df, "n_tokens", "sections", "text")
    result_rows = records(count_tokens_by_field(df, tokenizer, ["title", "body"]))
    assert list(map(counts_of, result_rows)) == [[("title", 2), ("body", 300_001)]] * 2
    assert all(clashes_are_kept(row) and row["text"] == "text" for row in result_rows)
    assert (
        count_tokens_by_field(df.limit(0), tokenizer, ["title", "body"]).collect() == []
    )


def test_section_counts_handle_edge_case_rows(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b\nc"),
        (None, "a b\nc"),
        (3, "a line\n" * 50_000),
    ]
    docs = add_conflicting_columns(make_corpus(spark, rows), "n_tokens", "sections")
    result_rows = records(count_tokens_by_section(docs, tokenizer))
    assert all(map(clashes_are_kept, result_rows))
    assert (
        list(map(counts_of, result_rows[:4]))
        == [[("lead", 0)]] * 2 + [[("lead", 3), ("body", 1)]] * 2
    )
    assert counts_of(result_rows[4])[1:] == [("body", 3)] * 49_999 + [("body", 0)]
    assert count_tokens_by_section(make_corpus(spark, []), tokenizer).collect() == []
    with pytest.raises(ValueError, match="rule"):
        count_tokens_by_section(docs, tokenizer, rule="any")


def test_query_counts_each_token_once(spark, encoding):
    folder = get_data_folder("sf0.01")
    texts = dict(
        collect_rows(
            queries.read_table(spark, folder, "documents").select("doc_id", "text")
        )
    )
    for row in records(queries.section_token_counts(spark, folder)):
        expected = len(encoding.encode_ordinary(texts.pop(row["doc_id"])))
        assert row["n_tokens"] == sum(count for _, count in counts_of(row)) == expected
    assert not texts
