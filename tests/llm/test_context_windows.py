"""Tests for windowed fill-in-the-middle, using a pure-Python text splitter as a reference."""

from __future__ import annotations

import random

import pytest

from repovitals.llm.context_windows import fill_in_windows
from repovitals.llm.fill_in_middle import InfillingConfig, restore_original_text
from tests.llm.support import (
    clashes_are_kept,
    make_corpus,
    records,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan

UNIT_DELIMITERS = {"line": "\n", "word": "\n ", "character": ""}


def reference_windows(text, max_bytes, unit):
    while len(text.encode()) > max_bytes:
        prefix = text.encode()[:max_bytes].decode(errors="ignore")
        window_length = max(
            map(prefix.rfind, UNIT_DELIMITERS[unit]), default=-1
        ) + 1 or len(prefix)
        yield text[:window_length]
        text = text[window_length:]
    yield text


@pytest.mark.parametrize(
    ("unit", "max_bytes"), [("line", 23), ("word", 9), ("character", 4)]
)
def test_windows_are_maximal_and_round_trip(spark, unit, max_bytes):
    rng = random.Random(0)
    config = InfillingConfig(unit)
    texts = [
        "".join(rng.choices("ab \né田🙂\0", k=rng.randrange(70))) for _ in range(300)
    ]
    examples = fill_in_windows(make_corpus(spark, enumerate(texts)), max_bytes, config)
    expected = [
        (doc_id, window_no, window, window)
        for doc_id, text in enumerate(texts)
        for window_no, window in enumerate(reference_windows(text, max_bytes, unit))
    ]
    actual = restore_original_text(examples, config).select(
        "doc_id", "window_no", "text", "restored"
    )
    assert_rows_equal(actual, expected)
    assert "Exchange" not in get_executed_plan(actual)


def test_handles_edge_case_rows_and_samples_each_window_independently(spark):
    long_text = "the same line\n" * 100_000
    rows = [
        (1, None),
        (2, ""),
        (None, "a\nb"),
        (3, "x\ny\n"),
        (3, "x\ny\n"),
        (4, long_text),
    ]
    docs = add_conflicting_columns(
        make_corpus(spark, rows), "number", "window", "document", "window_no"
    )
    actual = records(fill_in_windows(docs, 1400))
    assert all(clashes_are_kept(row) and row["window"] == "window" for row in actual)
    short_doc_rows = actual[:5]
    long_doc_rows = actual[5:]
    assert [(row["doc_id"], row["text"]) for row in short_doc_rows] == [
        (n, t or "") for n, t in rows[:5]
    ]
    assert short_doc_rows[3] == short_doc_rows[4] and [
        row["window_no"] for row in long_doc_rows
    ] == list(range(1000))
    assert "".join(row["text"] for row in long_doc_rows) == long_text
    assert len({row["output"] for row in long_doc_rows}) > 900


def test_handles_empty_corpus_and_rejects_too_small_max_bytes(spark):
    assert fill_in_windows(make_corpus(spark, []), 100).collect() == []
    with pytest.raises(ValueError, match="max_bytes"):
        fill_in_windows(make_corpus(spark, []), 3)
