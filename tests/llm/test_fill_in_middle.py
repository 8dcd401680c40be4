"""Tests for fill-in-the-middle examples, using a regex-based text splitter as a reference."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from repovitals.llm import queries, swar
from repovitals.llm.fill_in_middle import (
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from repovitals.operators.columns import create_literal_df
from tests.llm.support import (
    assert_matches_sql_file,
    clashes_are_kept,
    make_corpus,
    records,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_folder, get_executed_plan

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"[^\n ]*[\n ]|[^\n ]+",
    "character": r"(?s).",
}
COLUMNS = "n_units", "form", "prefix_chars", "middle_chars", "output", "restored"


def reference_infill(doc_id, text, config=InfillingConfig()):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    key = f"{config.seed}:{'' if doc_id is None else doc_id}"
    random_values = np.frombuffer(hashlib.sha256(key.encode()).digest(), ">u4").tolist()
    is_ineligible = not text or any(sentinel in text for sentinel in config.sentinels)
    if is_ineligible or random_values[2] % 100 >= config.percent:
        return len(units), "plain", None, None, text, text
    start, end = sorted(value % (len(units) + 1) for value in random_values[:2])
    segments = [
        "".join(part) for part in (units[:start], units[start:end], units[end:])
    ]
    tagged_segments = dict(zip("pms", map(str.__add__, config.sentinels, segments)))
    form = "spm" if random_values[3] % 100 < config.spm_percent else "psm"
    return (
        len(units),
        form,
        len(segments[0]),
        len(segments[1]),
        "".join(map(tagged_segments.get, form)),
        text,
    )


@given(st.binary(max_size=70), st.sampled_from([1, 10, 11, 128, 138, 255]))
def test_rank_and_select_match_linear_scan(data, byte):
    data = np.frombuffer(
        data + bytes([byte, byte ^ 1, byte ^ 128] * 3 + [byte] * 17), np.uint8
    )
    index = swar.RankIndex(swar.byte_equality_mask(swar.to_uint64_words(data), byte))
    positions = np.flatnonzero(data == byte)
    assert list(index.select(np.arange(len(positions)) + 1)) == list(positions)
    assert list(index.rank(np.arange(len(data) + 1))) == [0, *np.cumsum(data == byte)]


@given(st.text(max_size=30))
def test_character_ends_match_utf8_boundaries(text):
    words = swar.to_uint64_words(np.frombuffer(text.encode(), np.uint8))
    end_offsets = (
        swar.RankIndex(swar.character_ends(words)).select(np.arange(len(text)) + 1) + 1
    )
    assert list(end_offsets) == [len(text[: i + 1].encode()) for i in range(len(text))]


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig("word", seed=-3, percent=60, spm_percent=20),
        InfillingConfig("character", sentinels=("«a»", "«bc»", "«»")),
    ],
)
def test_matches_reference_for_all_units_and_formats(spark, infilling):
    rng = random.Random(1)
    fragments = ["\n", "\n", "\r", " ", "\0", "a", "é", "Ċ", "日", "🙂", "<", "P>"]
    rows = [
        (n - 50, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for n in range(1500)
    ]
    result = restore_original_text(
        fill_in_middle(make_corpus(spark, rows), infilling), infilling
    )
    expected = [reference_infill(*row, infilling) for row in rows]
    assert_rows_equal(result.select(*COLUMNS), expected)
    assert {form for _, form, *_ in expected} == {"plain", "psm", "spm"}


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "\n"),
        (4, "a <M> b\nc"),
        (None, "a\nb\nc"),
        (2**62, "<S\n>"),
    ]
    rows += [(5, "same\ntwice")] * 2 + [(6, "é" * 1_500_000), (7, "línea\n" * 400_000)]
    result = restore_original_text(
        fill_in_middle(
            add_conflicting_columns(make_corpus(spark, rows), "form", "output", "first")
        )
    )
    actual = records(result)
    assert [tuple(map(row.get, COLUMNS)) for row in actual] == [
        reference_infill(*row) for row in rows
    ]
    assert all(map(clashes_are_kept, actual)) and "Exchange" not in get_executed_plan(
        result
    )
    assert restore_original_text(fill_in_middle(make_corpus(spark, []))).collect() == []
    assert fill_in_middle(make_corpus(spark, [(1, None)])).first().output == ""


def test_restore_returns_null_for_malformed_output(spark):
    rows = [
        ("<P>a<S>c", "psm"),
        ("<P>a<S>c<M>b", "other"),
        (None, "plain"),
        ("a", None),
    ]
    restored = restore_original_text(
        create_literal_df(spark, "output string, form string", rows)
    )
    assert_rows_equal(restored.select("restored"), [(None,)] * 4)


@pytest.mark.parametrize(
    "settings",
    [
        {"unit": "page"},
        {"percent": 101},
        {"sentinels": ("ab", "bc", "d")},
        {"sentinels": ("a", "", "b")},
    ],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError, match="must"):
        InfillingConfig(**settings)


def test_query_matches_reference_sql(spark):
    folder = get_data_folder("sf0.01")
    assert_matches_sql_file(
        queries.infilling_examples(spark, folder), folder, "infilling_examples"
    )
