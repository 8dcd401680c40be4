"""Tests for column expressions, using Python's parsers and arithmetic as the reference."""

from __future__ import annotations

import ast
import math
import warnings
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repovitals.features.metadata import FILE_LIST, STAR_LIST
from repovitals.functions.hashing import in_sample, md5_bucket
from repovitals.functions.lists import STRING_LIST
from repovitals.functions.scalars import finite_or_null, ieee_divide, count_occurrences
from repovitals.functions.times import Recency, iso_time, plain_time, utc_day, utc_month
from repovitals.operators.columns import create_literal_df
from tests.support import assert_rows_equal, configured, collect_rows

EDGE_CASE_FRAGMENTS = [
    *"'\"\\]\n\xa0\U000e0001",
    ", ",
    "', '",
    "}, {",
    ",]",
    "None",
    "True",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=5
).map("".join)
SCALARS = st.none() | st.booleans() | st.integers() | TEXTS
SIZES = st.none() | st.integers(-(2**63), 2**63 - 1)
PROPERTY_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate_expression(spark, values, expression, data_type="string"):
    df = create_literal_df(spark, f"cell {data_type}", zip(values))
    return [value for (value,) in collect_rows(df.select(expression))]


@PROPERTY_SETTINGS
@given(st.lists(st.lists(TEXTS, max_size=4), min_size=30, max_size=60))
def test_string_lists_round_trip_through_repr(spark, lists):
    for serialize in (repr, ascii):
        assert (
            evaluate_expression(
                spark, map(serialize, lists), STRING_LIST.decode("cell")
            )
            == lists
        )


RECORDS = st.fixed_dictionaries(
    {}, optional={"name": st.none() | TEXTS, "size": SIZES, "x": SCALARS}
)


@PROPERTY_SETTINGS
@given(st.lists(st.lists(RECORDS, max_size=3), min_size=20, max_size=40))
def test_record_lists_round_trip_through_repr(spark, lists):
    expected = [
        [{"name": r.get("name"), "size": r.get("size")} for r in records]
        for records in lists
    ]
    assert (
        evaluate_expression(spark, map(repr, lists), FILE_LIST.decode("cell"))
        == expected
    )


@PROPERTY_SETTINGS
@given(st.lists(st.lists(TEXTS, max_size=3), min_size=30, max_size=60))
def test_single_field_records_round_trip_through_repr(spark, lists):
    records = [[{"created_at": text} for text in texts] for texts in lists]
    assert (
        evaluate_expression(spark, map(repr, records), STAR_LIST.decode("cell"))
        == records
    )


def test_non_canonical_literals_match_literal_eval(spark):
    literals = [
        r"""[ "a" ,'b', ]""",
        r"""['\101\7\0a\a\b\f\v\d\/\\x41\U00000027\U0000feff"\8']""",
        "['joined\\\nlines', 'tab\there']",
        "[\n'a',\r\n'b'\n] ",
        "['a','b']",
        "['']",
    ]
    with warnings.catch_warnings(action="ignore"):
        expected = [ast.literal_eval(literal) for literal in literals]
    assert evaluate_expression(spark, literals, STRING_LIST.decode("cell")) == expected


@pytest.mark.parametrize(
    ("form", "whole", "others"),
    [
        (
            STRING_LIST,
            "['a', \"b'\", 'c\\'']",
            ["['a']x", "[1]", "[None]", "[,]", "['a'b']"],
        ),
        (STRING_LIST, "['']", ["[']", "['' '']"]),
        (
            STRING_LIST,
            "['a']",
            ["['\\x4']", "['\\U00110000']", "['a\nb']", "['a\\']", "('a',)"],
        ),
        (
            STAR_LIST,
            "[{'created_at': ''}]",
            ["[{'created_at': 1}]", "['x']", "{'created_at': ''}"],
        ),
        (
            FILE_LIST,
            "[{'name': 'a', 'size': 1}]",
            ["[{'size': True}]", "[{'size': 01}]", "[f(1)]"],
        ),
    ],
)
def test_truncated_and_invalid_literals_are_flagged_unreadable(
    spark, form, whole, others
):
    # Synthetic malformed values.
    malformed = [whole[:end] for end in range(len(whole))] + others
    assert evaluate_expression(spark, malformed, form.decode("cell")) == [None] * len(
        malformed
    )
    flags = evaluate_expression(
        spark, [*malformed, whole, "[]", None], form.is_unreadable("cell")
    )
    assert flags == [True] * len(malformed) + [False] * 3


def test_multi_megabyte_lists_are_fully_decoded(spark):
    plain = [{"name": f"src/file_{i}.py", "size": i} for i in range(60_000)]
    with_escapes = [*plain, {"name": "\xa0'" * 200_000, "size": None}]
    literals = [repr(plain), repr(with_escapes), repr(with_escapes)[:-1]]
    assert evaluate_expression(spark, literals, FILE_LIST.decode("cell")) == [
        plain,
        with_escapes,
        None,
    ]


def test_plain_time_returns_null_for_invalid_timestamps(spark):
    invalid = [
        "",
        "2021-2-03 04:05:06",
        "2021-02-30 00:00:00",
        "2021-02-03T04:05:06",
        "2021-02-03",
    ]
    invalid += [
        "2021-02-03 24:00:00",
        "2021-02-03 23:59:60",
        " 2021-02-03 04:05:06",
        None,
    ]
    invalid += ["2021-02-03 04:05:06\n", "2021-02-03 04:05:06Z", "0000-01-01 00:00:00"]
    timestamps = evaluate_expression(
        spark, ["2020-02-29 04:05:06", *invalid], plain_time(F.col("cell"))
    )
    assert timestamps == [datetime(2020, 2, 29, 4, 5, 6)] + [None] * len(invalid)


def test_iso_time_applies_offsets_and_keeps_fractional_seconds(spark):
    cases = {
        "2021-12-01T09:00:00+09:00": datetime(2021, 12, 1),
        "2021-12-01 00:00:00.25-05:30": datetime(2021, 12, 1, 5, 30, 0, 250_000),
        "1969-12-31T23:59:59.999999Z": datetime(1969, 12, 31, 23, 59, 59, 999_999),
        "2021-12-01T00:00:00": datetime(2021, 12, 1),
        "2021-12-01T00:00:00.1234567Z": None,
        "2021-12-01T00:00:00+0900": None,
        "2021-12-01T00:00Z": None,
        "2021-13-01T00:00:00Z": None,
    }
    assert evaluate_expression(spark, cases, iso_time(F.col("cell"))) == list(
        cases.values()
    )


def test_days_months_and_recency_are_in_utc(spark):
    values = ["1969-12-31 23:59:59", "2021-12-01 00:00:00", "2021-12-31 23:00:00"]
    timestamp = plain_time(F.col("cell"))
    days = [date(1969, 12, 31), date(2021, 12, 1), date(2021, 12, 31)]
    assert evaluate_expression(spark, values, utc_day(timestamp)) == days
    assert evaluate_expression(spark, values, utc_month(timestamp)) == [
        day.replace(day=1) for day in days
    ]
    assert evaluate_expression(spark, values, Recency().covers(timestamp)) == [
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_division_by_zero_returns_infinity_or_nan(spark, ansi):
    cases = [(6, 4, 1.5), (1, 0, math.inf), (-1, 0, -math.inf), (0, 0, math.nan)]
    cases += [(None, 0, None), (1, None, None)]
    df = create_literal_df(spark, "a bigint, b bigint", [case[:2] for case in cases])
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows_equal(
            df.select("a", "b", ieee_divide(F.col("a"), F.col("b"))), cases
        )


def test_non_finite_values_become_null(spark):
    values = [1.5, -1e308, math.inf, -math.inf, math.nan, None]
    actual = evaluate_expression(spark, values, finite_or_null(F.col("cell")), "double")
    assert actual == values[:2] + [None] * 4


def test_count_occurrences_ignores_overlapping_matches(spark):
    values = ["é.é.é.é", "", "éxé", None]
    assert evaluate_expression(spark, values, count_occurrences("cell", "é.é")) == [
        2,
        0,
        0,
        None,
    ]


def test_md5_buckets_match_known_values(spark):
    keys = ["r1", "r2", "r3", "r4", "r5"]
    assert evaluate_expression(spark, keys, md5_bucket("cell", 4, seed=34)) == [
        3,
        3,
        1,
        1,
        3,
    ]


def test_samples_are_nested_with_expected_sizes(spark):
    keys_df = spark.range(50_000).selectExpr("string(id) AS key")

    def sample_keys(fraction, seed):
        return set(collect_rows(keys_df.filter(in_sample("key", fraction, seed))))

    assert (
        sample_keys(0.01, seed=1) < sample_keys(0.1, seed=1) != sample_keys(0.1, seed=2)
    )
    assert len(sample_keys(0.1, seed=1)) == pytest.approx(
        5_000, abs=5 * math.sqrt(5_000)
    )
    assert (len(sample_keys(0, seed=1)), len(sample_keys(1, seed=1))) == (0, 50_000)
