"""Tests for secret scanning, including held-out accuracy. All credentials here are fake random strings."""

from __future__ import annotations

import json
import random
import re
import string
from dataclasses import asdict

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from repovitals.llm import queries, secret_scan
from repovitals.llm.secret_scan import (
    REDACTED,
    SecretClassifier,
    get_common_words,
    find_candidates,
    scan_secrets,
)
from repovitals.model.trees import read_trees
from repovitals.operators.columns import create_literal_df
from tests.llm import plain_secret_scan
from tests.llm.support import (
    clashes_are_kept,
    make_corpus,
    records,
    add_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    get_data_folder,
    get_executed_plan,
    collect_rows,
)

DICTIONARY = "account manager factory request handler default service provider".split()


def make_labeled_lines(spark, seed):
    """Build labeled lines where secrets differ from non-secrets only by value, adjacent word or path."""
    rng, rows = random.Random(seed), []
    for _ in range(60):
        digest = rng.randbytes(20).hex()
        password = "".join(rng.choices(string.ascii_lowercase, k=28))
        rows += [
            (f'token = "{digest}"', "src/app.py", digest, True),
            (f'commit = "{digest}"', "src/app.py", digest, False),
            (f'token = "{digest}"', "tests/app.py", digest, False),
            (f"password: {password}", "src/app.py", password, True),
            (
                f"password: {''.join(rng.choices(DICTIONARY, k=4))[:28]}",
                "src/app.py",
                "",
                False,
            ),
        ]
    return create_literal_df(
        spark, "text string, file string, value string, is_secret boolean", rows
    )


@pytest.fixture(scope="module")
def forest(spark):
    return SecretClassifier.fit(
        find_candidates(make_labeled_lines(spark, 0), "file"), DICTIONARY
    )


def test_redacts_held_out_secrets_without_false_positives(spark, forest):
    deserialized_model = SecretClassifier(**json.loads(json.dumps(asdict(forest))))
    held_out_df = make_labeled_lines(spark, 1).withColumn("old", F.col("text"))
    for row in records(scan_secrets(held_out_df, deserialized_model, "file")):
        detected = [
            row["old"][finding["start"] : finding["end"]] for finding in row["findings"]
        ]
        assert (
            row["n_candidates"] == 1 and detected == [row["value"]] * row["is_secret"]
        )
        assert row["text"] == (
            row["old"].replace(*detected, REDACTED) if detected else row["old"]
        )


def test_scan_matches_python_reference(spark, forest):
    docs = queries.read_table(spark, get_data_folder("sf0.01"), "documents").select(
        "text", "source"
    )
    docs = docs.union(make_labeled_lines(spark, 2).select("text", "file"))
    docs = docs.withColumn("old", F.col("text"))
    rows = records(scan_secrets(docs, forest, "source"))
    assert (
        100
        < sum(row["n_findings"] for row in rows)
        < sum(row["n_candidates"] for row in rows)
    )
    for row in rows:
        reference_spans = list(
            plain_secret_scan.score_candidate_spans(row["old"], row["source"], forest)
        )
        actual = [
            (finding["start"], finding["end"], finding["score"])
            for finding in row["findings"]
        ]
        assert_rows_equal(actual, [span for span in reference_spans if span[2] >= 0.5])
        assert row["n_candidates"] == len(reference_spans)


def test_tree_sql_matches_random_forest_probabilities(spark):
    df = spark.range(500).selectExpr(
        "array(hash(id) / 1e9, id % 7) AS x",
        "double(pmod(hash(id, 1), 9) < id % 7) AS label",
    )
    df = df.withColumn("features", array_to_vector("x"))
    model = RandomForestClassifier(numTrees=3, maxDepth=4).fit(df)
    probability_sum = F.expr(
        " + ".join(map(secret_scan._tree_to_sql, read_trees(spark, model)))
    )
    assert_rows_equal(
        df.select(probability_sum / 3),
        model.transform(df).select(vector_to_array("probability")[1]),
    )


def test_candidates_include_surrounding_context(spark):
    token = "Zx9" * 8
    text = f"see https://example.org/a, short=abc, pwd='p@ss w', db://me:hunter2xy@host {token}== end"
    candidates_df = find_candidates(make_corpus(spark, [(1, text), (2, None)]))
    assert collect_rows(
        candidates_df.select(
            "doc_id", "candidate", F.right("before", F.lit(3)), "after"
        )
    ) == [
        (1, "hunter2xy", "me:", "@host "),
        (1, f"{token}==", "st ", " end"),
    ]


def test_find_candidates_handles_edge_case_rows(spark):
    line = "key = " + "Zx9" * 8
    rows = [
        (1, None),
        (2, ""),
        (None, line),
        (None, line),
        (3, "filler " * 200_000 + line),
    ]
    docs = add_conflicting_columns(
        make_corpus(spark, rows), "candidate", "before"
    ).withColumn("path", F.lit(None))
    candidates = records(find_candidates(docs, "path"))
    assert [(row["candidate"], row["path"]) for row in candidates] == [
        ("Zx9" * 8, "")
    ] * 3
    assert (
        all(map(clashes_are_kept, candidates))
        and find_candidates(make_corpus(spark, [])).collect() == []
    )


def test_extracts_common_words_and_counts_dictionary_chars(spark):
    docs = make_corpus(spark, [(1, "The cat; the Cats, THE cat of x9cat"), (2, None)])
    assert get_common_words(docs, 2) == ["the", "cat"]
    n_dictionary_chars = secret_scan._count_dictionary_chars(
        F.lit("xCatHe9the_ca"), ["cat", "the", "no'quote"]
    )
    assert spark.range(1).select(n_dictionary_chars).first()[0] == len("cathe" + "the")


def test_scan_handles_edge_case_rows(spark, forest):
    line = f'token = "{random.Random(2).randbytes(20).hex()}"'
    long_text = "account" * 10_000 + " filler" * 100_000 + f"\n{line}"
    rows = [(1, None), (2, ""), (None, line), (None, line), (3, long_text)]
    docs = add_conflicting_columns(
        make_corpus(spark, rows), "x", "n", "findings"
    ).withColumn("file", F.lit(None))
    result_df = scan_secrets(docs, forest, "file")
    result_rows = records(result_df)
    redacted = f'token = "{REDACTED}"'
    expected = [None, "", redacted, redacted, long_text.replace(line, redacted)]
    assert [row["text"] for row in result_rows] == expected and all(
        map(clashes_are_kept, result_rows)
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(result_df))
    assert scan_secrets(make_corpus(spark, []), forest).collect() == []


@pytest.mark.parametrize(("label", "n_findings"), [(None, 1), (True, 1), (False, 0)])
def test_fit_handles_unlabeled_or_single_class_data(spark, label, n_findings):
    docs = make_corpus(spark, [(1, "key = " + "Zx9" * 8)])
    training_df = find_candidates(docs).withColumn(
        "is_secret", F.lit(label).cast("boolean")
    )
    model = SecretClassifier.fit(training_df, [], trees=1)
    assert scan_secrets(docs, model).first().n_findings == n_findings
