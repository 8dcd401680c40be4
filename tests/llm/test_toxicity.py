"""Positive-unlabelled (PU) learning, evaluated on held-out data. The toxic terms are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from repovitals.llm import queries
from repovitals.llm.pu_learning import (
    SparseMatrix,
    DistributedSparseMatrix,
    fit_weights,
    risk_and_gradient,
)
from repovitals.llm.sampling import bounded_sample
from repovitals.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
)
from repovitals.operators.columns import create_literal_df
from tests.llm.support import (
    clashes_are_kept,
    make_corpus,
    random_words,
    records,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_folder, pairwise_auc, collect_rows


def make_single_feature_rows(values):
    count = len(values)
    return SparseMatrix(
        count, np.arange(count), np.zeros(count, int), np.asarray(values, float)
    )


def labels(spark, rows):
    return create_literal_df(spark, "doc_id long, toxic int", rows)


def test_pu_risk_estimates_error_on_both_classes():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -1.0])
    positives = rng.normal(2, 1, 20_000)
    negatives = rng.normal(0, 1, 80_000)
    labelled = make_single_feature_rows(rng.normal(2, 1, 20_000))
    unlabelled = make_single_feature_rows([*positives, *negatives])
    false_negative_rate = 1 - make_single_feature_rows(positives).scores(weights).mean()
    false_positive_rate = make_single_feature_rows(negatives).scores(weights).mean()
    risk, gradient = risk_and_gradient(labelled, unlabelled, 0.2, weights)
    assert risk == pytest.approx(
        0.2 * false_negative_rate + 0.8 * false_positive_rate, abs=0.005
    )
    perturbed_risks = [
        risk_and_gradient(labelled, unlabelled, 0.2, weights + 1e-6 * e)[0]
        for e in np.eye(2)
    ]
    assert (np.array(perturbed_risks) - risk) / 1e-6 == pytest.approx(
        gradient, abs=1e-5
    )

    slope, intercept = fit_weights(labelled, unlabelled, 0.2, np.zeros(2))
    assert -intercept / slope == pytest.approx(1 + np.log(4) / 2, abs=0.15)


def test_distributed_fit_matches_in_memory_fit(spark):
    def to_sparse(matrix):
        return SparseMatrix(
            len(matrix), *np.nonzero(matrix), matrix[np.nonzero(matrix)]
        )

    rng = np.random.default_rng(1)
    initial_weights = np.array([1.0, 1.0, 1.0, -2.0])
    positives = rng.random((50, 3))
    unlabelled = np.maximum(5 * rng.random((900, 3)) - 4, 0)
    nonzero_rows = to_sparse(unlabelled[unlabelled.any(axis=1)]).to_lists()
    distributed = DistributedSparseMatrix(
        len(unlabelled),
        spark.createDataFrame(pa.table({"rates": nonzero_rows})).repartition(5),
    )
    scores = 1 / (1 + np.exp(-(unlabelled @ initial_weights[:3] + initial_weights[3])))
    gradient = (
        (scores * (1 - scores)) @ np.column_stack([unlabelled, np.ones(900)]) / 900
    )
    assert np.append(*distributed.mean_score(initial_weights)) == pytest.approx(
        [scores.mean(), *gradient]
    )
    fitted_weights = [
        fit_weights(to_sparse(positives), matrix, 0.1, initial_weights, 5)
        for matrix in (distributed, to_sparse(unlabelled))
    ]
    assert fitted_weights[0] == pytest.approx(fitted_weights[1]) and fitted_weights[
        0
    ] != pytest.approx(initial_weights)


def test_negative_risk_is_clipped_and_reverses_gradient():
    overfit_args = (
        make_single_feature_rows([9] * 10),
        make_single_feature_rows([0] * 100),
        0.3,
        np.array([1.0, -4.0]),
    )
    risk, gradient = risk_and_gradient(*overfit_args)
    assert 0 <= risk < 0.01 and gradient[0] > 0


def test_detects_unlabelled_toxic_documents_and_unseen_word_forms(spark):
    rng = random.Random(8)
    vocabulary, texts = random_words(rng, 300), []
    for doc_id in range(1000):
        toxic_terms = (
            rng.choices(["grobnak", "Snarfle!", "zuggy"], k=3)
            if doc_id % 8 == 0
            else []
        )
        texts.append(" ".join(rng.choices(vocabulary, k=80) + toxic_terms))
    docs = make_corpus(spark, enumerate(texts))
    config = TrainingConfig(max_toxic=30)
    model = ToxicityModel.fit(docs.filter("doc_id % 24 = 0"), docs, 1 / 8, config)
    assert_rows_equal(drop_toxic(docs, model), docs.filter("doc_id % 8 != 0"))
    assert (
        score_toxicity(make_corpus(spark, [(1, "GROBNAKS, snarfling")]), model)
        .first()
        .predicted
    )


def test_scores_and_filters_edge_case_rows(spark):
    model = ToxicityModel(["grob", "zug "], [5.0, 1.0, -4.0])
    rows = [
        (1, None),
        (2, ""),
        (3, "fine"),
        (None, "grobnak"),
        (None, "grobnak"),
        (4, "a zug"),
    ]
    rows.append((5, "fine " * 300_000 + "grobnak " * 6000))
    docs = add_conflicting_columns(make_corpus(spark, rows), "score", "predicted")
    scored = records(score_toxicity(docs, model))
    assert [row["predicted"] for row in scored] == [0, 0, 0, 1, 1, 0, 1]
    margins = [-4, -4, -4, *[5 * (100 / 51) ** 0.5 - 4] * 2, (100 / 52) ** 0.5 - 4]
    assert [row["score"] for row in scored[:6]] == pytest.approx(
        1 / (1 + np.exp(-np.array(margins)))
    )
    assert all(map(clashes_are_kept, scored))
    assert_rows_equal(drop_toxic(docs, model), docs.filter("doc_id < 5"))


@pytest.mark.parametrize(
    ("texts", "marks"),
    [
        ([], [(1, 1)]),
        (["a b", None], []),
        (
            ["a b", None, "", "c"],
            [(0, None), (1, 1), (1, 0), (2, 1), (None, 1), (9, 1)],
        ),
    ],
)
def test_keeps_all_documents_without_usable_training_data(spark, texts, marks):
    docs = add_conflicting_columns(
        make_corpus(spark, enumerate(texts)), "toxic", "order"
    )
    assert_rows_equal(
        drop_toxic(docs, ToxicityModel.from_labels(docs, labels(spark, marks))), docs
    )


def test_sample_is_bounded_when_all_hashes_collide(spark):
    assert bounded_sample(spark.range(1000), F.lit(0), 10).count() == 10
    assert bounded_sample(spark.range(7), F.xxhash64("id"), 10).count() == 7


def test_toxicity_query_accuracy_on_held_out_documents(spark):
    folder = get_data_folder("sf0.1")
    true_labels = dict(
        collect_rows(
            queries.read_table(spark, folder, "labels").select("doc_id", "toxic")
        )
    )
    rows = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    eval_rows = [
        (true_labels[row.doc_id], row)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert pairwise_auc((toxic, row.score) for toxic, row in eval_rows) > 0.95
    assert np.mean([row.predicted for toxic, row in eval_rows if toxic]) > 0.9
    assert np.mean([row.predicted for toxic, row in eval_rows if not toxic]) < 0.01


def test_held_out_labels_do_not_leak_into_training(spark):
    docs, labels_df = (
        queries.read_table(spark, get_data_folder("sf0.001"), name)
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", F.abs(F.col("toxic") - queries.is_held_out().cast("int"))
    )
    model = queries.fit_toxicity(docs, labels_df)
    assert model.terms and model == queries.fit_toxicity(
        docs.repartition(3), flipped_df
    )
