"""Tests for search over blocked posting lists, using exhaustive BM25 scoring as a reference."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from repovitals.llm import queries, term_blocks
from repovitals.llm.lexical_search import BM25, search
from repovitals.llm.term_blocks import (
    TopKResults,
    BlockedIndex,
    SparseVectors,
    search_all,
)
from repovitals.operators.columns import create_literal_df
from tests.llm.support import (
    assert_matches_sql_file,
    make_corpus,
    random_words,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_folder


def items(spark, rows):
    return create_literal_df(spark, "item_id string, text string", rows)


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_search(docs, query_rows, k=10, scoring=BM25()):
    docs = [(doc_id, count_terms(text)) for doc_id, text in docs if doc_id is not None]
    docs = [(doc_id, terms, terms.total()) for doc_id, terms in docs if terms]
    doc_freqs = Counter(term for _, terms, _ in docs for term in terms)
    idf_ratios = {
        term: (2 * len(docs) + 2) / (2 * count + 1) for term, count in doc_freqs.items()
    }
    idf = {term: math.floor(1000 * math.log(idf_ratios[term])) for term in idf_ratios}
    total_length = sum(length for *_, length in docs)
    k1 = scoring.k1_tenths
    b = scoring.b_percent

    def score_document(query, terms, length):
        length_norm = 100 - b + b * length * len(docs) // total_length
        impacts = {
            t: 10**9 * terms[t] // (1000 * terms[t] + k1 * length_norm)
            for t in query & terms
        }
        return sum(query[term] * idf[term] * impact for term, impact in impacts.items())

    for item_id, text in set(query_rows):
        query = count_terms(text)
        ranked = sorted(
            (-score_document(query, *doc), doc_id) for doc_id, *doc in docs
        )[:k]
        yield from (
            (item_id, rank, doc_id, -s)
            for rank, (s, doc_id) in enumerate(ranked, start=1)
            if s
        )


def to_sparse_vectors(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        np.searchsorted(rows, np.arange(len(matrix) + 1)), terms, matrix[rows, terms]
    )


def test_index_clusters_similar_documents_and_prunes_most_blocks():
    rng = np.random.default_rng(0)
    topics = rng.integers(1, 11, 3000)
    impacts = np.zeros((11, 3000), np.int32)
    impacts[0], impacts[topics, np.arange(3000)] = rng.integers(500, 1000, (2, 3000))
    weights = np.hstack([np.ones((10, 1), int), np.eye(10, dtype=int)])
    index = BlockedIndex(np.arange(3000), impacts, weights)

    blocks = index.blocks(0)
    assert sorted(blocks.documents) == list(range(3000))
    for block_id, summary in enumerate(blocks.summaries.T):
        members = blocks.documents[blocks.block_of == block_id]
        assert list(summary) == list(impacts[:, members].max(axis=1))
        assert len(set(topics[members])) == 1

    class CountingTopKResults(TopKResults):
        scored = 0

        def offer(self, ids, scores):
            self.scored += len(ids)
            super().offer(ids, scores)

    expected = sorted(weights[4] @ impacts, reverse=True)[:5]
    index.search(4, top_k := CountingTopKResults(5, floor=expected[-1]))
    assert list(top_k.scores) == expected and top_k.scored < 300


@pytest.mark.parametrize(
    ("group_terms", "cells"), [(4, 40), (30, 2000), (4096, 1 << 24)]
)
def test_top_k_with_ties_is_exact_for_any_index_partitioning(
    monkeypatch, group_terms, cells
):
    monkeypatch.setattr(term_blocks, "GROUP_TERMS", group_terms)
    monkeypatch.setattr(term_blocks, "INDEX_CELLS", cells)
    rng = np.random.default_rng(1)
    doc_matrix, query_matrix = (
        rng.choice(3, (num_rows, 25), p=[0.8, 0.1, 0.1]) for num_rows in (400, 60)
    )
    ids = rng.permutation(400)
    weights = rng.integers(0, 4, 25)
    results = [TopKResults(7) for _ in query_matrix]
    search_all(
        ids,
        to_sparse_vectors(doc_matrix),
        to_sparse_vectors(query_matrix),
        weights,
        results,
        block_size=3,
    )
    for query, top_k in zip(query_matrix, results):
        expected = sorted(
            (-score, doc_id)
            for score, doc_id in zip(doc_matrix @ (query * weights), ids)
            if score
        )
        assert list(zip(-top_k.scores, top_k.ids)) == expected[:7]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("k", "scoring", "query_bytes"), [(10, BM25(), 1 << 20), (3, BM25(12, 100), 900)]
)
def test_top_k_matches_brute_force_with_many_duplicates(spark, k, scoring, query_bytes):
    rng = random.Random(2)
    vocabulary = random_words(rng, 300)
    zipf_weights = [1 / n for n in range(1, 301)]

    def random_text(max_words):
        return " ".join(
            rng.choices(vocabulary, zipf_weights, k=rng.randint(1, max_words))
        )

    texts = [random_text(80) for _ in range(600)]
    texts += [texts[0]] * 300
    docs = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    query_rows = [(f"q{n}", random_text(12)) for n in range(30)] + [
        ("copied", texts[0])
    ]
    actual = search(
        make_corpus(spark, docs),
        items(spark, query_rows),
        k,
        scoring,
        query_bytes=query_bytes,
    )
    assert_rows_equal(actual, brute_force_search(docs, query_rows, k, scoring))


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(3), 150_000))
    docs = [(1, None), (2, ""), (3, "?!"), (None, "été")]
    docs += [(4, "Été_ÉTÉ"), (4, "Été_ÉTÉ"), (4, "été x")]
    docs += [(5, long_text + " last1"), (6, "LAST1 " * 200_000), (7, "x")]
    query_rows = [
        ("a", None),
        ("b", "--"),
        ("c", "unknown0"),
        (None, "été"),
        ("d", "Été"),
        ("d", "Été"),
    ]
    query_rows += [("d", "x x last1"), ("long", long_text)]
    input_dfs = make_corpus(spark, docs), items(spark, query_rows)
    actual = search(
        *(
            add_conflicting_columns(df, "score", "query", "terms", "counted")
            for df in input_dfs
        )
    )
    assert actual.columns == ["item_id", "rank", "doc_id", "score"]
    assert_rows_equal(actual, brute_force_search(docs, query_rows))


@pytest.mark.parametrize(
    ("docs", "asked"),
    [([], [("a", "x")]), ([(1, "x")], []), ([(1, None)], [("a", None)])],
)
def test_returns_no_rows_for_empty_or_null_inputs(spark, docs, asked):
    assert search(make_corpus(spark, docs), items(spark, asked)).collect() == []


def test_query_matches_reference_sql(spark):
    folder = get_data_folder("sf0.01")
    actual = queries.benchmark_search_results(spark, folder)
    assert_matches_sql_file(actual, folder, "benchmark_search_results")
