"""Exact BM25 search of a corpus for a set of queries.

1. A single scan reduces each document to its length and its frequencies of the query terms.
2. Spark aggregates those into corpus-wide statistics.
3. Each task indexes its documents with :mod:`~repovitals.llm.term_blocks` and runs all queries.
   The index is partitioned by document, so frequent terms do not cause skew.
4. A 1/16 sample of the corpus is searched first. Its results set score thresholds for the rest,
   whose tasks can then prune most blocks and send few rows to the final ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.llm import arrays
from repovitals.llm.columns import sanitized_text
from repovitals.llm.term_blocks import (
    BLOCK_SIZE,
    TopKResults,
    SparseVectors,
    search_all,
)
from repovitals.llm.words import split_ascii_words
from repovitals.operators.ordering import top_k
from repovitals.sources.storage import scratch_table

QUERY_BYTES = 4 << 20

_FIRST_WAVE_SIZE = 16
_TERM_COUNTS_SCHEMA = "struct<n_terms: long, terms: array<int>, counts: array<int>>"


@dataclass(frozen=True)
class BM25:
    """BM25 in integer arithmetic, so that scores do not depend on summation order.

    ``k1_tenths`` controls term frequency saturation, and ``b_percent`` controls document length
    normalisation. Scores are approximately the standard BM25 score times ``1e9 / (k1 + 1)``.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be from 0 to 100"
            )

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return a term's inverse document frequency (IDF), in thousandths."""
        return F.floor(1000 * F.ln((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def length_factor(self, doc_length: Column, n_docs: int, n_terms: int) -> Column:
        """Return the length normalisation factor, in percent; 100 at the mean document length."""
        scaled_length = doc_length.cast("decimal(18)") * (self.b_percent * n_docs)
        return (
            100
            - self.b_percent
            + F.call_function("div", scaled_length, F.lit(max(n_terms, 1)))
        )

    def impacts(self, term_freqs: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies that multiply the IDF weights, in millionths."""
        term_freqs = term_freqs.astype(np.int64)
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * length_factors)
        )


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: BM25 = BM25(),
    block_size: int = BLOCK_SIZE,
    query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents per query ``(item_id, text)``: ``item_id, rank, doc_id, score``.

    Documents and queries are tokenized in full on ASCII punctuation and whitespace, with A-Z
    lowercased. Repeated query terms count once per occurrence. Only positive scores are returned,
    with ties broken by ascending ``doc_id``. Queries are collected in batches of about
    ``query_bytes``, each needing one corpus scan. Neither ``query_bytes`` nor ``block_size``
    affects the result.

    Null and empty texts have no terms: such queries return nothing, and such documents are
    excluded from the corpus statistics, as are rows with a null ID. Documents are not
    deduplicated, so duplicate rows are counted and returned separately. Queries are deduplicated,
    but different texts with the same ``item_id``, which may be null, are ranked separately. Other
    columns are ignored.
    """
    if min(k, block_size, query_bytes) < 1:
        raise ValueError("k, block_size and query_bytes must be at least 1")
    queries_df = queries.select("item_id", sanitized_text().alias("text")).distinct()
    queries_df = scratch_table(
        queries_df.withColumn("query", F.monotonically_increasing_id())
    )
    total_bytes = queries_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_batches = math.ceil(total_bytes / query_bytes)

    def search_batch(batch_id: int) -> DataFrame:
        batch_df = queries_df.filter(
            F.pmod(F.xxhash64("query"), n_batches) == batch_id
        ).select("query", "text")
        return _QueryBatchSearch(
            docs, batch_df.toArrow(), k, scoring, block_size
        ).ranked()

    ranked_df = reduce(DataFrame.union, map(search_batch, range(n_batches)))
    result_df = ranked_df.join(queries_df.select("query", "item_id"), "query")
    return result_df.select("item_id", F.col("place").alias("rank"), "doc_id", "score")


class _QueryBatchSearch:
    """BM25 search for a batch of queries small enough to fit in a task's memory."""

    def __init__(
        self, docs: DataFrame, queries: pa.Table, k: int, scoring: BM25, block_size: int
    ) -> None:
        self._k = k
        texts = queries["text"].combine_chunks()
        vocabulary = split_ascii_words(texts).each_word().unique()
        term_counts = arrays.apply_arrow_udf(
            partial(_term_counts, vocabulary), sanitized_text(), _TERM_COUNTS_SCHEMA
        )
        term_counts_df = docs.filter("doc_id IS NOT NULL").select(
            F.col("doc_id").cast("long"), term_counts
        )
        vectors_df = scratch_table(
            term_counts_df.toDF("doc_id", "counted").select("doc_id", "counted.*")
        )

        corpus_stats = vectors_df.selectExpr(
            "count_if(n_terms > 0)", "coalesce(sum(n_terms), 0)"
        ).first()
        by_term = vectors_df.select(F.explode("terms").alias("term")).groupBy("term")
        idf_table = by_term.agg(
            scoring.weight(F.count("*"), corpus_stats[0]).alias("weight")
        ).toArrow()
        weights = np.zeros(len(vocabulary), np.int64)
        weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()

        length_factor = scoring.length_factor(F.col("n_terms"), *corpus_stats).alias(
            "length_factor"
        )
        self._vectors = vectors_df.select("doc_id", length_factor, "terms", "counts")
        self._numbers = queries["query"].to_numpy()
        query_vectors = _as_vectors(*_term_counts(vocabulary, texts).flatten()[1:])
        self._task = partial(
            _search_partition,
            self._numbers,
            query_vectors,
            weights,
            scoring,
            block_size,
        )

    def ranked(self) -> DataFrame:
        """Return the top-k ``doc_id`` and ``score`` per ``query``, with the rank in ``place``."""
        in_sample = F.pmod(F.xxhash64("doc_id"), _FIRST_WAVE_SIZE) == 0
        sample_hits_df = self._hits(
            self._vectors.filter(in_sample).hint("rebalance"), {}
        )
        sample_hits_df = scratch_table(self._best(sample_hits_df))
        min_scores = dict(
            sample_hits_df.filter(F.col("place") == self._k)
            .select("query", "score")
            .collect()
        )
        remaining_hits_df = self._hits(self._vectors.filter(~in_sample), min_scores)
        return self._best(sample_hits_df.drop("place").union(remaining_hits_df))

    def _hits(self, vectors_df: DataFrame, min_scores: dict[int, int]) -> DataFrame:
        search_fn = partial(
            self._task,
            self._k,
            [min_scores.get(query_id, 1) for query_id in self._numbers],
        )
        return vectors_df.mapInArrow(search_fn, "query long, doc_id long, score long")

    def _best(self, hits_df: DataFrame) -> DataFrame:
        return top_k(hits_df, ["query"], [F.desc("score"), F.asc("doc_id")], self._k)


def _term_counts(vocabulary: pa.Array, texts: pa.Array) -> pa.StructArray:
    """Return each text's total term count and its frequencies of the vocabulary terms."""
    words = split_ascii_words(texts)
    term_ids = pc.index_in(words.each_word(), vocabulary).fill_null(-1).to_numpy()
    text_term_keys = (arrays.segment_ids(words.counts) << 32 | term_ids)[term_ids >= 0]
    text_term_keys, counts = np.unique(text_term_keys, return_counts=True)
    offsets = np.searchsorted(text_term_keys >> 32, np.arange(len(texts) + 1))
    return arrays.records(
        n_terms=words.counts,
        terms=arrays.to_list_array(text_term_keys.astype(np.int32), offsets),
        counts=arrays.to_list_array(counts.astype(np.int32), offsets),
    )


def _as_vectors(terms: pa.ListArray, counts: pa.ListArray) -> SparseVectors:
    flat_arrays = (list_array.flatten().to_numpy() for list_array in (terms, counts))
    return SparseVectors(arrays.list_offsets(terms), *flat_arrays)


def _search_partition(
    numbers: np.ndarray,
    queries: SparseVectors,
    weights: np.ndarray,
    scoring: BM25,
    block_size: int,
    k: int,
    min_scores: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    results = [TopKResults(k, min_score) for min_score in min_scores]
    for batch in batches:
        tf_vectors = _as_vectors(batch["terms"], batch["counts"])
        length_factors = np.repeat(batch["length_factor"].to_numpy(), tf_vectors.sizes)
        doc_vectors = tf_vectors._replace(
            values=scoring.impacts(tf_vectors.values, length_factors)
        )
        search_all(
            batch["doc_id"].to_numpy(),
            doc_vectors,
            queries,
            weights,
            results,
            block_size,
        )
    if results:
        hits = {
            "query": np.repeat(numbers, [len(result.ids) for result in results]),
            "doc_id": np.concatenate([result.ids for result in results]),
            "score": np.concatenate([result.scores for result in results]),
        }
        yield pa.record_batch(hits)
