"""A toxicity filter trained with positive-unlabelled (PU) learning.

Moderation usually labels only toxic documents, so no document is assumed to be clean:
:mod:`~repovitals.llm.pu_learning` corrects for the toxic documents in the unlabelled data.

Terms are words and their four- and six-character prefixes, which approximate stems. Spark counts
them over the whole corpus and selects those that are significantly more frequent in toxic
documents. Their weights are then fitted with NumPy, with the unlabelled risk term aggregated over
all documents on the executors. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.llm import arrays
from repovitals.llm.columns import sanitized_text
from repovitals.llm.pu_learning import (
    ENTRIES_SCHEMA,
    SparseMatrix,
    DistributedSparseMatrix,
    fit_weights,
)
from repovitals.llm.sampling import approx_hash_sample, bounded_sample
from repovitals.llm.words import WordBuffer, split_unicode_words
from repovitals.sources.storage import scratch_table

THRESHOLD = 0.3

_STEM_LENGTHS = (4, 6)
# Added to each document's word count to smooth term frequencies in short texts.
_SMOOTHING_WORDS = 50
# Per-document cap on a term's count during feature selection.
_MAX_OCCURRENCES = 4
_INITIAL_INTERCEPT = -4.0
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for model training.

    At most ``max_toxic`` toxic documents are sampled, which bounds the data collected to the
    driver. Terms that occur in at least three of them are counted across all documents and
    selected if their likelihood-ratio statistic is at least ``min_evidence``. Each of the ``steps``
    iterations is one pass over the selected terms' frequencies in all unlabelled documents, a
    dataset much smaller than the corpus.
    """

    max_toxic: int = 20_000
    min_evidence: float = 15.0
    steps: int = 24


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per term, followed by the intercept. A trailing space in a term marks a word end."""

    terms: list[str]
    weights: list[float]

    @classmethod
    def fit(
        cls,
        toxic: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Fit a model, where ``prior`` is the fraction of toxic documents in ``unlabelled``.

        ``toxic`` should be a representative sample of those documents and may be a subset of
        ``unlabelled``. If either corpus is empty or no term is significant, the model returns a
        constant score close to zero.
        """
        if not 0 <= prior <= 1:
            raise ValueError(f"prior must be from 0 to 1, not {prior}")
        toxic = _sample_toxic_texts(toxic, config.max_toxic)
        unlabelled = unlabelled.select(_text_column())
        terms, lifts = _select_discriminative_terms(toxic, unlabelled, config)
        initial_weights = np.append(np.log(lifts), _INITIAL_INTERCEPT)
        n_unlabelled = unlabelled.count()
        if not len(terms) or not n_unlabelled:
            return cls([], [_INITIAL_INTERCEPT])

        features = arrays.apply_arrow_udf(
            lambda texts: _compute_term_frequencies(texts, terms).to_lists(),
            _text_column(),
            ENTRIES_SCHEMA,
        )
        positive_features = SparseMatrix.from_lists(
            toxic.select(features).toArrow().column(0).combine_chunks()
        )
        unlabelled_features = (
            unlabelled.select(features.alias("rates"))
            .filter("size(rates) > 0")
            .hint("rebalance")
        )
        unlabelled_features = DistributedSparseMatrix(
            n_unlabelled, scratch_table(unlabelled_features)
        )
        weights = fit_weights(
            positive_features, unlabelled_features, prior, initial_weights, config.steps
        )
        # Round for reproducibility: the last digits depend on the order task results are summed in.
        return cls(terms.to_pylist(), weights.round(6).tolist())

    @classmethod
    def from_labels(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Fit a model from a corpus that is partially labelled by ``labels (doc_id, toxic)``.

        Documents labelled 1 are the positive examples, and the whole corpus is the unlabelled set.
        Documents labelled 0 are only used to estimate the prior; if there are none, the prior is
        the fraction of the corpus labelled 1. Null labels and unknown ids are ignored, and
        duplicate labels for an id resolve to the maximum.
        """
        doc_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi").groupBy(
            "doc_id"
        )
        doc_labels = scratch_table(
            doc_labels.agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        )
        n_toxic, n_clean = doc_labels.selectExpr(
            "count_if(toxic = 1)", "count_if(toxic = 0)"
        ).first()
        prior = n_toxic / (n_toxic + n_clean if n_clean else max(docs.count(), 1))
        toxic_ids = bounded_sample(
            doc_labels.filter("toxic = 1"), F.xxhash64("doc_id"), config.max_toxic
        )
        toxic = docs.select("doc_id", "text").join(
            F.broadcast(toxic_ids), "doc_id", "left_semi"
        )
        return cls.fit(toxic, docs, prior, config)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a document-level ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the text, so duplicate rows get the same score. Null and empty texts
    score the same as any text that contains none of the model's terms.
    """
    terms = pa.array(model.terms, pa.string())
    weights = np.array(model.weights)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_compute_term_frequencies(texts, terms).scores(weights))

    scored = docs.withColumn(
        "score", arrays.apply_arrow_udf(score_batch, sanitized_text(), "double")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows that :func:`score_toxicity` predicts to be toxic, preserving the input columns."""
    scored = score_toxicity(
        docs.select("text", F.struct("*").alias("row")), model, threshold
    )
    return scored.filter("predicted = 0").select("row.*")


def _text_column() -> Column:
    return sanitized_text().alias("text")


def _sample_toxic_texts(toxic: DataFrame, max_docs: int) -> DataFrame:
    """Return the texts of at most ``max_docs`` documents from a deduplicated, materialized sample."""
    keyed = toxic.select(
        F.xxhash64("doc_id", sanitized_text()).alias("key"), _text_column()
    )
    sample = scratch_table(
        approx_hash_sample(keyed, F.col("key"), max_docs).dropDuplicates(["key"])
    )
    keys = sample.select("key").orderBy("key").limit(max_docs)
    return sample.join(F.broadcast(keys), "key", "left_semi").select("text")


def _select_discriminative_terms(
    toxic: DataFrame, unlabelled: DataFrame, config: TrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms overrepresented in toxic documents and their lift (observed / expected)."""
    toxic_counts = scratch_table(_count_corpus_terms(toxic, None))
    candidate_counts = toxic_counts.filter("docs > 2").toArrow().sort_by("term")
    candidates = candidate_counts["term"].combine_chunks().cast(pa.string())
    corpus_counts = _count_corpus_terms(unlabelled, candidates).toArrow()
    background_counts = (
        corpus_counts["uses"]
        .take(pc.index_in(candidates, corpus_counts["term"]))
        .fill_null(0)
    )
    toxic_total = toxic_counts.agg(F.sum("uses")).first()[0] or 0
    size_ratio = toxic_total / (pc.sum(corpus_counts["uses"]).as_py() or 1)
    expected = (background_counts.to_numpy() + 1) * size_ratio
    selected, lifts = _test_significance(
        candidate_counts["uses"].to_numpy(), expected, config
    )
    return candidates.take(selected), lifts


def _test_significance(
    observed: np.ndarray, expected: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lifts of terms with lift > 2 that pass a Poisson likelihood-ratio test."""
    lifts = observed / expected
    lr_statistic = np.where(
        lifts > 2, 2 * (observed * np.log(lifts) - observed + expected), 0
    )
    selected = np.flatnonzero(lr_statistic >= config.min_evidence)
    return selected, lifts[selected]


def _count_corpus_terms(texts: DataFrame, terms: pa.Array | None) -> DataFrame:
    """Return the document frequency (``docs``) and capped count (``uses``) of each ``term``.

    If ``terms`` is given, all other terms are aggregated under a null ``term``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = []
            for chunk in arrays.iter_slices(batch["text"], _SLICE_BYTES):
                vocabulary, _, term_ids, term_counts = _count_terms(
                    split_unicode_words(chunk), None
                )
                doc_freqs = np.bincount(term_ids, minlength=len(vocabulary))
                term_counts = np.bincount(
                    term_ids, np.minimum(term_counts, _MAX_OCCURRENCES), len(vocabulary)
                )
                counts = pa.table(
                    {
                        "term": vocabulary,
                        "docs": doc_freqs,
                        "uses": term_counts.astype(np.int64),
                    }
                )
                tables.append(counts.filter(doc_freqs > 0))
            table = pa.concat_tables(tables)
            if terms is not None:
                masked_terms = pc.if_else(
                    pc.is_in(table["term"], terms), table["term"], None
                )
                table = table.set_column(0, "term", masked_terms)
            by_term = table.group_by("term", use_threads=False)
            sums = by_term.aggregate([("docs", "sum"), ("uses", "sum")])
            yield from sums.rename_columns(["term", "docs", "uses"]).to_batches()

    counts = texts.select("text").mapInArrow(
        count_partition, "term string, docs long, uses long"
    )
    return counts.groupBy("term").agg(
        F.expr("sum(docs) AS docs"), F.expr("sum(uses) AS uses")
    )


def _count_terms(
    words: WordBuffer, terms: pa.Array | None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and the text indices, term ids and counts of a sparse count matrix.

    The vocabulary is ``terms`` if given, otherwise every term that occurs in ``words``.
    """
    encoded_words = words.each_word().dictionary_encode()
    stems = [
        pc.utf8_slice_codeunits(encoded_words.dictionary, 0, n) for n in _STEM_LENGTHS
    ]
    encoded_terms = pa.concat_arrays(
        [*stems, encoded_words.dictionary]
    ).dictionary_encode()
    term_ids = encoded_terms.indices.to_numpy()
    if terms is None:
        terms = encoded_terms.dictionary
    else:
        positions = (
            pc.index_in(terms, encoded_terms.dictionary).fill_null(-1).to_numpy()
        )
        id_mapping = np.full(len(encoded_terms.dictionary), -1)
        id_mapping[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        term_ids = id_mapping[term_ids]

    # A short word yields the same term at several prefix lengths, so deduplicate to count it once.
    term_ids = term_ids.reshape(len(_STEM_LENGTHS) + 1, -1).copy()
    term_ids[1:][term_ids[1:] == term_ids[:-1]] = -1
    keys = (
        arrays.segment_ids(words.counts) << 32
        | term_ids[:, encoded_words.indices.to_numpy()]
    )
    keys, counts = np.unique(keys[keys >= 0], return_counts=True)
    return terms, keys >> 32, keys.astype(np.int32), counts


def _compute_term_frequencies(texts: pa.Array, terms: pa.Array) -> SparseMatrix:
    """Return the square root of each term's smoothed frequency per 100 words in each text."""
    words = split_unicode_words(texts)
    _, text_idx, term_ids, counts = _count_terms(words, terms)
    frequencies = np.sqrt(100 * counts / (words.counts[text_idx] + _SMOOTHING_WORDS))
    return SparseMatrix(len(texts), text_idx, term_ids, frequencies)
