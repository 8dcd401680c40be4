"""An inverted index with posting lists partitioned into blocks of similar documents.

Each block has a summary vector holding the maximum impact of every term across its documents
(Bruch et al., "Efficient Inverted Indexes for Approximate Retrieval over Learned Sparse
Representations", 2024). The summary's score is an upper bound on the score of any document in the
block, so blocks below the top-k threshold are skipped. There is no static pruning or quantization,
so results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from repovitals.llm import arrays

BLOCK_SIZE = 16
# Per-index memory limits: total terms in a query batch, and cells in the impact matrix.
GROUP_TERMS = 1 << 12
INDEX_CELLS = 1 << 24


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR format. Row ``r`` spans entries ``offsets[r]:offsets[r + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.offsets)

    def rows(self, wanted: slice) -> SparseVectors:
        """Return a contiguous slice of rows."""
        offsets = self.offsets[wanted.start : wanted.stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseVectors(
            offsets - offsets[0], self.terms[entries], self.values[entries]
        )


class TopKResults:
    """The running top ``k`` documents for a query, with a minimum score of ``floor``."""

    def __init__(self, k: int, floor: int = 1) -> None:
        self.k, self.floor = k, floor
        self.ids = self.scores = np.empty(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top k, breaking ties by smallest id."""
        if (eligible := scores >= self.floor).any():
            ids = np.append(self.ids, ids[eligible])
            scores = np.append(self.scores, scores[eligible])
            top_indices = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[top_indices], scores[top_indices]
            if len(top_indices) == self.k:
                self.floor = self.scores[-1]


class BlockedPostingList(NamedTuple):
    """A posting list with each document's block index and a term-by-block ``summaries`` matrix."""

    documents: np.ndarray
    block_of: np.ndarray
    terms: np.ndarray
    summaries: np.ndarray


class BlockedIndex:
    """An index over a document shard for a batch of queries, with terms numbered rarest first.

    ``impacts`` is a term-by-document matrix and ``weights`` is a query-by-term matrix. A query
    scans its posting lists in term order, so it first visits a document in the list of their
    rarest shared term. A list's summaries therefore only need that term and the more frequent
    terms that co-occur with it in a query. Blocks are built lazily on first access.
    """

    def __init__(
        self,
        ids: np.ndarray,
        impacts: np.ndarray,
        weights: np.ndarray,
        block_size: int = BLOCK_SIZE,
    ) -> None:
        self._ids = ids
        self._impacts = impacts
        self._weights = weights
        self._block_size = block_size
        self._highest = impacts.max(axis=1, initial=0)
        self._asked = weights > 0
        self._scales = weights.max(axis=0).astype(np.float32)
        self._lists: dict[int, BlockedPostingList] = {}

    def search(self, query: int, top_k: TopKResults) -> None:
        """Run one query and update ``top_k`` with every candidate that could rank in it."""
        terms = np.flatnonzero(self._asked[query])
        weights = self._weights[query, terms]
        # Index-wide upper bounds on the score from the remaining terms; no block bound is higher.
        global_bounds = np.cumsum((weights * self._highest[terms])[::-1])[::-1]
        unvisited = np.ones(len(self._ids), bool)
        for i, term in enumerate(terms):
            if global_bounds[i] < top_k.floor:
                break
            if not np.logical_and(self._impacts[term], unvisited).any():
                continue
            blocks = self.blocks(term)
            block_bounds = (
                weights[i:] @ blocks.summaries[blocks.terms.searchsorted(terms[i:])]
            )
            candidates = blocks.documents[
                (block_bounds >= top_k.floor)[blocks.block_of]
            ]
            candidates = candidates[unvisited[candidates]]
            unvisited[blocks.documents] = False
            if len(candidates):
                top_k.offer(
                    self._ids[candidates],
                    weights[i:] @ self._impacts[terms[i:, None], candidates],
                )

    def blocks(self, term: int) -> BlockedPostingList:
        """Return the cached posting list for ``term``, which must occur in at least one document."""
        if term not in self._lists:
            documents = np.flatnonzero(self._impacts[term] > 0)
            terms = term + np.flatnonzero(
                self._asked[self._asked[:, term], term:].any(axis=0)
            )
            vectors = self._impacts[terms[:, None], documents]
            clusters = self._clusters(
                vectors.astype(np.float32) * self._scales[terms, None]
            )
            order = clusters.argsort()
            is_block_start = np.append(True, np.diff(clusters[order]) > 0)
            summaries = np.maximum.reduceat(
                vectors[:, order], np.flatnonzero(is_block_start), axis=1
            )
            self._lists[term] = BlockedPostingList(
                documents[order], is_block_start.cumsum() - 1, terms, summaries
            )
        return self._lists[term]

    def _clusters(self, vectors: np.ndarray) -> np.ndarray:
        """Cluster columns by cosine similarity, using evenly spaced columns as centroids."""
        centroids = vectors[:, :: self._block_size]
        return (vectors.T @ (centroids / np.linalg.norm(centroids, axis=0))).argmax(
            axis=1
        )


def search_all(
    ids: np.ndarray,
    documents: SparseVectors,
    queries: SparseVectors,
    term_weights: np.ndarray,
    results: Sequence[TopKResults],
    block_size: int = BLOCK_SIZE,
) -> None:
    """Run queries (term counts) against documents (impact vectors) in bounded memory."""
    for batch_slice in arrays.chunk_by_size(np.maximum(queries.sizes, 4), GROUP_TERMS):
        query_batch = queries.rows(batch_slice)
        terms = arrays.distinct(query_batch.terms)
        terms = terms[np.argsort(-term_weights[terms], kind="stable")]
        term_to_row = np.full(len(term_weights), len(terms))
        term_to_row[terms] = np.arange(len(terms))
        weights = np.ascontiguousarray(
            _to_term_matrix(query_batch, term_to_row, len(terms)).T
            * term_weights[terms]
        )
        shard_size = max(1, INDEX_CELLS // max(len(terms), GROUP_TERMS // 2))
        for shard in (
            slice(start, start + shard_size) for start in range(0, len(ids), shard_size)
        ):
            impacts = _to_term_matrix(documents.rows(shard), term_to_row, len(terms))
            index = BlockedIndex(ids[shard], impacts, weights, block_size)
            for query, top_k in enumerate(results[batch_slice]):
                index.search(query, top_k)


def _to_term_matrix(
    vectors: SparseVectors, term_to_row: np.ndarray, count: int
) -> np.ndarray:
    """Build a dense matrix with one column per vector and ``count`` rows of remapped terms."""
    matrix = np.zeros((count + 1, len(vectors.sizes)), np.int32)
    matrix[term_to_row[vectors.terms], arrays.segment_ids(vectors.sizes)] = (
        vectors.values
    )
    return matrix[:count]
