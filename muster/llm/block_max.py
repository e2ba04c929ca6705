"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa

from muster.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    find_run_offsets,
    slice_by_budget,
    to_binary,
)

# Maximum scores and postings per search batch, which bounds the size of temporary arrays.
_SCORE_BATCH_SIZE = 2**23
_POSTING_BATCH_SIZE = 2**18

# Above this fraction of the vectors, a term is cheaper as a dense matrix row than a posting list.
_DENSE_TERM_RATIO = 1 / 16

# If a query has less than this fraction of a matrix's terms, multiplying only those rows is faster.
_SPARSE_QUERY_RATIO = 1 / 32

# Vectors are clustered with k-means on the presence of the most frequent terms.
_NUM_CLUSTERS = 8
_CLUSTERING_TERMS = 1024
_CLUSTERING_SAMPLE_SIZE = 2048
_CLUSTERING_ITERATIONS = 12


@dataclass(frozen=True)
class SparseVectors:
    """CSR vectors: vector ``i`` has ``terms`` and positive ``weights`` from ``offsets[i]`` on."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray | slice) -> "SparseVectors":
        """Return the vectors at the given row indices."""
        lengths = np.diff(self.offsets)[rows]
        indices = concat_ranges(self.offsets[:-1][rows], lengths)
        return SparseVectors(
            self.terms[indices], self.weights[indices], lengths_to_offsets(lengths)
        )

    def uses(self, n_terms: int) -> np.ndarray:
        """Return each term's document frequency, the number of vectors that contain it."""
        return np.bincount(self.terms, minlength=n_terms)

    def parts(self) -> Iterator["SparseVectors"]:
        """Iterate over all vectors in order, in batches."""
        return map(
            self.take, slice_by_budget(np.diff(self.offsets), _POSTING_BATCH_SIZE)
        )


class VectorSource(Protocol):
    """The ``SparseVectors`` methods an index uses, so vectors need not all be in memory at once."""

    def __len__(self) -> int: ...

    def uses(self, n_terms: int) -> np.ndarray: ...

    def parts(self) -> Iterator[SparseVectors]: ...


@dataclass(frozen=True)
class Layout:
    """Storage layout of an index's weights. Affects speed and memory use, but not results.

    Vector ``i`` is in cluster ``groups[i]``, whose dense matrix has one row per ``common`` term.
    All other weights are in posting lists, and ``counts`` gives the list length for each term.
    """

    groups: np.ndarray
    common: list[np.ndarray]
    counts: np.ndarray


def plan_layout(vectors: VectorSource, n_terms: int) -> Layout:
    """Cluster vectors with similar terms, such as texts in one language, to keep matrices dense."""
    doc_freqs = vectors.uses(n_terms)
    cluster_ids = _cluster_vectors(vectors, doc_freqs)
    freqs_by_cluster = np.zeros(_NUM_CLUSTERS * n_terms, np.int32)
    for row_ids, batch in _iter_parts_with_row_ids(vectors):
        np.add.at(
            freqs_by_cluster, cluster_ids[row_ids] * n_terms + batch.terms, np.int32(1)
        )

    # A posting list's cost is its length (in-cluster frequency) times its reads (overall frequency).
    dense_terms = []
    posting_counts = doc_freqs.astype(np.int32)
    for cluster_freqs, size in zip(
        freqs_by_cluster.reshape(_NUM_CLUSTERS, -1),
        np.bincount(cluster_ids, minlength=_NUM_CLUSTERS),
    ):
        terms = np.flatnonzero(
            cluster_freqs * doc_freqs > _DENSE_TERM_RATIO**2 * size * len(vectors)
        )
        posting_counts[terms] -= cluster_freqs[terms]
        dense_terms.append(terms)
    return Layout(cluster_ids, dense_terms, posting_counts)


class BlockMaxIndex:
    """An inverted index with dense matrix rows for frequent terms and posting lists for the rest.

    A query is first scored against all vectors in single precision. The k-th largest block maximum
    is a lower bound on its k-th best score, and vectors that can reach that bound within rounding
    error are rescored in double precision. Results are therefore independent of the other queries.

    Tasks that index the same vectors can save time by sharing one ``layout`` from ``plan_layout``.
    """

    def __init__(
        self,
        vectors: VectorSource,
        n_terms: int,
        block_size: int = 64,
        layout: Layout | None = None,
    ):
        layout = layout or plan_layout(vectors, n_terms)
        self._block_size = block_size
        self._width = (len(vectors) // block_size + 1) * block_size
        # Each vector maps to one column, and each cluster's columns are contiguous.
        self._rows = np.argsort(layout.groups, kind="stable")
        self._groups = layout.groups[self._rows]
        self._counts = layout.counts
        self._allocate_matrices(layout.common)
        self._fill(vectors)

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row ids and inner products of the top ``k`` vectors for each query.

        Ties go to the lower row id. If fewer than ``k`` vectors share a term with the query, the
        result is padded with row id -1 and product 0.
        """
        top_rows = np.full((len(queries), k), -1)
        top_scores = np.zeros((len(queries), k))
        costs = np.full(len(queries), max(self._width, len(self._starts)))
        for batch in slice_by_budget(costs, _SCORE_BATCH_SIZE):
            self._search(queries.take(batch), top_rows[batch], top_scores[batch])
        return top_rows, top_scores

    def _allocate_matrices(self, dense_terms: list[np.ndarray]) -> None:
        """Allocate one dense matrix per cluster, all backed by the flat ``_cells`` buffer.

        A weight is at ``_starts[_lines[term], cluster] + column``. Start 0 points to a row of zeros.
        """
        all_dense_terms = np.unique(np.concatenate(dense_terms))
        self._lines = np.full(len(self._counts), -1, np.int32)
        self._lines[all_dense_terms] = np.arange(len(all_dense_terms))
        self._starts = np.zeros((len(all_dense_terms) + 1, len(dense_terms)), np.int64)

        sizes = np.bincount(self._groups, minlength=len(dense_terms))
        column_offsets = lengths_to_offsets(sizes)
        cell_offsets = self._width + lengths_to_offsets(
            sizes * list(map(len, dense_terms))
        )
        self._cells, self._matrices = np.zeros(cell_offsets[-1], np.float32), []
        for cluster, (terms, size) in enumerate(zip(dense_terms, sizes)):
            dense_ids = self._lines[terms]
            cells = self._cells[cell_offsets[cluster] : cell_offsets[cluster + 1]]
            self._starts[dense_ids, cluster] = (
                cell_offsets[cluster]
                + np.arange(len(terms)) * size
                - column_offsets[cluster]
            )
            self._matrices.append((dense_ids, cells.reshape(len(terms), size)))

    def _fill(self, vectors: VectorSource) -> None:
        self._posting = np.dtype(
            [("weight", "f4"), ("column", np.min_scalar_type(self._width))]
        )
        offsets = lengths_to_offsets(self._counts)
        row_to_column = np.argsort(self._rows)
        postings = np.empty(offsets[-1], self._posting)
        write_offsets = offsets[:-1].copy()
        self._heaviest = 0.0
        for row_ids, batch in _iter_parts_with_row_ids(vectors):
            columns = row_to_column[row_ids]
            starts = self._starts[self._lines[batch.terms], self._groups[columns]]
            self._cells[starts + columns] = batch.weights
            sparse_indices = np.flatnonzero(starts == 0)
            sort_keys = np.sort(
                batch.terms[sparse_indices].astype(np.int64) << 32 | sparse_indices
            )
            terms = sort_keys >> 32
            order = sort_keys & (2**32 - 1)
            run_offsets = find_run_offsets(terms)
            terms = terms[run_offsets[:-1]]
            counts = np.diff(run_offsets)
            positions = concat_ranges(write_offsets[terms], counts)
            postings["weight"][positions] = batch.weights[order]
            postings["column"][positions] = columns[order]
            write_offsets[terms] += counts
            self._heaviest = float(batch.weights.max(initial=self._heaviest))
        self._cells[: self._width] = 0

        # Arrow copies each binary value in bulk, whereas NumPy would gather one posting at a time.
        self._postings = to_binary(postings, offsets)

    def _search(
        self, queries: SparseVectors, top_rows: np.ndarray, top_scores: np.ndarray
    ) -> None:
        dense_ids = self._lines[queries.terms]
        query_ids = owners(queries.offsets)
        k = top_rows.shape[1]
        # Scale and round products to integers whose sums stay below 2**53. Such sums are exact in
        # any order, so ties are preserved regardless of the storage layout.
        upper_bounds = (
            np.bincount(query_ids, queries.weights, len(queries)) * self._heaviest
        )
        scales = np.ldexp(1.0, 52 - np.frexp(upper_bounds)[1])
        scaled_weights = queries.weights * scales[query_ids]

        dense_queries = np.zeros((len(queries), len(self._starts)), np.float32)
        dense_queries[query_ids, dense_ids] = scaled_weights
        scores_by_cluster = [
            _approximate_dot_products(dense_queries.take(ids, 1), matrix)
            for ids, matrix in self._matrices
        ]
        padding = np.zeros(self._width - len(self._rows), np.float32)
        for query_id, approx_scores in enumerate(zip(*scores_by_cluster)):
            query_slice = slice(*queries.offsets[query_id : query_id + 2])
            weights = scaled_weights[query_slice]
            dense_positions = np.flatnonzero(dense_ids[query_slice] >= 0)
            posting_scores = self._listed_products(queries.terms[query_slice], weights)
            candidates = self._candidates(
                posting_scores + np.concatenate([*approx_scores, padding]),
                k,
                len(dense_positions),
            )
            cell_indices = (
                self._starts[dense_ids[query_slice][dense_positions]].take(
                    self._groups[candidates], 1
                )
                + candidates
            )
            scores = posting_scores[candidates] + np.rint(
                self._cells[cell_indices] * weights[dense_positions, None]
            ).sum(axis=0)
            top_k = np.lexsort((self._rows[candidates], -scores))[:k]
            top_rows[query_id, : len(top_k)] = self._rows[candidates[top_k]]
            top_scores[query_id, : len(top_k)] = scores[top_k] / scales[query_id]

    def _listed_products(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the posting lists' contribution to one query's inner product with each column."""
        counts = self._counts[terms]
        scores = np.zeros(self._width)
        for batch in slice_by_budget(counts, _POSTING_BATCH_SIZE):
            products = np.repeat(weights[batch], counts[batch])
            posting_lists = self._postings.take(terms[batch])
            postings = np.frombuffer(
                posting_lists.buffers()[2], self._posting, len(products)
            )
            products *= postings["weight"]
            scores += np.bincount(
                postings["column"], np.rint(products, out=products), self._width
            )
        return scores

    def _candidates(self, scores: np.ndarray, k: int, n_roundings: int) -> np.ndarray:
        """Return the columns that may be in the top ``k``, allowing for float32 rounding error."""
        # Top matches are often in one cluster, so blocks are strided across the whole index.
        block_maxima = scores.reshape(self._block_size, -1).max(axis=0)
        lower_bound = (
            np.partition(block_maxima, -k)[-k] if len(block_maxima) >= k else 0
        )
        return np.flatnonzero(
            scores
            > lower_bound * (1 - 2 * (n_roundings + 1) * np.finfo(np.float32).eps)
        )


def _approximate_dot_products(
    queries: np.ndarray, matrix: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the rows of ``queries @ matrix``, with a fast path for very sparse queries."""
    dense_mask = np.count_nonzero(queries, axis=1) >= _SPARSE_QUERY_RATIO * len(matrix)
    dense_products = iter(queries[dense_mask] @ matrix)
    for weights, is_dense in zip(queries, dense_mask):
        if is_dense:
            yield next(dense_products)
        else:
            nonzero_indices = np.flatnonzero(weights > 0)
            yield weights[nonzero_indices].dot(matrix[nonzero_indices])


def _cluster_vectors(vectors: VectorSource, doc_freqs: np.ndarray) -> np.ndarray:
    """Return each vector's k-means cluster id, fitting centroids on an evenly spaced sample."""
    top_terms = np.argsort(-doc_freqs, kind="stable")[:_CLUSTERING_TERMS]
    term_to_feature = np.full(len(doc_freqs), -1)
    term_to_feature[top_terms] = np.arange(len(top_terms))
    has_term = np.zeros((len(vectors), len(top_terms) + 1), bool)
    for row_ids, batch in _iter_parts_with_row_ids(vectors):
        has_term[row_ids, term_to_feature[batch.terms]] = True

    step = len(vectors) // _CLUSTERING_SAMPLE_SIZE + 1
    sample = has_term[::step].astype(np.float32)
    cluster_ids = np.arange(len(sample)) % _NUM_CLUSTERS
    for _ in range(_CLUSTERING_ITERATIONS):
        membership = np.eye(_NUM_CLUSTERS, dtype=np.float32)[cluster_ids]
        centroids = sample.T @ membership / np.maximum(membership.sum(axis=0), 1)
        cluster_ids = _find_nearest_centroids(sample, centroids)
    return np.concatenate(
        [
            _find_nearest_centroids(chunk, centroids)
            for chunk in np.array_split(has_term, step)
        ]
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids - (centroids**2).sum(axis=0) / 2).argmax(axis=1)


def _iter_parts_with_row_ids(
    vectors: VectorSource,
) -> Iterator[tuple[np.ndarray, SparseVectors]]:
    """Yield ``(row_ids, batch)`` pairs, where ``row_ids`` is the global row of each weight."""
    row_offset = 0
    for batch in vectors.parts():
        yield owners(batch.offsets) + row_offset, batch
        row_offset += len(batch)
