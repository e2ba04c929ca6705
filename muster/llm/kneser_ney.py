"""Numerical routines for interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

N-grams are stored as the columns of a word-id matrix, with the predicted word in the last row.
N-grams that share the ``k`` words before it form a self-contained partition: for every order above
``k``, their continuation counts and context totals can be computed from that partition alone.
"""

from collections.abc import Sequence

import numpy as np

from muster.llm.arrays import HashIndex, mix_hash

# Distinct n-grams of one order, and their counts.
NgramCounts = tuple[np.ndarray, np.ndarray]

COUNT_HISTOGRAM_LENGTH = 6

# Discounts for counts of 0, 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = np.array([0.0, 0.5, 1.0, 1.5])


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram."""
    keys = mix_hash(ngrams[0])
    for words in ngrams[1:]:
        keys = _extend_ngram_keys(keys, words)
    return keys


def distinct(ngrams: np.ndarray, counts: np.ndarray | None = None) -> NgramCounts:
    """Deduplicate n-grams and sum their counts. Output order is independent of input order."""
    keys, group_ids = np.unique(hash_ngrams(ngrams), return_inverse=True)
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[group_ids] = np.arange(len(group_ids))
    return ngrams.take(unique_indices, axis=1), np.bincount(group_ids, counts).astype(
        np.int64
    )


def compute_adjusted_counts(
    ngrams: np.ndarray, counts: np.ndarray, min_order: int
) -> list[NgramCounts]:
    """Return n-gram counts for each order, from the input order down to ``min_order``.

    The input order keeps its counts. Lower orders use continuation counts: the number of distinct
    words seen before each n-gram.
    """
    counts_by_order = [distinct(ngrams, counts)]
    for _ in range(len(ngrams) - min_order):
        counts_by_order.append(distinct(counts_by_order[-1][0][1:]))
    return counts_by_order


def compute_count_histogram(counts: np.ndarray) -> np.ndarray:
    """Return how many counts are 1, 2, 3, 4 and 5+, then their sum. Additive across shards."""
    return np.append(np.bincount(np.minimum(counts, 5), minlength=6)[1:], counts.sum())


class SmoothingParams:
    """Parameters shared by all shards, built from each order's global histogram, unigrams first."""

    def __init__(self, histograms: np.ndarray):
        self._discounts = [
            _estimate_discounts(histogram[:4]) for histogram in histograms
        ]
        unigram_histogram = histograms[0, :-1]
        self._continuations = histograms[0, -1]
        # The discounted mass is spread uniformly over the vocabulary and the unknown word.
        self._equal_share = (
            self.taken(1, np.arange(1, 6))
            @ unigram_histogram
            / (unigram_histogram.sum() + 1)
        )

    def taken(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount for each count at the given order."""
        return self._discounts[order - 1][np.minimum(counts, 3)]

    def word_chances(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities from continuation counts; an unknown word's count is 0."""
        return (
            counts - self.taken(1, counts) + self._equal_share
        ) / self._continuations


class HigherOrderTables:
    """Probability tables from ``compute_adjusted_counts`` of a self-contained n-gram partition."""

    def __init__(
        self, counts_by_order: Sequence[NgramCounts], smoothing: SmoothingParams
    ):
        self._tables = []
        for ngrams, counts in reversed(counts_by_order):
            contexts, context_ids = np.unique(
                hash_ngrams(ngrams[:-1]), return_inverse=True
            )
            discounts = smoothing.taken(len(ngrams), counts)
            context_totals = np.bincount(context_ids, counts)
            # The appended values are the defaults for unseen n-grams and contexts.
            discounted_probs = np.append(
                (counts - discounts) / context_totals[context_ids], 0.0
            )
            backoff_weights = np.append(
                np.bincount(context_ids, discounts) / context_totals, 1.0
            )
            ngram_index = HashIndex(hash_ngrams(ngrams))
            self._tables.append(
                (
                    len(ngrams),
                    ngram_index,
                    discounted_probs,
                    HashIndex(contexts),
                    backoff_weights,
                )
            )

    def probabilities(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each n-gram's last word, interpolated with the lower orders."""
        probs = lower_order_probs
        for (
            order,
            ngram_index,
            discounted_probs,
            context_index,
            backoff_weights,
        ) in self._tables:
            context_keys = hash_ngrams(ngrams[-order:-1])
            order_probs = discounted_probs[
                ngram_index.find(_extend_ngram_keys(context_keys, ngrams[-1]))
            ]
            probs = (
                order_probs + backoff_weights[context_index.find(context_keys)] * probs
            )
        return probs


def _extend_ngram_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix_hash(keys + words.view(np.uint64))


def _estimate_discounts(histogram: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the histogram of counts 1 to 4."""
    if not histogram.all():
        return _FALLBACK_DISCOUNTS
    counts = np.arange(1, 4)
    y = histogram[0] / (histogram[0] + 2 * histogram[1])
    discounts = counts - (counts + 1) * y * histogram[1:] / histogram[:-1]
    return np.append(0.0, discounts) if (discounts > 0).all() else _FALLBACK_DISCOUNTS
