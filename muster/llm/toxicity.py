"""Toxicity scoring with k-nearest neighbours over labelled examples, using exact TF-IDF cosine.

Toxic words make up a small part of a text, so plain TF-IDF would mostly match examples by topic.
Each vocabulary term is therefore weighted by how well it separates toxic from clean examples. An
extra dimension for the total term count makes the cosine sensitive to the density of toxic terms.
Terms include both words and their stems, so unseen inflections of an insult still match.

Spark counts terms over a bounded sample of examples. The packed counts are sent to every task,
which builds its own index, so scoring a corpus takes a single pass with no shuffle.
"""

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode_outer,
    greatest,
    lit,
    struct,
)

from muster.llm.arrays import (
    HashIndex,
    from_lists,
    from_varints,
    mix_hash,
    lengths_to_offsets,
    owners,
    find_run_offsets,
    to_lists,
    to_varints,
)
from muster.llm.block_max import BlockMaxIndex, SparseVectors, plan_layout
from muster.llm.examples import sample_labelled_docs
from muster.llm.text import (
    chunk_slices,
    fold_case_and_accents,
    hash_spans,
    hash_shingles,
    split_terms,
    split_words,
    sanitize_text,
    with_text_columns,
)
from muster.store.scratch import materialize

_EVIDENCE_TYPE = "array<struct<doc_id: bigint, toxic: int, cosine: double>>"
_SCORES_SCHEMA = f"score double, predicted int, evidence {_EVIDENCE_TYPE}"

_STEM_LENGTH = 5
_SIGNATURE_LENGTH = 8
_UNPACK_BATCH_SIZE = 2**17

# Exponent applied to a term's significance when computing its emphasis. Many terms correlate with
# the toxic label by chance, and their combined weight must not outweigh the few insults in a text.
_TERM_WEIGHT_EXPONENT = 3

# A neighbour's vote is cosine / (distance + smoothing). The class prior adds a small vote too.
_SMOOTHING = 0.1
_PRIOR_WEIGHT = 0.1


@dataclass(frozen=True)
class Vectorizer:
    """Build L2-normalised, sublinear TF-IDF vectors. The last dimension is the total term count.

    A text's base TF-IDF weights are scaled so that their norm equals the weight of that dimension.
    Each term is then boosted by its base weight times its ``emphasis``, a value between 0 and 1.
    """

    vocabulary: HashIndex
    idf: np.ndarray
    emphasis: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Vectorize each text. A text with no terms gets an empty vector."""
        return self.weighted(*self._counts(texts))

    def packed(self, texts: pa.Array) -> list[pa.Array]:
        """Encode each text's delta-encoded term ids and its term counts as varints."""
        term_ids, counts, offsets = self._counts(texts)
        deltas = np.diff(term_ids, prepend=0)
        row_starts = offsets[:-1][np.diff(offsets) > 0]
        deltas[row_starts] = term_ids[row_starts]
        return [to_varints(values, offsets) for values in (deltas, counts)]

    def _counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's term ids in ascending order, their counts, and the row offsets."""
        hashes, offsets = _hash_terms(texts)
        vocab_ids = self.vocabulary.find(hashes)
        n_dims = len(self.idf)
        hits = np.flatnonzero(vocab_ids >= 0)
        keys, counts = np.unique(
            owners(offsets)[hits] * n_dims + vocab_ids[hits], return_counts=True
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        keys = np.concatenate([keys, non_empty * n_dims + n_dims - 1])
        order = keys.argsort()
        row_ids, term_ids = np.divmod(keys[order], n_dims)
        counts = np.concatenate([counts, np.diff(offsets)[non_empty]])[order]
        return term_ids, counts, np.searchsorted(row_ids, np.arange(len(texts) + 1))

    def weighted(
        self, term_ids: np.ndarray, counts: np.ndarray, offsets: np.ndarray
    ) -> SparseVectors:
        """Build weighted vectors from precomputed term counts."""
        row_ids = owners(offsets)
        last_idx = np.repeat(offsets[1:] - 1, np.diff(offsets))
        tfidf = (1 + np.log(counts)) * self.idf[term_ids]
        is_term = term_ids < len(self.vocabulary)
        norms = _compute_row_norms(row_ids, tfidf * is_term)
        scales = np.divide(
            tfidf[last_idx], norms, out=np.ones(len(term_ids)), where=is_term
        )
        weights = tfidf * (scales + self.emphasis[term_ids])
        weights /= _compute_row_norms(row_ids, weights)
        return SparseVectors(
            term_ids.astype(np.int32), weights.astype(np.float32), offsets
        )


@dataclass(frozen=True)
class PackedVectors:
    """Vectors encoded by ``Vectorizer.packed``, decoded lazily one chunk at a time."""

    vectorizer: Vectorizer
    gaps: pa.ChunkedArray
    counts: pa.ChunkedArray

    def __len__(self) -> int:
        return len(self.gaps)

    def uses(self, n_terms: int) -> np.ndarray:
        """Return the document frequency of each term."""
        doc_freqs = np.zeros(n_terms, np.int64)
        for _, term_ids, _ in self._chunks():
            np.add.at(doc_freqs, term_ids, 1)
        return doc_freqs

    def parts(self) -> Iterator[SparseVectors]:
        """Yield all vectors in order, one chunk at a time."""
        for chunk, term_ids, offsets in self._chunks():
            yield self.vectorizer.weighted(
                term_ids, from_varints(self.counts[chunk])[0], offsets
            )

    def _chunks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        for chunk in chunk_slices(self.gaps, _UNPACK_BATCH_SIZE):
            deltas, offsets = from_varints(self.gaps[chunk])
            cumsum = lengths_to_offsets(deltas)
            yield chunk, cumsum[1:] - np.repeat(
                cumsum[offsets[:-1]], np.diff(offsets)
            ), offsets


class ToxicityModel:
    """A k-nearest-neighbour classifier over labelled examples, with optional score calibration."""

    def __init__(self, vectorizer: Vectorizer, examples: pa.Table, neighbours: int):
        self.vectorizer = vectorizer
        self._neighbours = neighbours
        self._packed = PackedVectors(vectorizer, examples["gaps"], examples["counts"])
        self._layout = plan_layout(self._packed, len(vectorizer.idf))
        self._ids = examples["doc_id"].to_numpy()
        self._labels = examples["toxic"].to_numpy()
        self._prior = (self._labels.sum() + 1) / (len(self._labels) + 3)
        self._slope, self._bias = 1.0, 0.0

    def __getstate__(self) -> bytes:
        """Serialise without the index, which is many times larger than the packed examples."""
        state = {name: value for name, value in vars(self).items() if name != "_index"}
        return zlib.compress(pickle.dumps(state), level=1)

    def __setstate__(self, state: bytes) -> None:
        vars(self).update(pickle.loads(zlib.decompress(state)))

    @cached_property
    def _index(self) -> BlockMaxIndex:
        return BlockMaxIndex(
            self._packed, len(self.vectorizer.idf), layout=self._layout
        )

    def calibrate(self, examples_df: DataFrame) -> None:
        """Fit Platt scaling on leave-one-out votes. ``examples_df`` holds the indexed examples."""

        def find_neighbours(texts: pa.Array) -> list[pa.Array]:
            nearest = self._index.nearest(self.vectorizer.vectors(texts), k)
            return [
                to_lists(values.ravel(), np.arange(len(texts) + 1) * k)
                for values in nearest
            ]

        k = self._neighbours + 1
        schema = "found array<bigint>, cosines array<double>"
        neighbours_df = with_text_columns(examples_df, "text", schema, find_neighbours)
        table = (
            neighbours_df.select("doc_id", "found", "cosines")
            .toArrow()
            .sort_by("doc_id")
        )
        indices, cosines = (
            from_lists(column)[0].reshape(-1, k) for column in table.columns[1:]
        )
        is_self = indices == np.arange(len(indices))[:, None]
        is_self[:, -1] |= ~is_self.any(axis=1)
        self._slope, self._bias = _fit_platt_scaling(
            self._log_odds(indices, cosines * ~is_self), self._labels
        )

    def score(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        """Return the score, predicted label and nearest examples for each text."""
        indices, cosines = self._index.nearest(
            self.vectorizer.vectors(texts), self._neighbours
        )
        scores = _sigmoid(self._slope * self._log_odds(indices, cosines) + self._bias)
        is_match = indices >= 0
        fields = (
            self._ids[indices[is_match]],
            self._labels[indices[is_match]],
            cosines[is_match],
        )
        evidence = pa.StructArray.from_arrays(fields, ["doc_id", "toxic", "cosine"])
        predicted = (scores >= 0.5).astype(np.int32)
        return [
            scores,
            predicted,
            to_lists(evidence, lengths_to_offsets(is_match.sum(axis=1))),
        ]

    def _log_odds(self, indices: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        votes = cosines / (1 - cosines + _SMOOTHING)
        labels = np.append(self._labels, 0)[indices]
        toxic_votes = (votes * labels).sum(axis=1) + _PRIOR_WEIGHT * self._prior
        clean_votes = (votes * (1 - labels)).sum(axis=1) + _PRIOR_WEIGHT * (
            1 - self._prior
        )
        return np.log(toxic_votes / clean_votes)


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    neighbours: int = 10,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the ``text`` of up to ``max_examples`` documents with a ``toxic`` label.

    Both DataFrames are keyed by ``doc_id``. Null ids and labels are ignored, and an id with
    conflicting labels counts as toxic. The model holds at most ``max_examples`` vectors and keeps
    their full vocabulary. With no examples, every text scores 1/3.
    """
    texts_df = docs_df.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    binary_labels_df = labels_df.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("toxic")
    )
    examples_df = _drop_near_duplicate_examples(
        sample_labelled_docs(texts_df, binary_labels_df.dropna(), max_examples)
    )
    vectorizer = _fit_vectorizer(examples_df)
    packed_df = with_text_columns(
        examples_df, "text", "gaps binary, counts binary", vectorizer.packed
    )
    model = ToxicityModel(
        vectorizer, packed_df.drop("text").toArrow().sort_by("doc_id"), neighbours
    )
    model.calibrate(examples_df)
    return model


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and ``evidence``.

    The score estimates the probability that the whole ``text`` is toxic and depends only on that
    text. The evidence lists the nearest examples with their labels and cosine similarities; ties
    are ordered deterministically. A null text or one with no terms has no evidence and gets the
    calibrated base rate. Duplicate rows are preserved, and empty input gives empty output. Existing
    columns are kept unless they share a name with a new one.
    """
    return with_text_columns(docs_df, "text", _SCORES_SCHEMA, model.score)


def drop_toxic(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts as toxic, leaving the rest unchanged."""
    scored_df = score_toxicity(docs_df.select(struct("*").alias("row"), "text"), model)
    return scored_df.filter(col("predicted") == 0).select("row.*")


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and row offsets of normalised words, each long word followed by its stem."""
    tokens = split_terms(texts)
    has_stem = tokens.ends - tokens.starts > _STEM_LENGTH
    starts, ends = (
        np.repeat(bounds, has_stem + 1) for bounds in (tokens.starts, tokens.ends)
    )
    term_offsets = lengths_to_offsets(has_stem + 1)
    stem_idx = term_offsets[:-1][has_stem] + 1
    ends[stem_idx] = starts[stem_idx] + _STEM_LENGTH
    return (
        hash_spans(fold_case_and_accents(tokens.units), starts, ends),
        term_offsets[tokens.offsets],
    )


def _drop_near_duplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Drop examples that share most of their MinHash values with earlier ones of the same label.

    Otherwise, many copies of one toxic text would make all of its rare words look significant.
    """

    def compute_signatures(texts: pa.Array) -> list[pa.Array]:
        hashes, offsets = hash_shingles(split_words(texts), 3)
        non_empty = np.diff(offsets) > 0
        seeds = range(_SIGNATURE_LENGTH)
        starts = offsets[:-1][non_empty]
        minhashes = np.column_stack(
            [np.minimum.reduceat(mix_hash(hashes, seed), starts) for seed in seeds]
        )
        return [
            to_lists(
                minhashes.ravel().view(np.int64),
                lengths_to_offsets(non_empty * _SIGNATURE_LENGTH),
            )
        ]

    signatures_df = with_text_columns(
        sample_df, "text", "signature array<bigint>", compute_signatures
    )
    # With a plain explode, Spark adds an empty-array filter that needs a second Python worker per task.
    hashes_df = signatures_df.select(
        "doc_id", "toxic", explode_outer("signature").alias("hash")
    )
    first_docs_df = hashes_df.groupBy("toxic", "hash").agg(
        F.min("doc_id").alias("doc_id")
    )
    unique_df = (
        first_docs_df.groupBy("doc_id")
        .count()
        .filter(col("count") >= _SIGNATURE_LENGTH / 2)
    )
    return sample_df.join(
        broadcast(materialize(unique_df.select("doc_id"))), "doc_id", "left_semi"
    )


def _fit_vectorizer(examples_df: DataFrame) -> Vectorizer:
    """Weight each term by the strength and significance of its association with the toxic label.

    An association gets full weight once its likelihood-ratio statistic reaches the risk inflation
    criterion, 2 ln(vocabulary size). A term with zero emphasis keeps its base TF-IDF weight.
    """
    n_toxic, n_total = examples_df.agg(
        count_if(col("toxic") == 1), F.count("*")
    ).first()
    counts_df = examples_df.mapInArrow(
        _count_terms, "term bigint, toxic bigint, total bigint"
    )
    sums = (F.sum(name).alias(name) for name in ("toxic", "total"))
    llr = 2 * (
        _log_likelihood(col("toxic"), col("total"))
        + _log_likelihood(n_toxic - col("toxic"), n_total - col("total"))
        - _log_likelihood(lit(n_toxic), lit(n_total))
    )
    term_stats = counts_df.groupBy("term").agg(*sums).withColumn("ratio", llr).toArrow()
    # Give frequent terms the lowest ids to keep the delta-encoded term ids small.
    term_stats = term_stats.sort_by(
        [("total", "descending"), ("toxic", "descending"), ("term", "ascending")]
    )
    terms, toxic_freqs, doc_freqs, llrs = (
        column.to_numpy() for column in term_stats.columns
    )

    base_rate = n_toxic / (n_total + 1)
    association = np.maximum(toxic_freqs / doc_freqs - base_rate, 0) / (1 - base_rate)
    significance = np.clip(llrs / (2 * log(len(terms) + 1)), 0, 1)
    emphasis = np.append(association * significance**_TERM_WEIGHT_EXPONENT, 0)
    idf = 1 + np.log((n_total + 1) / (np.append(doc_freqs, n_total) + 1))
    return Vectorizer(
        HashIndex(terms.view(np.uint64)), np.float32(idf), np.float32(emphasis)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and total document frequencies for each chunk of examples."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            hashes, offsets = _hash_terms(batch["text"][chunk])
            terms, term_ids = np.unique(hashes.view(np.int64), return_inverse=True)
            postings = np.sort(term_ids * len(offsets) + owners(offsets))
            term_ids, row_ids = np.divmod(
                postings[find_run_offsets(postings)[:-1]], len(offsets)
            )
            labels = batch["toxic"][chunk].to_numpy()
            toxic_freqs = np.bincount(
                term_ids[labels[row_ids] == 1], minlength=len(terms)
            )
            yield pa.record_batch(
                {"term": terms, "toxic": toxic_freqs, "total": np.bincount(term_ids)}
            )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    def x_log_x(count: Column) -> Column:
        return count * F.log(greatest(count, lit(1)))

    return x_log_x(successes) + x_log_x(trials - successes) - x_log_x(trials)


def _compute_row_norms(row_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return, for each weight, the L2 norm of the row it belongs to."""
    return np.sqrt(np.bincount(row_ids, weights**2))[row_ids]


def _fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and bias of a logistic calibration, L2-regularised towards the identity."""
    features = np.column_stack([log_odds, np.ones(len(labels))])
    identity = np.array([1.0, 0.0])

    def loss(params: np.ndarray) -> float:
        margins = (1 - 2 * labels) * (features @ params)
        return np.logaddexp(0, margins).sum() + ((params - identity) ** 2).sum() / 2

    params = identity
    for _ in range(30):
        probs = _sigmoid(features @ params)
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - (params - identity)
        )
        params = min(
            (params + step / 4**backtracks for backtracks in range(6)), key=loss
        )
    return float(params[0]), float(params[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
