"""Exact top-k inner product search over buckets of similar norm (Teflioudi and Gemulla, 2016).

An inner product is the product of the two norms and the cosine. Once a query has k results, its
score threshold therefore implies a minimum cosine for each bucket. Above 1, the bucket is skipped.
A high minimum restricts the coordinates of a match to narrow ranges, and a low one still prunes the
bucket's smaller-norm vectors.

Vectors are range-partitioned into shards by norm. The largest-norm vectors give each query an
initial threshold, and each query block is then joined only with shards whose norms can reach it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    transform,
    when,
)

from muster.llm.arrays import from_lists, owners, concat_ranges, find_run_offsets
from muster.store.scratch import materialize

_BUCKET_ROWS = 2048
_MIN_BUCKET_ROWS = 32
_MIN_NORM_RATIO = 0.9
_QUERY_BATCH_SIZE = 512

# Scoring candidates individually is faster than a matrix product only if few survive pruning.
_MIN_COSINE_FOR_PRUNING = 0.75
_MAX_CANDIDATE_FRACTION = 0.25
_FOCUS_COORDINATES = 4

# Bounds are relaxed by this tolerance so that rounding errors never prune a tie.
_TOLERANCE = 1e-6
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, infinite or NaN."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 32_768
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both DataFrames need ``vec_id`` and an integer array ``vector``; other columns are ignored. A
    query never matches its own id, and ties are broken by the smaller id. Each task holds about
    ``block_rows`` queries and as many vectors.

    Rows with a null id, vector or component are dropped, and ids are deduplicated by keeping the
    lexicographically greatest vector. Vectors with fewer dimensions are zero-padded. Scores are
    exact and clipped to the int64 range. If either input is empty, so is the result.
    """
    candidates = _prepare_vectors(vectors)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(ceil(vectors.count() / block_rows), parallelism)
    norm_order = [desc("length"), col("vec_id")]
    partitioned = candidates.repartitionByRange(n_shards, *norm_order)
    sharded = materialize(partitioned.withColumn("shard", spark_partition_id()))

    seed_vectors = (
        sharded.orderBy(*norm_order).limit(min(_BUCKET_ROWS, block_rows)).toArrow()
    )
    max_norms = sharded.groupBy("shard").agg(F.max("length").alias("length"))
    shard_norms = max_norms.toArrow().sort_by("shard")

    def add_thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _add_score_thresholds(batch, seed_vectors, shard_norms, k)
            for batch in batches
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search(block, block["floor"].to_numpy(), shard, k).table()

    n_blocks = max(ceil(queries.count() / block_rows), 1)
    schema = "vec_id bigint, vector array<bigint>, length double, floor bigint, last_shard int"
    seeded_queries = _prepare_vectors(queries).mapInArrow(add_thresholds, schema)
    seeded_queries = materialize(
        seeded_queries.withColumn("block", pmod(F.hash("vec_id"), lit(n_blocks)))
    )
    reachable_vectors = sharded.filter(
        col("shard") <= lit(seeded_queries.agg(F.max("last_shard")).first()[0])
    )

    tiled_queries = seeded_queries.withColumn(
        "shard", explode(sequence(lit(0), "last_shard"))
    )
    tiled_vectors = reachable_vectors.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    tiles = tiled_queries.groupBy("block", "shard").cogroup(
        tiled_vectors.groupBy("block", "shard")
    )
    matches = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("long"), col("vector").cast("array<bigint>")
    )
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    deduplicated_df = valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return deduplicated_df.withColumn("length", sqrt(squared_norm))


def _add_score_thresholds(
    queries: pa.RecordBatch, seed_vectors: pa.Table, shard_norms: pa.Table, k: int
) -> pa.RecordBatch:
    """Add each query's k-th best score on ``seed_vectors`` and the last shard that can reach it."""
    top_k = _search(queries, np.full(len(queries), _LOWEST), seed_vectors, k)
    n_reachable = np.searchsorted(
        -shard_norms["length"].to_numpy(), -top_k.needed_lengths(), "right"
    )
    last_shards = np.append(0, shard_norms["shard"].to_numpy()).astype(np.int32)[
        n_reachable
    ]
    with_thresholds = queries.append_column("floor", pa.array(top_k.floors))
    return with_thresholds.append_column("last_shard", pa.array(last_shards))


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    matrix: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, n_dims: int) -> "_Vectors":
        values, offsets = from_lists(table["vector"])
        matrix = np.zeros((len(table), n_dims), np.int64)
        matrix[owners(offsets), concat_ranges(0, np.diff(offsets))] = values
        return cls(table["vec_id"].to_numpy(), matrix, table["length"].to_numpy())

    def __getitem__(self, rows: np.ndarray | slice) -> "_Vectors":
        return _Vectors(self.ids[rows], self.matrix[rows], self.lengths[rows])

    def directions(self) -> np.ndarray:
        return self.matrix / np.maximum(self.lengths, 1)[:, None]


class _TopKAccumulator:
    """Running top-k results per query; ``floors`` holds the minimum score for a new result."""

    def __init__(self, queries: _Vectors, thresholds: np.ndarray, k: int):
        self.queries = queries
        self.floors = thresholds.copy()
        self.k = k
        self._ids, self._scores = np.zeros((2, len(thresholds), k), np.int64)
        self._filled = np.zeros((len(thresholds), k), bool)

    def needed_lengths(self) -> np.ndarray:
        """Return the minimum norm a vector needs to reach each query's score threshold."""
        return self.floors / (np.maximum(self.queries.lengths, 1) * (1 + _TOLERANCE))

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        is_eligible = (scores >= self.floors[query_indices]) & (
            ids != self.queries.ids[query_indices]
        )
        updated_queries = np.unique(query_indices[is_eligible])
        rows, ranks = np.nonzero(self._filled[updated_queries])
        filled_slots = updated_queries[rows], ranks
        query_indices = np.concatenate([filled_slots[0], query_indices[is_eligible]])
        ids = np.concatenate([self._ids[filled_slots], ids[is_eligible]])
        scores = np.concatenate([self._scores[filled_slots], scores[is_eligible]])
        order = np.lexsort((ids, ~scores, query_indices))
        ranks = concat_ranges(0, np.diff(find_run_offsets(query_indices[order])))
        order = order[ranks < self.k]
        slots = query_indices[order], ranks[ranks < self.k]
        self._ids[slots], self._scores[slots], self._filled[slots] = (
            ids[order],
            scores[order],
            True,
        )
        full_queries = updated_queries[self._filled[updated_queries, -1]]
        self.floors[full_queries] = self._scores[full_queries, -1]

    def table(self) -> pa.Table:
        filled_slots = np.nonzero(self._filled)
        query_ids = self.queries.ids[filled_slots[0]]
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._ids[filled_slots],
                "score": self._scores[filled_slots],
            }
        )


def _search(
    queries: pa.Table | pa.RecordBatch, thresholds: np.ndarray, shard: pa.Table, k: int
) -> _TopKAccumulator:
    n_dims = max(
        np.diff(from_lists(table["vector"])[1]).max(initial=1)
        for table in (queries, shard)
    )
    top_k = _TopKAccumulator(_Vectors.of(queries, n_dims), thresholds, k)
    vectors = _Vectors.of(shard, n_dims)
    for bucket in _bucket_by_norm(vectors[np.lexsort((vectors.ids, -vectors.lengths))]):
        min_norms = top_k.needed_lengths()
        active = np.flatnonzero(min_norms <= bucket.lengths[0])
        if not len(active):
            break
        min_cosines = min_norms / max(bucket.lengths[0], 1)
        if len(prunable := active[min_cosines[active] >= _MIN_COSINE_FOR_PRUNING]):
            active = np.setdiff1d(
                active, _prune_by_coordinates(top_k, prunable, min_cosines, bucket)
            )
        for batch in _batch_queries(active[np.argsort(min_norms[active])]):
            n_candidates = np.searchsorted(
                -bucket.lengths, -min_norms[batch[0]], "right"
            )
            _score_exhaustively(top_k, batch, bucket[:n_candidates])
    return top_k


def _bucket_by_norm(vectors: _Vectors) -> Iterator[_Vectors]:
    """Split vectors, already sorted by descending norm, into buckets of similar norm."""
    start, negated_norms = 0, -vectors.lengths
    while start < len(negated_norms):
        n_similar = (
            np.searchsorted(
                negated_norms, negated_norms[start] * _MIN_NORM_RATIO, "right"
            )
            - start
        )
        stop = start + min(max(n_similar, _MIN_BUCKET_ROWS), _BUCKET_ROWS)
        yield vectors[start:stop]
        start = stop


def _batch_queries(query_indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        query_indices[i : i + _QUERY_BATCH_SIZE]
        for i in range(0, len(query_indices), _QUERY_BATCH_SIZE)
    )


def _score_exhaustively(
    top_k: _TopKAccumulator, query_indices: np.ndarray, bucket: _Vectors
) -> None:
    scores = _products("qd,vd->qv", top_k.queries[query_indices], bucket)
    thresholds = top_k.floors[query_indices]
    if len(bucket.ids) > top_k.k:
        # Keep the top k + 1, since one of them may be the query itself.
        thresholds = np.maximum(
            thresholds, np.partition(scores, -top_k.k - 1, axis=1)[:, -top_k.k - 1]
        )
    rows, columns = np.nonzero(scores >= thresholds[:, None])
    top_k.offer(query_indices[rows], bucket.ids[columns], scores[rows, columns])


def _prune_by_coordinates(
    top_k: _TopKAccumulator,
    query_indices: np.ndarray,
    min_cosines: np.ndarray,
    bucket: _Vectors,
) -> np.ndarray:
    """Score the queries whose largest coordinates leave few candidates; return their indices."""
    directions = bucket.directions()
    # Offset each dimension by 4 so that one binary search covers all the sorted coordinate lists.
    coord_keys = (directions + 4 * np.arange(directions.shape[1])).ravel()
    order = coord_keys.argsort()
    coord_keys = coord_keys[order]
    key_rows = order // directions.shape[1]

    scored_queries = []
    for batch in _batch_queries(query_indices):
        query_directions = top_k.queries[batch].directions()
        focus_dims = np.argsort(-np.abs(query_directions), axis=1)[
            :, :_FOCUS_COORDINATES
        ]
        angles = np.arccos(
            np.clip(np.take_along_axis(query_directions, focus_dims, axis=1), -1, 1)
        )
        max_angles = np.arccos(np.minimum(min_cosines[batch], 1))[:, None]
        lower = np.cos(np.minimum(angles + max_angles, np.pi)) - _TOLERANCE
        upper = np.cos(np.maximum(angles - max_angles, 0)) + _TOLERANCE

        starts, ends = np.searchsorted(
            coord_keys, np.stack([lower[:, 0], upper[:, 0]]) + 4 * focus_dims[:, 0]
        )
        is_selective = ends - starts <= _MAX_CANDIDATE_FRACTION * len(bucket.ids)
        counts = (ends - starts) * is_selective
        rows = np.repeat(np.arange(len(batch)), counts)
        vector_rows = key_rows[concat_ranges(starts, counts)]
        values = directions[vector_rows[:, None], focus_dims[rows]]
        in_bounds = ((values >= lower[rows]) & (values <= upper[rows])).all(axis=1)
        pair_queries = batch[rows[in_bounds]]
        candidates = bucket[vector_rows[in_bounds]]
        top_k.offer(
            pair_queries,
            candidates.ids,
            _products("pd,pd->p", top_k.queries[pair_queries], candidates),
        )
        scored_queries.append(batch[is_selective])
    return np.concatenate(scored_queries)


def _products(layout: str, left: _Vectors, right: _Vectors) -> np.ndarray:
    """Compute exact inner products, in float64 if every partial sum fits, else in Python ints."""
    if left.lengths.max(initial=0) * right.lengths.max(initial=0) < 2**52:
        doubles = left.matrix.astype(float), right.matrix.astype(float)
        return np.einsum(layout, *doubles, optimize=True).astype(np.int64)
    exact = np.einsum(layout, left.matrix.astype(object), right.matrix.astype(object))
    return np.clip(exact, _LOWEST, _HIGHEST).astype(np.int64)
