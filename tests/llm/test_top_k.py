"""Test top-k inner product search against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from muster.llm import jobs, top_k
from muster.llm.top_k import quantize, top_inner_products
from tests.llm.corpora import run_reference_sql
from tests.support import assert_same_rows, make_dataframe, rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(vectors, queries, k):
    for query_id, query in queries:
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in vectors
            if vec_id != query_id
        }
        scores = {
            vec_id: max(-(2**63), min(score, 2**63 - 1))
            for vec_id, score in scores.items()
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def make_vector_matrix(kind):
    rng = np.random.default_rng(0)
    if kind == "lengths":
        return (rng.normal(size=(1500, 8)) * rng.lognormal(3, 1.5, (1500, 1))).astype(
            int
        )
    if kind == "ties":
        return rng.integers(-1, 2, (1500, 3))
    centroids = rng.normal(size=(40, 8))[rng.integers(0, 40, 1500)]
    points = centroids + 0.02 * rng.normal(size=centroids.shape)
    return (1000 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(int)


@pytest.mark.parametrize("kind", ["lengths", "clusters", "ties"])
def test_matches_brute_force_across_blocks_and_shards(spark, kind):
    vectors = list(enumerate(make_vector_matrix(kind).tolist()))
    df = make_dataframe(spark, VECTOR_SCHEMA, vectors).withColumns(
        {"score": lit(0), "shard": lit("x")}
    )
    result = top_inner_products(df, df.filter("vec_id % 3 = 0"), k=4, block_rows=300)
    assert_same_rows(rows(result), brute_force(vectors, vectors[::3], 4))


@pytest.mark.parametrize(
    ("kind", "pruned_by"), [("lengths", "qd,vd->qv"), ("clusters", "pd,pd->p")]
)
def test_pruning_skips_most_inner_products(monkeypatch, kind, pruned_by):
    matrix = make_vector_matrix(kind)
    product_counts = {}
    original_products = top_k._products

    def products_spy(subscripts, left, right):
        scores = original_products(subscripts, left, right)
        product_counts[subscripts] = product_counts.get(subscripts, 0) + scores.size
        return scores

    monkeypatch.setattr(top_k, "_products", products_spy)
    monkeypatch.setattr(top_k, "_BUCKET_ROWS", 250)
    columns = {"vector": matrix.tolist(), "length": np.linalg.norm(matrix, axis=1)}
    table = pa.table({"vec_id": range(len(matrix)), **columns})
    top_k._search(table, np.full(len(table), -(2**63)), table, 2)
    assert (
        product_counts[pruned_by]
        and sum(product_counts.values()) < 0.25 * len(matrix) ** 2
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [3, 4]),
        (2, [0, 0]),
        (3, []),
        (4, [1]),
        (5, [2**40, 1, 7]),
        (6, [-(2**40), 2**20 + 1]),
    ]
    ignored_rows = [(1, [3, 4]), (4, [0]), (None, [9, 9]), (7, None), (8, [1, None])]
    df = make_dataframe(spark, VECTOR_SCHEMA, valid_rows + ignored_rows)
    assert_same_rows(
        rows(top_inner_products(df, df)), brute_force(valid_rows, valid_rows, 10)
    )
    assert rows(top_inner_products(df.limit(0), df)) == []
    assert rows(top_inner_products(df, df.limit(0))) == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    vectors = [[0.5, -0.0001], [float("nan")], [float("-inf")], [None, 1.0], None]
    df = make_dataframe(spark, "embedding array<float>", zip(vectors))
    assert rows(df.select(quantize(col("embedding"), 1024))) == [
        ([512, -1],),
        *[(None,)] * 4,
    ]


def test_job_matches_reference_sql(spark, data_dir):
    source = str(data_dir / "sf0.1")
    assert_same_rows(
        rows(jobs.nearest_embeddings(spark, source)),
        run_reference_sql(source, "nearest_embeddings"),
    )
