"""Connected components of an undirected graph given as an edge list."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from muster.operators.ordering import max_group_rows
from muster.store.scratch import materialize


def build_edges_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build edges (``a``, ``b``) that connect all ids sharing the same keys.

    Each id is connected only to the minimum id in its group, so n rows produce fewer than n edges.
    """
    groups_df = df.groupBy(*keys).agg(
        F.min("id").alias("a"), F.max("id").alias("largest")
    )
    min_ids_df = materialize(
        groups_df.filter(col("a") < col("largest")).drop("largest")
    )
    edges_df = df.join(min_ids_df, list(keys)).select("a", col("id").alias("b"))
    return edges_df.filter(col("a") != col("b"))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``id`` in the edges (``a``, ``b``) with its ``component``, one of the member ids.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each vertex merges into the
    neighbour that comes first in a pseudo-random order. Each iteration is expected to remove a
    constant fraction of the vertices, so even a long chain takes a logarithmic number of
    iterations. Once the remaining edges fit in a single task, they are labelled there.
    """
    max_edges = max_group_rows(edges_df.sparkSession)
    edges_df = materialize(edges_df.distinct())
    mappings: list[DataFrame] = []
    while edges_df.count() > max_edges:
        mappings.append(
            materialize(_find_min_hash_neighbours(edges_df, seed=len(mappings)))
        )
        edges_df = materialize(_contract_edges(edges_df, mappings[-1]))

    labels_df = materialize(_label_in_one_task(edges_df))
    for mapping_df in reversed(mappings):
        parent_labels_df = labels_df.toDF("component", "label")
        joined_df = mapping_df.join(parent_labels_df, "component", "left")
        labels_df = materialize(
            joined_df.select("id", coalesce("label", "component").alias("component"))
        )
    return labels_df


def _find_min_hash_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each id to the vertex with the smallest hash among itself and its neighbours."""
    a, b = (
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("id"))
        for endpoint in "ab"
    )
    endpoints_df = edges_df.select(
        least(a, b).alias("first"), explode(array("a", "b")).alias("id")
    )
    return endpoints_df.groupBy("id").agg(F.min("first")["id"].alias("component"))


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint in "ab":
        relabelled_df = edges_df.join(
            mapping_df.toDF(endpoint, "component"), endpoint
        ).drop(endpoint)
        edges_df = relabelled_df.withColumnRenamed("component", endpoint)
    cross_edges_df = edges_df.filter(col("a") != col("b"))
    return cross_edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _label_in_one_task(edges_df: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
        if not edges:
            return
        ids, endpoints = np.unique(np.concatenate(edges), return_inverse=True)
        a, b = endpoints.reshape(-1, 2).T
        root = np.arange(len(ids))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"id": ids, "component": ids[root]})

    return edges_df.coalesce(1).mapInArrow(union_find, "id bigint, component bigint")
