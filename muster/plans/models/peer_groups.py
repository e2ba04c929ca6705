"""Cluster departments into peer groups by their job distribution using k-means."""

from functools import partial

import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    col,
    collect_list,
    concat,
    flatten,
    lag,
    lit,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from muster.operators.ordering import number_rows
from muster.plans.reports.counts import PAIR_KEYS, count_hires
from muster.session import run_concurrently
from muster.store.scratch import materialize
from muster.store.tables import HiringTables, open_tables

# A single initialization often wastes clusters on outliers, so several seeds run concurrently.
_STARTS, _MAX_STARTS = 4, 64
_MAX_ITERATIONS = 1000
# Small enough that k-means converges only when no cluster assignment changes.
_TOLERANCE = 1e-12
_PROFILES_PER_TASK = 1000


def build_job_profiles(tables: HiringTables) -> DataFrame:
    """Return each department's ``hires`` and ``profile``, an array of job shares in job id order."""
    jobs = number_rows(
        tables.jobs.select(col("id").alias("job_id")), "axis", ["job_id"]
    )
    counts = tables.with_department(count_hires(tables.signed_hires, *PAIR_KEYS)).join(
        jobs, "job_id"
    )
    window = Window.partitionBy("department_id")
    gap_size = col("axis") - lag("axis", default=0).over(window.orderBy("axis")) - 1
    share = col("hired") / F.sum("hired").over(window)
    segments = counts.withColumn("run", array_append(_zeros(gap_size), share))
    ordered_shares = flatten(sort_array(collect_list(struct("axis", "run")))["run"])
    profile = concat(ordered_shares, _zeros(tables.jobs.count() - F.max("axis")))
    return segments.groupBy("department_id").agg(
        F.sum("hired").alias("hires"), profile.alias("profile")
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Return each department's ``cluster_id`` (smallest member id) and centroid ``distance``."""
    profiles = materialize(profiles)
    profile_counts = profiles.groupBy("profile").count()
    num_distinct = profile_counts.count()
    if num_distinct <= num_clusters:
        assigned = profiles.withColumns(
            {"cluster": col("profile"), "distance": lit(0.0)}
        )
    else:
        assigned = _place(
            profiles, _fit_best_kmeans(profile_counts, num_distinct, num_clusters)
        )
    cluster_ids = assigned.groupBy("cluster").agg(
        F.min("department_id").alias("cluster_id")
    )
    return assigned.join(cluster_ids, "cluster").select(
        "department_id", "hires", "cluster_id", "distance"
    )


def _fit_best_kmeans(
    profile_counts: DataFrame, num_distinct: int, num_clusters: int
) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model with no empty cluster."""
    # Initialization samples each partition, so partition count and order must be deterministic.
    num_partitions = num_distinct // _PROFILES_PER_TASK + 1
    points = profile_counts.repartition(num_partitions, "profile").sortWithinPartitions(
        "profile"
    )
    points = _with_features(points).select("features", "count").persist()

    def fit_with_seed(seed: int) -> KMeansModel | None:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
        )
        model = kmeans.setWeightCol("count").fit(points)
        return (
            model
            if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
            else None
        )

    try:
        for first_seed in range(0, _MAX_STARTS, _STARTS):
            fit_tasks = [
                partial(fit_with_seed, first_seed + offset) for offset in range(_STARTS)
            ]
            if models := list(
                filter(None, run_concurrently(points.sparkSession, fit_tasks))
            ):
                return min(
                    models, key=lambda model: round(model.summary.trainingCost, 9)
                )
    finally:
        points.unpersist()
    raise RuntimeError(f"k-means found no {num_clusters} non-empty clusters")


def _place(profiles: DataFrame, model: KMeansModel) -> DataFrame:
    centroid_table = pa.table(
        {"cluster": range(model.getK()), "centre": model.clusterCenters()}
    )
    centroids = profiles.sparkSession.createDataFrame(centroid_table)
    predictions = model.transform(_with_features(profiles))
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    assigned = predictions.withColumnRenamed("prediction", "cluster").join(
        centroids, "cluster"
    )
    return assigned.withColumn("distance", distance)


def _with_features(profiles: DataFrame) -> DataFrame:
    """Add the profile as a ``features`` vector, which is sparse for departments with few jobs."""
    dense = profiles.withColumn("dense", array_to_vector(col("profile")))
    return (
        VectorAssembler(inputCols=["dense"], outputCol="features")
        .transform(dense)
        .drop("dense")
    )


def _zeros(length: Column) -> Column:
    return array_repeat(lit(0.0), length.cast("int"))


def cluster_departments(
    spark: SparkSession, source: str, clusters: int = 6
) -> DataFrame:
    """Cluster departments by job distribution into peer groups for comparing their hiring."""
    return cluster_profiles(build_job_profiles(open_tables(spark, source)), clusters)
