"""Intermediate tables in the cluster's shared directory, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from muster.store.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark local properties are thread-local and inherited by child threads.
_SCOPE_PROPERTY = "muster.scratchScope"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, cleaned up when its scope or the application ends."""
    scratch_dir = spark.sparkContext.getLocalProperty(
        _SCOPE_PROPERTY
    ) or _session_folder(spark)
    return f"{scratch_dir}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's intermediate tables on exit so long-running jobs do not leak storage."""
    sc = spark.sparkContext
    session_dir = _session_folder(spark)
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with FileSystem(spark, session_dir).folder_for_block(session_dir) as scope_dir:
        sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back.

    This truncates the lineage, avoids recomputation, and gives Spark accurate size statistics. A
    join then broadcasts the data only if it is small, and can otherwise split a skewed key, which
    is not possible when one side comes directly from an aggregation.
    """
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_for_join(
    df: DataFrame, max_broadcast_rows: int = 1_000_000
) -> DataFrame:
    """Materialize a narrow DataFrame, with a broadcast hint if within ``max_broadcast_rows``."""
    saved_df = materialize(df)
    return (
        saved_df.hint("broadcast")
        if saved_df.count() <= max_broadcast_rows
        else saved_df
    )


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each action in this context as soon as the action completes.

    Otherwise they remain until garbage collection, and a chain of ``materialize`` calls needs disk
    space for all its steps at once. The setting is session-wide, so it also affects other threads.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING, "false")
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _session_folder(spark: SparkSession) -> str:
    shared_dir = shared_folder(spark)
    return FileSystem(spark, shared_dir).folder_for_application(shared_dir)
