"""Readers for uploads that arrive in a landing folder as plain CSV files.

An upload is a folder named after its ``upload_id``, containing ``departments.csv``, ``jobs.csv``
and ``hired_employees.csv``. The producer moves a ``FINISHED`` marker file into it last. The marker
can have any content but must not be empty, because Spark's file source skips empty files.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    pmod,
    split,
    substring_index,
    when,
    xxhash64,
)

from muster.operators.merge import union_by_name
from muster.schemas import TABLES
from muster.sources.inputs import NO_AGE_LIMIT
from muster.store.scratch import materialize

MARKER_FILE = "FINISHED"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_UPLOAD_COLUMN_BY_FILE = {f"{table.name}.csv": table.upload_column for table in TABLES}

_LISTING_JOB_SETTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"

# A task emits an Arrow batch once its buffered files reach this total size.
_BATCH_BYTES = 2**22

# Approximate number of folders passed to Spark's reader in one call.
_MAX_PATHS_PER_READ = 50_000


@contextmanager
def without_listing_jobs(spark: SparkSession) -> Iterator[None]:
    """Temporarily list paths on the driver instead of in a Spark job with one task per path.

    A reader has already accessed each path before it starts a listing job, and each task sends
    several kilobytes back. The setting is session-wide, so it also affects other threads.
    """
    previous_threshold = spark.conf.get(_LISTING_JOB_SETTING)
    spark.conf.set(_LISTING_JOB_SETTING, str(2**31 - 1))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_JOB_SETTING, previous_threshold)


def stream_finished_folders(
    spark: SparkSession, landing: str, max_uploads: int
) -> DataFrame:
    """Stream each finished upload's ``marker`` and ``landed_at``, up to ``max_uploads`` per batch.

    Define and run the stream inside ``without_listing_jobs``.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_uploads, maxFileAge=NO_AGE_LIMIT
    )
    marker_files = reader.load(
        f"{landing}/*/{MARKER_FILE}", "binaryFile", _BINARY_FILE_SCHEMA
    )
    path = col("_metadata.file_path")
    markers = marker_files.select(
        path.alias("marker"), col("modificationTime").alias("landed_at")
    )
    return _coalesce_to_cores(markers.filter(_upload_id(col("marker")).isNotNull()))


def read_finished_uploads(markers: DataFrame) -> DataFrame:
    """Read the uploads for the given markers, with each file's bytes, or null if it is missing.

    On a mounted file system, executors list and read the files directly. Other file systems
    require Spark's reader, so the file paths pass through the driver in chunks.
    """
    is_mounted = markers.filter(~col("marker").startswith("file:")).isEmpty()
    files = _read_in_tasks(markers) if is_mounted else _read_by_path(markers)
    base_name = substring_index("path", "/", -1)
    content_columns = [
        F.max(when(base_name == file_name, col("content"))).alias(column)
        for file_name, column in _UPLOAD_COLUMN_BY_FILE.items()
    ]
    marker_files = markers.withColumnRenamed("marker", "path")
    all_files = files.unionByName(marker_files, allowMissingColumns=True)
    uploads = all_files.groupBy(_upload_id(col("path")).alias("upload_id"))
    return uploads.agg(F.max("landed_at").alias("landed_at"), *content_columns)


def _read_in_tasks(markers: DataFrame) -> DataFrame:
    """Read the ``path`` and ``content`` of each marker's upload files on a mounted file system."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, buffered_bytes = [], 0
        for marker in (uri for batch in batches for uri in batch["marker"].to_pylist()):
            # Listing raises if the folder is unreachable, so that is not mistaken for missing files.
            for path in Path(unquote(urlsplit(marker).path)).parent.iterdir():
                if path.name in _UPLOAD_COLUMN_BY_FILE and path.is_file():
                    files.append({"path": str(path), "content": path.read_bytes()})
                    buffered_bytes += sum(map(len, files[-1].values()))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(files)
                files, buffered_bytes = [], 0
        if files:
            yield pa.RecordBatch.from_pylist(files)

    num_partitions = markers.sparkSession.sparkContext.defaultParallelism
    marker_paths = markers.select("marker").repartition(num_partitions, "marker")
    return marker_paths.mapInArrow(read_files, "path string, content binary")


def _read_by_path(markers: DataFrame) -> DataFrame:
    """Read upload files on any file system, with an extra empty ``content`` row for each file."""
    num_chunks = math.ceil(markers.count() / _MAX_PATHS_PER_READ)
    chunk_id = pmod(xxhash64("marker"), num_chunks)
    return union_by_name(
        materialize(_read_chunk(markers.filter(chunk_id == n)))
        for n in range(num_chunks)
    )


def _read_chunk(markers: DataFrame) -> DataFrame:
    spark = markers.sparkSession
    folders = [
        unquote(row.marker).removesuffix(MARKER_FILE) for row in markers.collect()
    ]
    reader = spark.read.options(
        pathGlobFilter=f"{{{','.join(_UPLOAD_COLUMN_BY_FILE)}}}"
    )
    with without_listing_jobs(spark):
        files = reader.load(folders, "binaryFile", _BINARY_FILE_SCHEMA)

    # An empty file is listed but produces no row, and must not be mistaken for a missing file.
    listed_files = spark.createDataFrame(
        pa.table({"path": pa.array(files.inputFiles(), pa.string())})
    )
    non_empty_files = _coalesce_to_cores(files.select("path", "content"))
    return non_empty_files.union(listed_files.withColumn("content", lit(b"")))


def _coalesce_to_cores(files: DataFrame) -> DataFrame:
    """Coalesce to the default parallelism to avoid one task per 32 files, however small."""
    return files.coalesce(files.sparkSession.sparkContext.defaultParallelism)


def _upload_id(path: Column) -> Column:
    return element_at(split(path, "/"), -2).try_cast("bigint")
