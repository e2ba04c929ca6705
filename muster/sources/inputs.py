"""Batch and streaming readers for Parquet inputs, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from muster.schemas import INPUT_SCHEMAS
from muster.store.files import FileSystem

# By default, a file stream skips files more than a week older than the newest one it has seen.
NO_AGE_LIMIT = "36500d"


def input_path(source: str, name: str) -> str:
    """Return the path of an input in a source folder: a Parquet file or a folder of them."""
    return f"{source}/{name}.parquet"


def read_input(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the input ``name`` from a source folder."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(source, name))


def stream_input(
    spark: SparkSession, landing: str, name: str, max_batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Stream Parquet files from a landing folder, using the schema of input ``name``.

    Producers must move complete files into the folder. A backlog is read in micro-batches of about
    ``max_batch_bytes``. If ``landing`` is a single file, the stream contains only that file.
    """
    if FileSystem(spark, landing).is_file(landing):
        folder, _, file_name = landing.rpartition("/")
        landing = f"{folder or '.'}/{{{file_name}}}"
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.option("maxFileAge", NO_AGE_LIMIT).parquet(landing)
