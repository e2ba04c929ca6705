"""Pre-write batch validation, deduplication and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, when

from muster.functions import csv
from muster.operators.merge import (
    equals_stored,
    keep_last,
    union_by_name,
    attach_stored_row,
)
from muster.operators.ordering import find_hot_keys, number_rows, page_number
from muster.plans.batches.rows import is_complete, drop_redelivered_rows
from muster.plans.loading.records import resolve_delivery
from muster.schemas import HIRE_COLUMNS, HIRE_VALUE_COLUMNS, MAX_BATCH_ROWS
from muster.sources.csv_files import read_records
from muster.sources.inputs import read_input
from muster.store.tables import open_tables


def deduplicate_within_batches(batches_df: DataFrame) -> DataFrame:
    """Return the last complete row per batch and id, with a count of the rows it ``superseded``.

    Redelivered duplicates share a batch and id, so one shuffle on those keys both drops them and
    finds the last row. Rows with a hot key are instead spread across all tasks and pre-aggregated.
    """
    keys = ["batch_id", "id"]
    complete_df = batches_df.filter(is_complete()).select(
        "batch_id", *HIRE_COLUMNS, "seq"
    )
    hot_keys_df = find_hot_keys(batches_df.withColumn("key", struct(*keys)), "key")
    if hot_keys_df is None:
        deduped_dfs = [drop_redelivered_rows(complete_df, partition_by=keys)]
    else:
        is_hot = struct(*keys) == col("key")
        deduped_dfs = [
            drop_redelivered_rows(
                complete_df.join(hot_keys_df, is_hot, "left_anti"), partition_by=keys
            ),
            drop_redelivered_rows(complete_df.join(hot_keys_df, is_hot, "left_semi")),
        ]
    return union_by_name(
        keep_last(df, keys, "seq", superseded=count("*") - 1) for df in deduped_dfs
    )


def count_batch_rows(batches_df: DataFrame) -> DataFrame:
    """Return each batch's distinct ``row_count`` and its number of redelivered ``copies``."""
    delivery_counts_df = batches_df.groupBy("batch_id", "seq").count()
    return delivery_counts_df.groupBy("batch_id").agg(
        count("*").alias("row_count"), F.sum(col("count") - 1).alias("copies")
    )


def assign_batches(lines_df: DataFrame, batch_size: int) -> DataFrame:
    """Assign each non-blank line a ``batch_no`` and a ``position`` within that batch."""
    numbered_df = number_rows(
        lines_df.filter(~csv.is_blank(col("line"))), "number", ["line_no"]
    )
    row_number = col("number")
    return numbered_df.select(
        *lines_df.columns,
        page_number(row_number, batch_size).alias("batch_no"),
        ((row_number - 1) % batch_size + 1).cast("int").alias("position"),
    )


def reconcile_with_hires(df: DataFrame, hires_df: DataFrame, *keys: str) -> DataFrame:
    """Compare rows with ``hires_df`` and count them by reconciliation state, grouped by ``keys``."""
    state = (
        when(~is_complete(), "incomplete")
        .when(isnull("stored"), "missing")
        .when(equals_stored(HIRE_VALUE_COLUMNS), "matched")
        .otherwise("different")
    )
    compared_df = attach_stored_row(
        df, hires_df.select(*HIRE_COLUMNS), ["id"]
    ).withColumn("state", state)
    states = ("incomplete", "missing", "matched", "different")
    return compared_df.groupBy(*keys).agg(
        count("*").alias("sent"),
        *[count_if(col("state") == s).alias(s) for s in states],
    )


def keep_last_in_batch(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate each batch to one row per id so that it is safe to write.

    Keeps the complete row with the greatest ``seq``. ``superseded`` counts the rows it replaces,
    excluding redelivered duplicates.
    """
    return deduplicate_within_batches(read_input(spark, source, "hire_batches"))


def check_batch_sizes(
    spark: SparkSession, source: str, max_rows: int = MAX_BATCH_ROWS
) -> DataFrame:
    """Check whether each batch is within the row limit. Redelivered rows are counted once."""
    sizes_df = count_batch_rows(read_input(spark, source, "hire_batches"))
    return sizes_df.withColumn("accepted", col("row_count") <= max_rows)


def split_into_batches(
    spark: SparkSession, source: str, batch_size: int = MAX_BATCH_ROWS
) -> DataFrame:
    """Assign the lines of a delivery's hires file to batches of ``batch_size``.

    Line order is preserved, blank lines are dropped, and only the last batch can be smaller.
    """
    return assign_batches(
        read_records(spark, resolve_delivery(spark, source).hires), batch_size
    )


def reconcile_batches(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Reconcile each batch against the store without applying it.

    Each row in ``sent`` is counted once, as ``incomplete``, ``missing`` (its id is not in the
    store), ``matched`` or ``different``.
    """
    deduped_df = drop_redelivered_rows(
        read_input(spark, source, "hire_batches").drop("received_at")
    )
    return reconcile_with_hires(
        deduped_df, open_tables(spark, store or source).hires, "batch_id"
    )
