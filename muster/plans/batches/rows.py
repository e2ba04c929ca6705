"""Completeness, deduplication and last-write-wins rules shared by all batch jobs."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, row_number

from muster.operators.merge import keep_last
from muster.schemas import HIRES, HIRE_REQUIRED_COLUMNS
from muster.store.tables import plan_upsert
from muster.store.versions import Snapshot, Transaction

# Log of the id and seq of every merged batch row. Loads, compactions and reports do not modify it.
MERGED_ROWS = "merged_rows"


def is_complete() -> Column:
    """Check that all required columns are non-null. Incomplete rows are never merged."""
    return reduce(operator.and_, map(isnotnull, HIRE_REQUIRED_COLUMNS))


def drop_redelivered_rows(
    batches: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to one row per ``seq``. Rows that share a ``seq`` are identical redeliveries.

    With ``partition_by``, the result is also partitioned and sorted by those columns, so grouping
    by them needs no further shuffle or sort. Each such group must fit in one task.
    """
    if not partition_by:
        return batches.distinct()
    other_columns = [name for name in batches.columns if name not in partition_by]
    # A window shares its sort with the downstream grouping; distinct() would add two hash tables.
    dedup_window = Window.partitionBy(*partition_by, *other_columns).orderBy("seq")
    numbered = batches.repartition(*partition_by).withColumn(
        "_copy", row_number().over(dedup_window)
    )
    return numbered.filter(col("_copy") == 1).drop("_copy")


def filter_from_min_seq(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter ``table`` to records whose ``seq`` is at least the minimum ``seq`` in ``rows``.

    The predicate is pushed down to the Parquet scan, so files with only lower ``seq`` are skipped.
    """
    return table.filter(col("seq") >= rows.agg(F.min("seq")).scalar())


def select_rows_to_merge(batches: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the complete row with the highest ``seq`` for each id.

    A row is excluded if it, or a later row for its id, has already been merged, so batches can
    safely arrive late, out of order or more than once.
    """
    latest_rows = keep_last(
        batches.filter(is_complete()).select(HIRES.schema.names), ["id"], "seq"
    )
    if MERGED_ROWS not in snapshot.tables:
        return latest_rows
    merged = filter_from_min_seq(snapshot.read(MERGED_ROWS), batches).toDF(
        "merged_id", "merged_seq"
    )
    is_stale = (col("id") == col("merged_id")) & (col("seq") <= col("merged_seq"))
    return latest_rows.join(merged, is_stale, "left_anti")


def plan_merge(batches: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Join each row from ``select_rows_to_merge`` to the ``stored`` hire it replaces, if any."""
    return plan_upsert(snapshot, select_rows_to_merge(batches, snapshot))


def mark_merged(transaction: Transaction, rows: DataFrame) -> None:
    """Record batch rows as merged, so duplicates and older rows for the same ids are ignored."""
    transaction.append(MERGED_ROWS, rows.select("id", "seq"))
