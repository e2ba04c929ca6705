"""Upsert and append batches of typed hires to the store."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from muster.operators.merge import (
    equals_stored,
    keep_first,
    union_by_name,
    attach_stored_row,
)
from muster.plans.batches.checks import count_batch_rows, reconcile_with_hires
from muster.plans.batches.rows import (
    is_complete,
    mark_merged,
    plan_merge,
    select_rows_to_merge,
    filter_from_min_seq,
)
from muster.schemas import HIRE_COLUMNS, HIRE_REQUIRED_COLUMNS, HIRE_VALUE_COLUMNS
from muster.session import run_concurrently
from muster.sources.inputs import read_input
from muster.store.scratch import materialize
from muster.store.tables import (
    PENDING_HIRES,
    append_hires,
    compact_pending_hires,
    collect_hire_years,
    ensure_partitioned_by_year,
    read_current_hires,
    signed_changes,
    open_working_store,
    write_upsert,
)
from muster.store.versions import Transaction

INCOMPLETE_ROWS = "incomplete_rows"
ROLLED_BACK_BATCHES = "rolled_back_batches"
UNAPPENDED_BATCHES = "unappended_batches"
HIRE_CHANGES = "hire_changes"

YEAR_EFFECTS = ("inserted", "moved_in", "moved_out", "updated")


class ReconciliationError(RuntimeError):
    """Raised when the hires read back differ from those written. Nothing is committed."""


def quarantine_incomplete_rows(transaction: Transaction, batches: DataFrame) -> None:
    """Append rows with a null required column to a quarantine table, skipping duplicates."""
    transaction.append_missing(
        INCOMPLETE_ROWS, batches.filter(~is_complete()).distinct(), ["seq"]
    )


def merge_batches(transaction: Transaction, batches: DataFrame) -> None:
    """Upsert the latest complete row for each id."""
    mark_merged(
        transaction, write_upsert(transaction, plan_merge(batches, transaction))
    )


def verify_written(transaction: Transaction, expected: DataFrame) -> None:
    """Read the hires back and raise if any ``expected`` row is missing or different."""
    counts = reconcile_with_hires(
        expected, filter_from_min_seq(read_current_hires(transaction), expected)
    ).first()
    if counts.matched != counts.sent:
        raise ReconciliationError(
            f"hires were not stored as written: {counts.asDict()}"
        )


def find_incomplete_batches(batches: DataFrame) -> DataFrame:
    """Return batches with incomplete rows, with the first such ``seq`` and the ``null_columns``."""
    null_columns = [when(bool_or(isnull(name)), name) for name in HIRE_REQUIRED_COLUMNS]
    return (
        batches.filter(~is_complete())
        .groupBy("batch_id")
        .agg(
            F.min("seq").alias("seq"),
            array_compact(array(*null_columns)).alias("null_columns"),
        )
    )


def commit_complete_batches(transaction: Transaction, batches: DataFrame) -> None:
    """Merge the batches that have no incomplete rows, and log the others as rolled back."""
    rolled_back = materialize(find_incomplete_batches(batches))
    transaction.append_missing(ROLLED_BACK_BATCHES, rolled_back, ["batch_id", "seq"])
    merge_batches(transaction, batches.join(rolled_back, "batch_id", "left_anti"))


def append_batches(transaction: Transaction, batches: DataFrame) -> DataFrame:
    """Append the batches that contain only complete rows with new ids, and log the others.

    The log retains batches from earlier runs; a resent batch is re-evaluated.
    """
    first_per_id = keep_first(
        batches.filter(isnotnull("id")).drop("received_at"), ["id"], "seq"
    )
    with_stored = attach_stored_row(
        first_per_id, read_current_hires(transaction).select("id", "seq"), ["id"]
    )
    is_new_id = isnull("stored")
    written_by_earlier_run = col("stored.seq") == col("seq")
    new_rows = materialize(
        with_stored.filter(is_complete() & (is_new_id | written_by_earlier_run))
    )
    new_counts = new_rows.groupBy("batch_id").agg(count("*").alias("new_rows"))
    batch_counts = (
        count_batch_rows(batches)
        .join(new_counts, "batch_id", "left")
        .fillna(0, ["new_rows"])
    )
    ineligible = batch_counts.filter(col("new_rows") < col("row_count")).drop("copies")
    if UNAPPENDED_BATCHES in transaction.tables:
        logged = transaction.read(UNAPPENDED_BATCHES)
        ineligible = union_by_name(
            [
                ineligible,
                logged.join(batch_counts.select("batch_id"), "batch_id", "left_anti"),
            ]
        )
    skipped_batches = transaction.replace(UNAPPENDED_BATCHES, ineligible)
    to_append = new_rows.filter(is_new_id).join(
        skipped_batches, "batch_id", "left_anti"
    )
    appended = append_hires(transaction, to_append)
    mark_merged(transaction, appended)
    return appended


def build_change_feed(merge_plan: DataFrame) -> DataFrame:
    """Return a merge plan's inserts and updates with their old values, excluding no-op updates."""
    return merge_plan.filter(~equals_stored(HIRE_VALUE_COLUMNS)).select(
        *HIRE_COLUMNS,
        when(isnull("stored"), "insert").otherwise("update").alias("action"),
        *[col("stored")[name].alias(f"old_{name}") for name in HIRE_VALUE_COLUMNS],
    )


def merge_by_year_partition(transaction: Transaction, batches: DataFrame) -> DataFrame:
    """Merge batches, rewriting only the changed year partitions, and return per-year metrics."""
    before = read_current_hires(transaction)
    merge_plan = materialize(plan_merge(batches, transaction))
    # No-op updates change no partition, but are marked too so that older, late rows are ignored.
    mark_merged(transaction, merge_plan)
    changes = merge_plan.filter(~equals_stored(HIRE_VALUE_COLUMNS))
    if years := collect_hire_years(signed_changes(changes)):
        transaction.append(PENDING_HIRES, signed_changes(changes))
        compact_pending_hires(transaction, years)
    after = read_current_hires(transaction)

    year = F.year("hire_datetime")
    old_year = F.year("stored.hire_datetime")
    change_type = when(isnull("stored"), "inserted").when(year == old_year, "updated")
    metric_rows = [
        _year_metric_rows(before, year, lit("rows_before")),
        _year_metric_rows(after, year, lit("rows_after")),
        _year_metric_rows(changes, year, change_type.otherwise("moved_in")),
        _year_metric_rows(changes.filter(year != old_year), old_year, lit("moved_out")),
    ]
    metric_names = ("rows_before", "rows_after", *YEAR_EFFECTS)
    counts = [count_if(col("figure") == name).alias(name) for name in metric_names]
    summary = union_by_name(metric_rows).groupBy("hire_year").agg(*counts)
    return summary.withColumn("rewritten", greatest(*YEAR_EFFECTS) > 0)


def _year_metric_rows(df: DataFrame, year: Column, metric: Column) -> DataFrame:
    return df.select(year.alias("hire_year"), metric.alias("figure"))


def upsert_hire_batches(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Upsert all batches into the hires and return the updated table.

    For each id, the complete row with the highest ``seq`` is inserted or replaces the whole hire.
    Incomplete rows are quarantined. Nothing is committed until the written table has been read back
    and reconciled with the input rows selected for the merge.
    """
    batches = read_input(spark, source, "hire_batches")
    with open_working_store(spark, source, store).transaction() as transaction:
        rows_to_merge = select_rows_to_merge(batches, transaction)
        steps = quarantine_incomplete_rows, merge_batches
        run_concurrently(spark, [partial(step, transaction, batches) for step in steps])
        verify_written(transaction, rows_to_merge)
    return read_current_hires(transaction).select(*HIRE_COLUMNS)


def commit_batches_atomically(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Merge each batch atomically: a single incomplete row rolls back its whole batch.

    Returns the updated hires, each with the id of the batch that wrote it.
    """
    with open_working_store(spark, source, store).transaction() as transaction:
        commit_complete_batches(transaction, read_input(spark, source, "hire_batches"))
    return read_current_hires(transaction).select(*HIRE_COLUMNS, "batch_id")


def append_new_batches(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Append insert-only batches as new files, avoiding the cost of a rewrite.

    A batch qualifies if each row is complete and its id is neither stored nor sent earlier. The
    others are logged and need ``upsert_hire_batches``. Returns the rows that this run appended.
    """
    with open_working_store(spark, source, store).transaction() as transaction:
        appended = append_batches(
            transaction, read_input(spark, source, "hire_batches")
        )
    return appended.select(*HIRE_COLUMNS, "batch_id")


def upsert_change_feed(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Write a change feed of the hires a merge would insert or update, with old and new values."""
    with open_working_store(spark, source, store).transaction() as transaction:
        merge_plan = plan_merge(read_input(spark, source, "hire_batches"), transaction)
        return transaction.replace(HIRE_CHANGES, build_change_feed(merge_plan))


def rewrite_changed_years(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Merge the batches without rewriting unaffected hire-year partitions.

    A year is ``rewritten`` if any of its hires is inserted, updated, moved in or moved out. Returns
    those four counts for each year, with its row count before and after.
    """
    working_store = open_working_store(spark, source, store)
    with working_store.transaction() as transaction:
        ensure_partitioned_by_year(transaction)
    with working_store.transaction() as transaction:
        return merge_by_year_partition(
            transaction, read_input(spark, source, "hire_batches")
        )
