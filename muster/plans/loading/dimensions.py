"""Upsert the department and job dimensions from their files, enforcing unique names."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from muster.operators.merge import union_by_name, upsert_last
from muster.operators.unique_names import shared_names
from muster.plans.cleaning.validation import select_accepted
from muster.plans.loading.records import (
    BAD_ID,
    ValidatedFile,
    validate_files,
    resolve_delivery,
)
from muster.schemas import DIMENSIONS
from muster.session import run_concurrently
from muster.store.tables import open_working_store
from muster.store.versions import Snapshot, Transaction


def preview_dimension_upsert(snapshot: Snapshot, file: ValidatedFile) -> DataFrame:
    """Return the dimension with the file's last record per id upserted, without writing it."""
    records = select_accepted(file.lines, "line_no")
    return upsert_last(snapshot.read(file.table.name), records, ["id"], "line_no")


def find_rejection_reason(
    snapshot: Snapshot, file: ValidatedFile
) -> tuple[str, str] | None:
    """Return the rejection status and message for a readable dimension file, or None if valid.

    Uniqueness is checked on the merged table, so a file may swap two names.
    """
    table_name = file.table.name
    if BAD_ID in file.counts:
        return BAD_ID, f"{table_name}: line {file.first_lines[BAD_ID]} has no valid id"
    merged = preview_dimension_upsert(snapshot, file).toDF("id", "name")
    duplicate_name = shared_names(merged).agg(F.min("name")).first()[0]
    return (
        None
        if duplicate_name is None
        else ("name_clash", f"{table_name}: several ids are named {duplicate_name!r}")
    )


def update_dimension(transaction: Transaction, file: ValidatedFile) -> DataFrame:
    """Upsert a department or job file unless it is rejected, and return the ``action`` per id."""
    before = after = transaction.read(file.table.name)
    if file.defect or find_rejection_reason(transaction, file):
        action = lit("refused")
    else:
        after = transaction.replace(
            file.table.name, preview_dimension_upsert(transaction, file)
        )
        action = (
            when(isnull("old_name"), "inserted")
            .when(col("name") != col("old_name"), "renamed")
            .otherwise("unchanged")
        )
    names = after.toDF("id", "name").join(before.toDF("id", "old_name"), "id", "left")
    return names.select(
        lit(file.table.name).alias("table_name"), "*", action.alias("action")
    )


def upsert_dimensions(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Load only the department and job files of a delivery, independently of each other.

    Returns every id in both tables with its old and new name. ``action`` is ``inserted``,
    ``renamed`` or ``unchanged``, or ``refused`` for all rows of a table whose file was rejected.
    """
    files = validate_files(spark, resolve_delivery(spark, source), DIMENSIONS)
    with open_working_store(spark, source, store).transaction() as transaction:
        updates = [partial(update_dimension, transaction, file) for file in files]
        return union_by_name(run_concurrently(spark, updates))
