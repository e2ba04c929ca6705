"""Primary key, unique name, not-null and name length checks, none of which Parquet enforces."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from muster.functions.cells import blank_if_missing
from muster.functions.numbers import parse_id
from muster.operators.merge import union_by_name
from muster.operators.unique_names import shared_names
from muster.plans.batches.rows import drop_redelivered_rows
from muster.schemas import (
    DEPARTMENTS,
    DIMENSIONS,
    HIRES,
    HIRE_COLUMNS,
    HIRE_REQUIRED_COLUMNS,
    JOBS,
    MAX_NAME_LENGTH,
    Table,
)
from muster.sources.inputs import read_input
from muster.sources.uploads import read_uploaded_cells
from muster.store.scratch import materialize
from muster.store.tables import open_tables
from muster.store.versions import Store


def find_duplicate_ids(hires: DataFrame, batches: DataFrame) -> DataFrame:
    """Return ids duplicated across hires and batches, with distinct row counts in ``variants``."""
    incoming = drop_redelivered_rows(batches.filter(isnotnull("id")))
    stored = hires.join(batches.select("id").distinct(), "id", "left_semi")
    variants = (
        union_by_name([incoming, stored])
        .groupBy(*HIRE_COLUMNS)
        .agg(
            bool_or(isnull("seq")).alias("is_stored"), count("seq").alias("batch_rows")
        )
    )
    id_counts = variants.groupBy("id").agg(
        bool_or("is_stored").alias("is_stored"),
        F.sum("batch_rows").alias("batch_rows"),
        count("*").alias("variants"),
    )
    return id_counts.filter(col("is_stored") | (col("batch_rows") > 1))


def collect_name_id_pairs(
    table: Table, stored: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Return each distinct stored or uploaded (``name``, ``id``) pair and its first upload."""
    uploaded = read_uploaded_cells(uploads, table).select(
        parse_id(col("id")).alias("id"),
        blank_if_missing(col(table.name_column)).alias("name"),
        "upload_id",
    )
    pairs = union_by_name([uploaded.filter(isnotnull("id")), stored.toDF("id", "name")])
    return pairs.groupBy(lit(table.name).alias("table_name"), "name", "id").agg(
        bool_or(isnull("upload_id")).alias("is_stored"),
        F.min("upload_id").alias("first_upload_id"),
    )


def find_rule_violations(
    df: DataFrame,
    table_name: str,
    key: str,
    name_column: str,
    required: Sequence[str] = (),
) -> DataFrame:
    """Return one row per null in a ``required`` column and per name over the length limit."""

    def build_violation(column: str, rule: str, length: Column) -> Column:
        return struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            length.alias("value_length"),
        )

    length = F.length(name_column)
    checks = [
        (length > MAX_NAME_LENGTH, build_violation(name_column, "too_long", length))
    ]
    checks += [
        (isnull(c), build_violation(c, "required", lit(None).cast("int")))
        for c in required
    ]
    invalid_rows = df.filter(greatest(lit(False), *[failed for failed, _ in checks]))
    violations = array_compact(
        array(*[when(failed, details) for failed, details in checks])
    )
    return invalid_rows.select(
        lit(table_name).alias("table_name"),
        col(key).alias("row_key"),
        inline(violations),
    )


def duplicate_hire_ids(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return the duplicate ids that would make a plain insert of the batches fail.

    The stored row counts as an occurrence, in addition to the ``batch_rows``. If ``variants``
    is 1, the rows are identical and the duplicate is harmless.
    """
    return find_duplicate_ids(
        open_tables(spark, store or source).hires,
        read_input(spark, source, "hire_batches"),
    )


def dimension_name_clashes(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return unique name conflicts: one row per id for each name used by more than one id.

    Checks the stored tables and all readable uploaded files, whether or not they were loaded.
    ``is_stored`` marks the id that currently has the name, and ``first_upload_id`` is the first
    upload that contained the pair.
    """
    snapshot = Store(spark, store or source).snapshot()
    uploads = read_input(spark, source, "uploads")
    pairs = materialize(
        union_by_name(
            collect_name_id_pairs(table, snapshot.read(table.name), uploads)
            for table in DIMENSIONS
        )
    )
    conflicting_names = materialize(shared_names(pairs, "table_name"))
    return pairs.join(conflicting_names, ["table_name", "name"], "left_semi")


def column_rule_violations(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Validate required columns and name lengths in the batches and the three stored tables.

    Each violation has a ``rule`` (``required`` or ``too_long``) and a ``row_key``, which is the
    ``seq`` of a batch row or the id of a stored row.
    """
    tables = open_tables(spark, store or source)
    batches = read_input(spark, source, "hire_batches")
    return union_by_name(
        [
            find_rule_violations(
                batches, "hire_batches", "seq", "name", HIRE_REQUIRED_COLUMNS
            ).distinct(),
            find_rule_violations(tables.hires, HIRES.name, "id", HIRES.name_column),
            find_rule_violations(
                tables.departments, DEPARTMENTS.name, "id", DEPARTMENTS.name_column
            ),
            find_rule_violations(tables.jobs, JOBS.name, "id", JOBS.name_column),
        ]
    )
