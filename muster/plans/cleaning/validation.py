"""Validation rules for converting raw text records into typed hires."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when

from muster.functions.cells import (
    MISSING_TOKENS,
    all_missing,
    blank_if_missing,
    is_missing,
)
from muster.functions.numbers import parse_id
from muster.functions.timestamps import parse_strict_timestamp, trim_date
from muster.operators.merge import keep_last
from muster.operators.projection import with_columns_no_pushdown
from muster.schemas import (
    HIRE_CSV_COLUMNS,
    HIRE_COLUMNS,
    HIRE_ID_COLUMNS,
    HIRE_REQUIRED_COLUMNS,
)
from muster.sources.inputs import read_input
from muster.store.tables import upsert_hires, open_working_store

STAGED_QUARANTINE = "staged_quarantine"
REPAIRED_HIRES = "repaired_hires"

ACCEPTED, EMPTY = "accepted", "empty"

# Maps each rejection reason to the typed column that triggers it when null, in evaluation order.
REJECTION_COLUMNS = {
    "bad_datetime": "hire_datetime",
    "bad_id": "id",
    "bad_department_id": "department_id",
    "bad_job_id": "job_id",
}


def normalize_missing_cells(
    df: DataFrame, columns: Sequence[str], tokens: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """Drop rows where all ``columns`` are missing, and replace other missing cells with ``""``."""
    non_empty = df.filter(~all_missing(map(col, columns), tokens))
    return non_empty.withColumns(
        {name: blank_if_missing(col(name), tokens) for name in columns}
    )


def classify_hires(raw_df: DataFrame) -> DataFrame:
    """Add ``typed``, the parsed hire, and ``outcome``: accepted, empty or a rejection reason."""
    outcome = when(all_missing(map(col, HIRE_CSV_COLUMNS)), EMPTY)
    for reason, column in REJECTION_COLUMNS.items():
        outcome = outcome.when(col("typed")[column].isNull(), reason)
    typed = _with_typed_hire(raw_df, col("datetime"))
    return typed.withColumn("outcome", outcome.otherwise(ACCEPTED))


def select_accepted(classified: DataFrame, *extra_columns: str) -> DataFrame:
    """Return accepted rows from ``classify_hires`` as ``extra_columns`` plus the typed columns."""
    return classified.filter(col("outcome") == ACCEPTED).select(
        *extra_columns, "typed.*"
    )


def select_rejected(classified: DataFrame, *extra_columns: str) -> DataFrame:
    """Return rejected rows from ``classify_hires`` with their raw values and ``reason``."""
    reason = col("outcome").alias("reason")
    return classified.filter(is_rejected()).select(
        *extra_columns, *HIRE_CSV_COLUMNS, reason
    )


def is_rejected() -> Column:
    """Check whether a row's ``outcome`` is a rejection reason."""
    return col("outcome").isin(*REJECTION_COLUMNS)


def clear_accepted_cells(classified: DataFrame) -> DataFrame:
    """Null out the raw text columns, which only rejected rows need, to halve the data written."""
    return classified.withColumns(
        {name: when(is_rejected(), col(name)) for name in HIRE_CSV_COLUMNS}
    )


def repair_hires(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return rejected rows that pass after trimming the date and treating a missing job as null."""
    trimmed = trim_date(col("datetime"))
    repair_flags = {
        "date_trimmed": trimmed != col("datetime"),
        "job_missing": is_missing(col("job_id")),
    }
    candidates = raw_df.withColumns(repair_flags).filter(
        col("date_trimmed") | col("job_missing")
    )
    typed = _with_typed_hire(candidates, trimmed).select(
        *extra_columns, "typed.*", *repair_flags
    )
    return typed.dropna(subset=HIRE_REQUIRED_COLUMNS).filter(
        isnotnull("job_id") | col("job_missing")
    )


def _with_typed_hire(raw_df: DataFrame, datetime: Column) -> DataFrame:
    parsed_columns = {f"_{name}": parse_id(col(name)) for name in HIRE_ID_COLUMNS}
    parsed_columns |= {"_hire_datetime": parse_strict_timestamp(datetime)}
    parsed_df = with_columns_no_pushdown(raw_df, **parsed_columns).withColumn(
        "_name", blank_if_missing(col("name"))
    )
    typed = struct(*[col(f"_{name}").alias(name) for name in HIRE_COLUMNS])
    return parsed_df.select(*raw_df.columns, typed.alias("typed"))


def clean_missing_values(
    spark: SparkSession, source: str, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Drop empty staged rows and replace the remaining missing cells with ``""``."""
    staged = read_input(spark, source, "staged_hires")
    return normalize_missing_cells(
        staged.select("row_no", *HIRE_CSV_COLUMNS), HIRE_CSV_COLUMNS, tuple(tokens)
    )


def accept_hires(spark: SparkSession, source: str) -> DataFrame:
    """Return staged rows with a strict-format timestamp and three valid ids as typed hires."""
    return select_accepted(
        classify_hires(read_input(spark, source, "staged_hires")), "row_no"
    )


def quarantine_hires(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Write staged rows that fail validation to a quarantine table, each with its reason."""
    classified = classify_hires(read_input(spark, source, "staged_hires"))
    rejected = select_rejected(classified, "row_no", "file_id")
    with open_working_store(spark, source, store).transaction() as transaction:
        transaction.append_missing(STAGED_QUARANTINE, rejected, ["row_no", "file_id"])
    return transaction.read(STAGED_QUARANTINE)


def repair_rejected_hires(
    spark: SparkSession, source: str, store: str | None = None, apply: bool = False
) -> DataFrame:
    """Repair rows that were rejected only for an untrimmed date or a missing job.

    The rows are saved as a table; ``date_trimmed`` and ``job_missing`` flag the repairs made. With
    ``apply``, the last row per id is also upserted. As with a load, this does not prevent any batch
    row from being merged later.
    """
    repaired = repair_hires(
        read_input(spark, source, "staged_hires"), "row_no", "file_id"
    )
    with open_working_store(spark, source, store).transaction() as transaction:
        saved = transaction.replace(REPAIRED_HIRES, repaired)
        if apply:
            upsert_hires(transaction, keep_last(saved, ["id"], "row_no"))
    return saved.drop("file_id")
