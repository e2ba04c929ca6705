"""Compare how Muster and a legacy loader that infers column types handle uploaded hires.

Muster parses each cell independently. A DataFrame reader such as pandas infers one type per column
and file instead, so a cell's parsed value depends on the other rows:

* One non-numeric value makes an id column a string, and ``12.0`` then no longer parses as an id.
* One null or fractional value makes it floating point, and ids above 2^53 lose precision.
* A name column of only numbers or booleans is coerced, so ``007`` is stored as ``7``.
* The file fails if its first record has the wrong field count or a later record has extra fields.
* The file also fails on an infinite id, or an id that overflows 64 bits in an otherwise valid hire.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from muster.functions.cells import is_missing
from muster.functions.guessed_types import (
    coerce_to_integer,
    coerce_to_text,
    infer_cell_type,
    infer_column_type,
)
from muster.operators.projection import with_columns_no_pushdown
from muster.plans.cleaning.validation import ACCEPTED, classify_hires
from muster.schemas import HIRES, HIRE_CSV_COLUMNS, HIRE_ID_COLUMNS
from muster.sources.inputs import read_input
from muster.sources.uploads import read_uploaded_cells
from muster.store.scratch import materialize

_INFERRED_COLUMNS = ("id", "name", "department_id", "job_id")


def find_type_inference_differences(cells: DataFrame) -> DataFrame:
    """Return the uploaded hire records that the two loaders handle differently, with both results."""
    missing_as_null = {
        name: when(~is_missing(col(name)), col(name)) for name in _INFERRED_COLUMNS
    }
    records = materialize(
        classify_hires(cells).withColumns(missing_as_null).drop("datetime")
    )
    with_schema = records.join(materialize(_infer_file_schemas(records)), "upload_id")
    overflowing = materialize(
        _find_overflowing_uploads(with_schema).withColumn("overflow", lit(True))
    )
    parsed = _with_parsed_ids(with_schema.join(overflowing, "upload_id", "left"))

    failure = when(col("bad_width"), "record_width").when(
        col("overflow"), "id_overflow"
    )
    legacy_values = {name: col(f"read_{name}.value") for name in HIRE_ID_COLUMNS}
    legacy_values["name"] = coerce_to_text(col("name"), col("type_name"))
    legacy_row = struct(
        *[legacy_values[name].alias(name) for name in _INFERRED_COLUMNS]
    )
    compared = with_columns_no_pushdown(
        parsed.withColumn("failure", failure),
        ours=when(col("outcome") == ACCEPTED, col("typed").dropFields("hire_datetime")),
        legacy=when(isnull("failure") & _is_convertible(*HIRE_ID_COLUMNS), legacy_row),
    )
    return _describe_differences(compared.where(~col("ours").eqNullSafe(col("legacy"))))


def _infer_file_schemas(records: DataFrame) -> DataFrame:
    """Infer each upload's column types and flag uploads with an invalid field count."""
    width = col("width")
    expected_width = len(HIRE_CSV_COLUMNS)
    record_no = col("record_no")
    has_bad_width = (width > expected_width) | (
        (record_no == 1) & (width < expected_width)
    )
    cell_types = records.withColumns(
        {name: infer_cell_type(col(name)) for name in _INFERRED_COLUMNS}
    )
    return cell_types.groupBy("upload_id").agg(
        bool_or(has_bad_width).alias("bad_width"),
        *[
            infer_column_type(col(name), record_no).alias(f"type_{name}")
            for name in _INFERRED_COLUMNS
        ],
    )


def _with_parsed_ids(records: DataFrame) -> DataFrame:
    parsed_ids = {
        f"read_{name}": coerce_to_integer(col(name), col(f"type_{name}"))
        for name in HIRE_ID_COLUMNS
    }
    return with_columns_no_pushdown(records, **parsed_ids)


def _is_convertible(*columns: str) -> Column:
    """Check that the timestamp and then the given ids convert. The first failure skips the hire."""
    condition = isnotnull("typed.hire_datetime")
    for name in columns:
        condition &= col(f"read_{name}.converts")
    return condition


def _find_overflowing_uploads(records: DataFrame) -> DataFrame:
    """Find uploads that fail on a 64-bit id overflow, skipping records with all ids within ±2^62."""
    in_safe_range = [
        col("typed")[name].between(-(2**62), 2**62).eqNullSafe(True)
        for name in HIRE_ID_COLUMNS
    ]
    too_large = [isnull(f"read_{name}.value") for name in HIRE_ID_COLUMNS]
    has_overflow = _is_convertible(*HIRE_ID_COLUMNS) & greatest(*too_large)
    for index, name in enumerate(HIRE_ID_COLUMNS):
        has_overflow |= _is_convertible(*HIRE_ID_COLUMNS[:index]) & col(
            f"read_{name}.infinite"
        )
    candidates = _with_parsed_ids(records.where(~least(*in_safe_range)))
    return candidates.where(has_overflow).select("upload_id").distinct()


def _describe_differences(mismatches: DataFrame) -> DataFrame:
    muster_row = col("ours")
    legacy_row = col("legacy")
    failure = col("failure")
    difference = (
        when(failure.isNotNull(), "file_refused")
        .when(legacy_row.isNull(), "skipped")
        .when(muster_row.isNull(), "not_skipped")
        .otherwise("stored_differently")
    )
    cause = (
        when(failure.isNotNull(), failure)
        .when(legacy_row.isNull(), "text_id_column")
        .when(muster_row.isNull(), "lenient_id_reading")
        .when(muster_row["name"] != legacy_row["name"], "converted_name_column")
        .otherwise("floating_id_column")
    )
    return mismatches.select(
        "upload_id",
        "record_no",
        difference.alias("difference"),
        cause.alias("cause"),
        *[muster_row[name].alias(name) for name in _INFERRED_COLUMNS],
        *[legacy_row[name].alias(f"legacy_{name}") for name in _INFERRED_COLUMNS],
    )


def legacy_loader_parity(spark: SparkSession, source: str) -> DataFrame:
    """List the uploaded hires that a type-inferring loader would store differently or skip.

    Run this before migrating from such a loader. Each readable hires file is checked independently.
    """
    return find_type_inference_differences(
        read_uploaded_cells(read_input(spark, source, "uploads"), HIRES)
    )
