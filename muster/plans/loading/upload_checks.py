"""Validate and inspect uploads without loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from muster.functions.numbers import parse_id
from muster.operators.merge import union_by_name
from muster.operators.ordering import number_rows
from muster.plans.cleaning.validation import normalize_missing_cells
from muster.schemas import DIMENSIONS, HIRES, TABLES, Table
from muster.sources.inputs import read_input
from muster.sources.uploads import (
    OK,
    all_files_ok,
    file_records,
    read_uploaded_cells,
    status_of,
    with_file_statuses,
)
from muster.store.scratch import materialize


def compute_file_statuses(uploads: DataFrame) -> DataFrame:
    """Return one row per file with its ``status``, ``records`` count and ``upload_ok`` flag."""
    file_structs = [
        struct(
            lit(table.name).alias("table_name"),
            status_of(table).alias("status"),
            when(status_of(table) == OK, size(file_records(table)))
            .cast("bigint")
            .alias("records"),
        )
        for table in TABLES
    ]
    statuses = with_file_statuses(uploads)
    return statuses.select(
        "upload_id", inline(array(*file_structs)), all_files_ok().alias("upload_ok")
    )


def find_invalid_id_records(uploads: DataFrame, table: Table) -> DataFrame:
    """Return the non-empty records without a valid id from a dimension's readable files."""
    cells = normalize_missing_cells(
        read_uploaded_cells(uploads, table), table.csv_fields
    )
    return cells.filter(parse_id(col("id")).isNull()).select(
        "upload_id",
        lit(table.name).alias("table_name"),
        "record_no",
        col("id").alias("id_text"),
        col(table.name_column).alias("name"),
    )


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads whose hires file has the same SHA-256 digest as an earlier upload's."""
    departments_digest, jobs_digest, hires_digest = (
        unhex(sha2(table.upload_column, 256)) for table in TABLES
    )
    dimension_digests = struct(
        departments_digest.alias("departments"), jobs_digest.alias("jobs")
    )
    non_empty = uploads.filter(length(HIRES.upload_column) > 0)
    digests = materialize(
        non_empty.select(
            "upload_id", hires_digest.alias("digest"), dimension_digests.alias("others")
        )
    )
    digest_stats = digests.groupBy("digest").agg(
        F.min(struct("upload_id", "others")).alias("first"), count("*").alias("sent")
    )
    matched = digests.join(materialize(digest_stats.filter(col("sent") > 1)), "digest")
    duplicates = matched.filter(col("upload_id") > col("first.upload_id")).select(
        "upload_id",
        col("first.upload_id").alias("first_upload_id"),
        (col("others") == col("first.others")).alias("same_request"),
    )
    numbered = number_rows(duplicates, "repeat_no", ["upload_id"], ["first_upload_id"])
    return numbered.select("upload_id", "first_upload_id", "repeat_no", "same_request")


def check_upload_files(spark: SparkSession, source: str) -> DataFrame:
    """Report the status of all three files in each upload, to diagnose unreadable uploads.

    ``status`` is ``missing``, ``not_utf8``, ``empty``, ``malformed`` or ``ok``. ``records`` is null
    unless the file is ``ok``, and ``upload_ok`` is true only if all three files are.
    """
    return compute_file_statuses(read_input(spark, source, "uploads"))


def scan_upload_files(spark: SparkSession, source: str) -> DataFrame:
    """Parse the readable uploaded hires files into numbered records of raw string columns."""
    return read_uploaded_cells(read_input(spark, source, "uploads"), HIRES).drop(
        "width"
    )


def check_dimension_ids(spark: SparkSession, source: str) -> DataFrame:
    """List uploaded department and job records with an invalid id, any of which fails its file."""
    uploads = read_input(spark, source, "uploads")
    return union_by_name(
        find_invalid_id_records(uploads, table) for table in DIMENSIONS
    )


def repeated_uploads(spark: SparkSession, source: str) -> DataFrame:
    """Detect duplicate hires files, since reloading one overwrites hires with stale values.

    Each duplicate has the ``first_upload_id`` with identical content and a 1-based ``repeat_no``.
    ``same_request`` is true if the other two files are also identical.
    """
    return find_duplicate_uploads(read_input(spark, source, "uploads"))
