"""Read and validate the three CSV files of a delivery, classifying each line."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from muster.functions import csv
from muster.functions.cells import all_missing, blank_if_missing
from muster.functions.numbers import parse_id
from muster.operators.merge import (
    equals_stored,
    keep_last,
    union_by_name,
    attach_stored_row,
)
from muster.operators.projection import with_columns_no_pushdown
from muster.plans.cleaning.validation import (
    ACCEPTED,
    EMPTY,
    select_accepted,
    classify_hires,
    is_rejected,
    clear_accepted_cells,
)
from muster.schemas import HIRES, HIRE_VALUE_COLUMNS, TABLES, Table
from muster.session import run_concurrently
from muster.sources.csv_files import read_records, split_cells
from muster.sources.inputs import input_path
from muster.store.files import FileSystem
from muster.store.scratch import materialize
from muster.store.tables import open_tables

BLANK = "blank"
MALFORMED = "malformed"
NOT_UTF8 = "not_utf8"
BAD_ID = "bad_id"


class Delivery(NamedTuple):
    """Paths of the three headerless CSV files, in load order."""

    departments: str
    jobs: str
    hires: str


@dataclass(frozen=True)
class ValidatedFile:
    """A file's classified lines, with the line count and first line number per outcome."""

    table: Table
    lines: DataFrame | None
    counts: dict[str, int]
    first_lines: dict[str, int]

    def count(self, *outcomes: str) -> int:
        """Return the number of lines with any of the given outcomes."""
        return sum(self.counts.get(outcome, 0) for outcome in outcomes)

    @property
    def records(self) -> int:
        """The number of non-blank lines."""
        return self.count(*self.counts) - self.count(BLANK)

    @property
    def defect(self) -> str | None:
        """The file-level validation error message, or None if the file is readable."""
        if self.lines is None:
            return f"{self.table.name}: the file is missing"
        for outcome, message in [
            (NOT_UTF8, "is not UTF-8"),
            (MALFORMED, "is malformed"),
        ]:
            if outcome in self.counts:
                return f"{self.table.name}: line {self.first_lines[outcome]} {message}"
        return None if self.records else f"{self.table.name}: the file has no records"


def resolve_delivery(spark: SparkSession, source: str) -> Delivery:
    """Resolve a delivery's paths: ``<table>.csv`` files if any exist, else raw line tables."""
    fs = FileSystem(spark, source)
    csv_delivery = Delivery(*[f"{source}/{table.name}.csv" for table in TABLES])
    if any(map(fs.exists, csv_delivery)):
        return csv_delivery
    return Delivery(
        *[
            input_path(source, f"{entity}_lines")
            for entity in ("department", "job", "hire")
        ]
    )


def validate_files(
    spark: SparkSession, delivery: Delivery, tables: Sequence[Table] = TABLES
) -> list[ValidatedFile]:
    """Read, classify and materialize each file, so later file changes do not affect the load."""
    paths = dict(zip(TABLES, delivery))
    return run_concurrently(
        spark, [partial(_validate_file, spark, table, paths[table]) for table in tables]
    )


def classify_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse each line into cells and add its ``typed`` row and validation ``outcome``."""
    line = col("line")
    line_outcome = when(line.isNull(), NOT_UTF8).when(csv.is_blank(line), BLANK)
    cells = split_cells(lines.withColumn("no_record", line_outcome), table.csv_fields)
    classified = (
        classify_hires(cells) if table is HIRES else _classify_dimension(cells, table)
    )
    outcome = coalesce("no_record", when(col("malformed"), MALFORMED), "outcome")
    return classified.withColumn("outcome", outcome).drop("no_record", "malformed")


def get_latest_records(classified: DataFrame, table: Table) -> DataFrame:
    """Return the last accepted record for each id, conformed to the table schema."""
    return keep_last(select_accepted(classified, "line_no"), ["id"], "line_no").to(
        table.schema
    )


def preview_load(lines: DataFrame, hires: DataFrame) -> DataFrame:
    """Return the ``outcome`` each line would have if the file were upserted into ``hires``."""
    classified = materialize(
        classify_lines(lines, HIRES).select("line_no", "outcome", "typed")
    )
    outcome = col("outcome")
    skipped = classified.filter(outcome != ACCEPTED).select(
        "line_no", when(is_rejected(), "rejected").otherwise(outcome).alias("outcome")
    )

    accepted = select_accepted(classified, "line_no")
    id_stats = accepted.groupBy("id").agg(
        F.max("line_no").alias("winning_line_no"), F.count("*").alias("n")
    )
    duplicate_ids = materialize(id_stats.filter(col("n") > 1).drop("n"))
    superseded = accepted.join(duplicate_ids, "id").filter(
        col("line_no") < col("winning_line_no")
    )

    action = when(isnull("stored"), "insert").when(
        equals_stored(HIRE_VALUE_COLUMNS), "unchanged"
    )
    latest = attach_stored_row(keep_last(accepted, ["id"], "line_no"), hires, ["id"])
    return union_by_name(
        [
            skipped,
            latest.select("line_no", action.otherwise("update").alias("outcome"), "id"),
            superseded.select(
                "line_no", lit("superseded").alias("outcome"), *duplicate_ids.columns
            ),
        ]
    )


def _validate_file(spark: SparkSession, table: Table, path: str) -> ValidatedFile:
    if not FileSystem(spark, path).exists(path):
        return ValidatedFile(table, None, {}, {})
    classified = classify_lines(read_records(spark, path), table)
    lines = materialize(
        clear_accepted_cells(classified) if table is HIRES else classified
    )
    stats = lines.groupBy("outcome").agg(F.count("*"), F.min("line_no")).collect()
    counts = {outcome: count for outcome, count, _ in stats}
    return ValidatedFile(
        table, lines, counts, {outcome: line_no for outcome, _, line_no in stats}
    )


def _classify_dimension(cells: DataFrame, table: Table) -> DataFrame:
    name = blank_if_missing(col(table.name_column)).alias(table.name_column)
    typed = with_columns_no_pushdown(
        cells, typed=struct(parse_id(col("id")).alias("id"), name)
    )
    is_empty = all_missing(map(col, table.csv_fields))
    skip_reason = when(is_empty, EMPTY).when(isnull("typed.id"), BAD_ID)
    return typed.withColumn("outcome", skip_reason.otherwise(ACCEPTED))


def scan_hire_csv(spark: SparkSession, source: str) -> DataFrame:
    """Read a delivery's hires file into named string columns, flagging malformed records."""
    lines = read_records(spark, resolve_delivery(spark, source).hires)
    return split_cells(lines.filter(~csv.is_blank(col("line"))), HIRES.csv_fields)


def delivery_dry_run(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Report the load outcome of each line in a delivery's hires file without changing the store.

    A skipped line is ``blank``, ``malformed``, ``empty`` or ``rejected``. A valid line is either
    ``superseded`` by the line at ``winning_line_no``, or is an ``insert``, an ``update`` or
    ``unchanged``.
    """
    lines = read_records(spark, resolve_delivery(spark, source).hires)
    return preview_load(lines, open_tables(spark, store or source).hires)
