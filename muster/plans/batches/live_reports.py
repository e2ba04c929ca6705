"""Materialized reports, maintained incrementally from changes to the hires.

The store keeps a year's counts by department id and job id. For each corrected hire, a merge
decrements the old group and increments the new one, and the reports are rebuilt by joining names
onto those counts. Hires, counts and reports change in one commit, so they are always consistent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from muster.functions.timestamps import in_year
from muster.operators.merge import union_by_name
from muster.plans.batches.rows import mark_merged, plan_merge
from muster.plans.reports.above_average import above_average, department_totals
from muster.plans.reports.counts import (
    PAIR_KEYS,
    QUARTERS,
    count_by_quarter,
    quarter_sums,
    year_total,
)
from muster.plans.reports.quarterly import NAME_COLUMNS, build_quarterly_report
from muster.schemas import DIMENSIONS, REPORT_YEAR
from muster.session import run_concurrently
from muster.sources.inputs import read_input
from muster.store.scratch import materialize
from muster.store.tables import (
    HiringTables,
    hires_version,
    read_signed_hires,
    read_tables,
    signed_changes,
    open_working_store,
    write_upsert,
)
from muster.store.versions import Snapshot, Transaction


def quarterly_table_name(year: int) -> str:
    """Return the table name of a year's quarterly report."""
    return f"quarterly_{year}"


def above_average_table_name(year: int) -> str:
    """Return the table name of a year's above-average departments report."""
    return f"above_average_{year}"


def counts_table_name(year: int) -> str:
    """Return the table name of the counts that a year's reports are built from."""
    return f"hire_counts_{year}"


def ensure_reports(transaction: Transaction, year: int) -> None:
    """Write a year's reports if they are missing or older than their input tables."""
    if _is_stale(transaction, counts_table_name(year), hires_version(transaction)):
        transaction.replace(
            counts_table_name(year), _read_current_counts(transaction, year)
        )
    input_tables = [counts_table_name(year), *(table.name for table in DIMENSIONS)]
    latest_input_version = max(
        transaction.tables[name].version for name in input_tables
    )
    if _is_stale(transaction, quarterly_table_name(year), latest_input_version):
        _write_reports(transaction, read_tables(transaction, year), year)


def merge_with_reports(transaction: Transaction, batches: DataFrame, year: int) -> None:
    """Merge batches into the hires and incrementally update a year's counts and reports."""
    tables = read_tables(transaction, year)
    counts = _read_current_counts(transaction, year)
    merge_plan = materialize(plan_merge(batches, transaction))

    def update_reports() -> None:
        transaction.replace(
            counts_table_name(year), apply_count_deltas(counts, merge_plan, year)
        )
        _write_reports(transaction, tables, year)

    writes = [
        partial(write, transaction, merge_plan) for write in (write_upsert, mark_merged)
    ]
    run_concurrently(merge_plan.sparkSession, [*writes, update_reports])


def apply_count_deltas(
    counts: DataFrame, merge_plan: DataFrame, year: int
) -> DataFrame:
    """Update a year's counts by subtracting a merge plan's old rows and adding its new ones."""
    deltas = count_by_quarter(
        signed_changes(merge_plan).filter(in_year(col("hire_datetime"), year))
    )
    updated_counts = (
        union_by_name([counts, deltas]).groupBy(*PAIR_KEYS).agg(*quarter_sums())
    )
    return updated_counts.filter(year_total() > 0)


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two quarterly reports, returning each pair's ``after`` counts and change ``status``."""
    old = before.select(*NAME_COLUMNS, struct(*QUARTERS).alias("old"))
    new = after.select(*NAME_COLUMNS, struct(*QUARTERS).alias("new"))
    status = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old") != col("new"), "changed")
        .otherwise("same")
    )
    diff = old.join(new, list(NAME_COLUMNS), "full").select(
        *NAME_COLUMNS, "new.*", status.alias("status")
    )
    return diff.fillna(0, list(QUARTERS))


def _read_current_counts(snapshot: Snapshot, year: int) -> DataFrame:
    if _is_stale(snapshot, counts_table_name(year), hires_version(snapshot)):
        return count_by_quarter(read_signed_hires(snapshot, year))
    return snapshot.read(counts_table_name(year))


def _is_stale(snapshot: Snapshot, table_name: str, min_version: int) -> bool:
    return (
        table_name not in snapshot.tables
        or snapshot.tables[table_name].version < min_version
    )


def _write_reports(transaction: Transaction, tables: HiringTables, year: int) -> None:
    counts = transaction.read(counts_table_name(year))
    reports = {
        quarterly_table_name(year): build_quarterly_report(tables, counts),
        above_average_table_name(year): above_average(
            department_totals(tables, counts)
        ),
    }
    writes = [partial(transaction.replace, name, df) for name, df in reports.items()]
    run_concurrently(counts.sparkSession, writes)


def refresh_quarterly_report(
    spark: SparkSession, source: str, store: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Merge the batches and update the stored reports incrementally, without a full recompute.

    Returns the new quarterly counts, each department/job pair marked ``added``, ``changed`` or
    ``same``. A pair with no hires left is returned as ``removed`` and dropped from the report.
    """
    working_store = open_working_store(spark, source, store)
    with working_store.transaction() as before:
        ensure_reports(before, year)
    with working_store.transaction() as after:
        merge_with_reports(after, read_input(spark, source, "hire_batches"), year)
    return compare_reports(
        before.read(quarterly_table_name(year)), after.read(quarterly_table_name(year))
    )
