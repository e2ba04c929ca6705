"""Build and publish both yearly reports from one store snapshot and a single scan of the hires."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, from_json, lit

from muster.operators.merge import union_by_name
from muster.operators.ordering import number_rows
from muster.plans.reports.above_average import (
    above_average,
    department_totals,
    above_average_sort_order,
)
from muster.plans.reports.counts import QUARTERS, count_by_quarter
from muster.plans.reports.quarterly import NAME_COLUMNS, build_quarterly_report
from muster.schemas import REPORT_YEAR
from muster.session import run_concurrently
from muster.sources.csv_files import read_lines
from muster.store.editions import publish
from muster.store.scratch import materialize
from muster.store.tables import (
    HiringTables,
    open_tables,
    read_tables,
    open_working_store,
)
from muster.store.versions import Snapshot, Store

REPORT_NAMES = ("quarterly", "above_average")


class Report(NamedTuple):
    """A report's unsorted rows and its sort order."""

    rows: DataFrame
    order: list[Column]


def build_reports(tables: HiringTables, known_jobs_only: bool) -> dict[str, Report]:
    """Build both reports, keyed by name. ``known_jobs_only`` affects the above-average report."""
    counts = materialize(count_by_quarter(tables.signed_hires))
    totals = department_totals(
        tables, tables.with_job(counts) if known_jobs_only else counts
    )
    quarterly = Report(
        build_quarterly_report(tables, counts), [asc(name) for name in NAME_COLUMNS]
    )
    return dict(
        zip(
            REPORT_NAMES,
            [quarterly, Report(above_average(totals), above_average_sort_order())],
        )
    )


def json_folder(store: Store, report: str, year: int) -> str:
    """Return the path where downstream consumers read the current version of a report."""
    return f"{store.location}/{report}_{year}_json"


def write_json_reports(snapshot: Snapshot, year: int) -> dict[str, DataFrame]:
    """Overwrite each served report with sorted JSON Lines output and read it back."""
    store = snapshot.store

    def write_report(name: str, report: Report) -> DataFrame:
        folder = json_folder(store, name, year)
        publish(report.rows.orderBy(report.order), folder, "json", "json")
        return store.spark.read.json(folder, report.rows.schema)

    reports = build_reports(read_tables(snapshot, year), known_jobs_only=False)
    writes = [partial(write_report, name, report) for name, report in reports.items()]
    return dict(zip(reports, run_concurrently(store.spark, writes)))


def read_json_records(store: Store, report: str, year: int) -> DataFrame:
    """Read a published report's raw lines as a consumer would see them, numbered from 1."""
    return read_lines(store.spark, json_folder(store, report, year)).select(
        lit(report).alias("report"),
        col("line_no").alias("position"),
        from_json("line", "department string")["department"].alias("department"),
        col("line").alias("record"),
    )


def run_offline_reports(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return both reports for a year in one DataFrame, each numbered in its own sort order.

    As in the quarterly report, only hires with a known job count toward the mean here.
    """
    reports = build_reports(open_tables(spark, source, year), known_jobs_only=True)
    steps = [
        partial(number_rows, df.withColumn("report", lit(name)), "position", order)
        for name, (df, order) in reports.items()
    ]
    numbered = union_by_name(run_concurrently(spark, steps))
    return numbered.select(
        "report", "position", "id", *NAME_COLUMNS, *QUARTERS, "hired"
    )


def publish_reports_json(
    spark: SparkSession, source: str, store: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Publish both served reports as JSON Lines, and return the records as they were written."""
    target = open_working_store(spark, source, store)
    write_json_reports(target.snapshot(), year)
    reads = [partial(read_json_records, target, name, year) for name in REPORT_NAMES]
    return union_by_name(run_concurrently(spark, reads))
