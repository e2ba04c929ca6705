"""Hires per department, job and quarter."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, grouping, lit, row_number, when

from muster.operators.merge import union_by_name
from muster.plans.reports.counts import (
    PAIR_KEYS,
    QUARTERS,
    count_by_quarter,
    count_hires,
    quarter_sums,
    year_total,
)
from muster.schemas import REPORT_YEAR
from muster.store.tables import (
    HiringTables,
    open_tables,
    read_tables,
    open_working_store,
)
from muster.store.versions import Transaction

QUARTERLY_REPORT = "quarterly_report"
NAME_COLUMNS = ("department", "job")

MONTHS_OF_QUARTER = {
    "Q1": (1, 2, 3),
    "Q2": (4, 5, 6),
    "Q3": (7, 8, 9),
    "Q4": (10, 11, 12),
}


def build_quarterly_report(
    tables: HiringTables, counts: DataFrame, *extra_keys: str
) -> DataFrame:
    """Re-aggregate per-id counts by name, dropping unknown departments and jobs."""
    return (
        tables.with_names(counts)
        .groupBy(*extra_keys, *NAME_COLUMNS)
        .agg(*quarter_sums())
    )


def add_totals(report: DataFrame) -> DataFrame:
    """Add department subtotals, job subtotals and a grand total to a quarterly report."""
    level = (
        when(grouping("job") == 1, "department")
        .when(grouping("department") == 1, "job")
        .otherwise("pair")
    )
    grouped = report.groupingSets(
        [NAME_COLUMNS, ["department"], ["job"]], *NAME_COLUMNS
    )
    subtotals = grouped.agg(level.alias("level"), *quarter_sums())
    # Aggregate separately, because a grouping set would return no row for a year without hires.
    grand_total = report.agg(lit("total").alias("level"), *quarter_sums())
    return union_by_name([subtotals, grand_total]).select(
        "level", *NAME_COLUMNS, *QUARTERS, year_total().alias("hired")
    )


def count_quarters_long(tables: HiringTables) -> DataFrame:
    """Return ``hired`` in long format: one row per department, job and ``quarter`` with hires."""
    month = F.month("hire_datetime")
    quarter = coalesce(
        *[when(month.isin(*months), name) for name, months in MONTHS_OF_QUARTER.items()]
    )
    counts = tables.with_names(
        count_hires(tables.signed_hires, *PAIR_KEYS, quarter.alias("quarter"))
    )
    return counts.groupBy(*NAME_COLUMNS, "quarter").agg(F.sum("hired").alias("hired"))


def pivot_quarters(long_counts: DataFrame) -> DataFrame:
    """Pivot the output of ``count_quarters_long`` into four columns, filling nulls with 0."""
    pivoted = (
        long_counts.groupBy(*NAME_COLUMNS).pivot("quarter", list(QUARTERS)).sum("hired")
    )
    return pivoted.fillna(0, list(QUARTERS))


def rank_jobs(tables: HiringTables, top: int) -> DataFrame:
    """Return each department's ``top`` jobs by hire count, with their share of its hires."""
    window = Window.partitionBy("department_id")
    ranked = tables.with_names(count_hires(tables.signed_hires, *PAIR_KEYS)).select(
        "department_id",
        "department",
        row_number().over(window.orderBy(desc("hired"), "job_id")).alias("position"),
        "job_id",
        "job",
        "hired",
        (col("hired") / F.sum("hired").over(window)).alias("share"),
    )
    return ranked.filter(col("position") <= top)


def backfill_quarterly_report(
    transaction: Transaction, year: int | None = None
) -> None:
    """Write the report table partitioned by year. With ``year``, overwrite only that partition."""
    tables = read_tables(transaction, year)
    hires = tables.signed_hires.withColumn("hire_year", F.year("hire_datetime"))
    report = build_quarterly_report(
        tables, count_by_quarter(hires, "hire_year"), "hire_year"
    )
    years_to_replace = None if year is None else [year]
    transaction.replace_years(
        QUARTERLY_REPORT, report, col("hire_year"), years_to_replace
    )


def quarterly_hires(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the quarterly report: hire counts per department, job and quarter.

    ``Q1`` to ``Q4`` count the year's hires whose department and job are both known. Pairs with no
    hires are omitted. Rows are sorted by department and job name, in code point order.
    """
    tables = open_tables(spark, source, year)
    return build_quarterly_report(
        tables, count_by_quarter(tables.signed_hires)
    ).orderBy(*NAME_COLUMNS)


def hires_by_quarter(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the quarterly report in long format for charting, one row per quarter with hires."""
    return count_quarters_long(open_tables(spark, source, year))


def quarterly_hires_pivot(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Pivot the long format into the quarterly report, to cross-check the direct aggregation."""
    return pivot_quarters(hires_by_quarter(spark, source, year)).orderBy(*NAME_COLUMNS)


def quarterly_hires_with_totals(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the quarterly report with subtotals and a grand total.

    ``level`` is the aggregation level: ``pair``, ``department``, ``job`` or ``total``.
    ``hired`` is the sum of a row's four quarters.
    """
    tables = open_tables(spark, source, year)
    return add_totals(
        build_quarterly_report(tables, count_by_quarter(tables.signed_hires))
    )


def quarterly_hires_all_years(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    only_year: int | None = None,
) -> DataFrame:
    """Save the quarterly report for all years as a table partitioned by year, and return it.

    With ``only_year``, only that year is recomputed and the other partitions are left unchanged.
    """
    with open_working_store(spark, source, store).transaction() as transaction:
        backfill_quarterly_report(transaction, only_year)
    return transaction.read(QUARTERLY_REPORT)


def top_jobs_per_department(
    spark: SparkSession, source: str, year: int = REPORT_YEAR, top: int = 3
) -> DataFrame:
    """Return each department's ``top`` jobs by hire count for a year.

    ``share`` is the job's fraction of the department's hires with a known job. Ties are broken by
    the lower job id.
    """
    return rank_jobs(open_tables(spark, source, year), top)
