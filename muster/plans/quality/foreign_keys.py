"""Referential integrity checks for hires whose department or job does not exist.

Loads accept these orphaned hires and the reports silently exclude them, so these jobs list them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from muster.functions.timestamps import in_year
from muster.operators.merge import union_by_name
from muster.plans.loading.records import (
    classify_lines,
    resolve_delivery,
    get_latest_records,
)
from muster.schemas import DEPARTMENTS, JOBS, REPORT_YEAR, Table
from muster.sources.csv_files import read_records
from muster.store.tables import HiringTables, open_tables


def find_orphans(tables: HiringTables, hires: DataFrame) -> DataFrame:
    """Return rows flagged ``unknown_department`` or ``unknown_job``. A null job id is allowed."""
    flags = {
        "unknown_department": isnull("department"),
        "unknown_job": isnotnull("job_id") & isnull("job"),
    }
    flagged = (
        tables.with_names(hires, "left")
        .withColumns(flags)
        .select(*hires.columns, *flags)
    )
    return flagged.filter(col("unknown_department") | col("unknown_job"))


def coverage_by_year(tables: HiringTables) -> DataFrame:
    """Count each year's hires in the quarterly report, and the rest by first exclusion reason."""
    year = F.year("hire_datetime").alias("hire_year")
    counts = tables.with_names(
        tables.hires.groupBy(year, "department_id", "job_id").count(), "left"
    )
    categories = {
        "unknown_department": isnull("department"),
        "no_job": isnull("job_id"),
        "unknown_job": isnull("job"),
        "reported": lit(True),
    }
    category = coalesce(
        *[when(condition, name) for name, condition in categories.items()]
    )
    return counts.groupBy("hire_year").agg(
        F.sum("count").alias("hires"),
        *[
            F.sum(when(category == name, col("count")).otherwise(0)).alias(name)
            for name in categories
        ],
    )


def find_missing_dimension_ids(
    hires: DataFrame,
    key: str,
    table: Table,
    stored: DataFrame,
    lines: DataFrame,
    year: int,
) -> DataFrame:
    """Return ``key`` values missing from ``stored``, with hire counts and names from ``lines``."""
    missing_ids = (
        hires.filter(isnotnull(key))
        .groupBy(col(key).alias("id"))
        .agg(
            count("*").alias("hires"),
            count_if(in_year(col("hire_datetime"), year)).alias(f"hires_{year}"),
        )
        .join(stored, "id", "left_anti")
    )
    delivered = get_latest_records(classify_lines(lines, table), table).toDF(
        "id", "delivered_name"
    )
    return missing_ids.join(delivered, "id", "left").select(
        lit(table.name).alias("table_name"), "*"
    )


def orphan_hires(spark: SparkSession, source: str) -> DataFrame:
    """Return the hires that violate the department or job foreign key.

    A null ``job_id`` is allowed.
    """
    tables = open_tables(spark, source)
    return find_orphans(tables, tables.hires.select("id", "department_id", "job_id"))


def report_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the quarterly report's totals with the number of stored hires.

    Each year's ``hires`` are broken down by the first matching category: ``unknown_department``,
    ``no_job``, ``unknown_job`` or ``reported``.
    """
    return coverage_by_year(open_tables(spark, source))


def resolve_orphans(
    spark: SparkSession, source: str, store: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Preview which orphaned hires a delivery's dimensions would resolve, without loading it.

    Returns each unknown department id and job id with its hire counts, overall and in ``year``,
    and the ``delivered_name``, which is null if the id is also missing from the delivery.
    """
    tables = open_tables(spark, store or source)
    paths = resolve_delivery(spark, source)
    foreign_keys = [
        ("department_id", DEPARTMENTS, tables.departments, paths.departments),
        ("job_id", JOBS, tables.jobs, paths.jobs),
    ]
    return union_by_name(
        find_missing_dimension_ids(
            tables.hires, key, table, stored, read_records(spark, path), year
        )
        for key, table, stored, path in foreign_keys
    )
