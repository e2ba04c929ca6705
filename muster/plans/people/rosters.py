"""Hires enriched with dimension names, department and job rosters, and audit samples."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from muster.operators.merge import union_by_name
from muster.operators.ordering import number_rows, page_number
from muster.schemas import HIRE_COLUMNS, REPORT_YEAR
from muster.store.tables import HiringTables, open_tables


def paginate_rosters(tables: HiringTables, page_size: int) -> DataFrame:
    """Collect each department's ``employees`` in id order into pages of at most ``page_size``."""
    employees = tables.with_department(tables.hires).select(
        "department_id", "id", "name"
    )
    pages = (
        number_rows(employees, "number", ["id"], ["department_id"])
        .groupBy("department_id", page_number(col("number"), page_size).alias("page"))
        .agg(sort_array(collect_list(struct("id", "name"))).alias("employees"))
    )
    empty_departments = _unreferenced_rows(
        tables.departments, tables.hires, "department_id"
    ).withColumns({"page": lit(1), "employees": array()})
    rosters = union_by_name([tables.with_department(pages), empty_departments])
    return rosters.select("department_id", "department", "page", "employees")


def rank_by_seniority(tables: HiringTables) -> DataFrame:
    """Rank each job's employees by hire time; a job with no hires gets one row with seniority 0."""
    employees = tables.with_job(tables.hires).select(
        "job_id", "id", "name", "hire_datetime"
    )
    ranked = number_rows(employees, "seniority", ["hire_datetime", "id"], ["job_id"])
    vacant_jobs = _unreferenced_rows(tables.jobs, tables.hires, "job_id").withColumn(
        "seniority", lit(0)
    )
    rosters = union_by_name([tables.with_job(ranked), vacant_jobs])
    return rosters.select("job_id", "job", "seniority", "id", "name", "hire_datetime")


def sample_per_department(
    tables: HiringTables, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` hires per known department, each with a sampling ``weight``.

    Selecting the hires with the smallest seeded id hash gives a uniform sample that is independent
    of the table's physical layout. Each task keeps only its local top-k rows before the shuffle.
    """
    window = Window.partitionBy("department_id").orderBy(
        xxhash64(lit(seed), "id"), "id"
    )
    sampled = tables.hires.withColumn("lot", row_number().over(window)).filter(
        col("lot") <= sample_size
    )
    department_counts = tables.with_department(
        tables.hires.groupBy("department_id").count()
    )
    weight = col("count") / least("count", lit(sample_size))
    return sampled.join(department_counts, "department_id").select(
        *HIRE_COLUMNS, weight.alias("weight")
    )


def _unreferenced_rows(
    dimension: DataFrame, hires: DataFrame, join_key: str
) -> DataFrame:
    """Return the dimension rows that no hire references, with ``id`` renamed to ``join_key``."""
    return dimension.withColumnRenamed("id", join_key).join(
        hires.select(join_key).distinct(), join_key, "left_anti"
    )


def enrich_hires(spark: SparkSession, source: str) -> DataFrame:
    """Left join the ``department`` and ``job`` names onto the hires.

    A name is null if its id has no match. No hires are dropped.
    """
    tables = open_tables(spark, source)
    return tables.with_names(tables.hires, "left").select(
        *HIRE_COLUMNS, "department", "job"
    )


def department_rosters(
    spark: SparkSession, source: str, page_size: int = 1000
) -> DataFrame:
    """List each department's hires in id order as a nested ``employees`` array.

    Lists are paginated by ``page_size`` to keep the row size bounded for large departments. A
    department with no hires has one empty page.
    """
    return paginate_rosters(open_tables(spark, source), page_size)


def job_rosters(spark: SparkSession, source: str) -> DataFrame:
    """Rank the employees in each job, with ``seniority`` 1 for the earliest hire.

    Ties are broken by lowest id. A vacant job appears once, with seniority 0 and no employee.
    """
    return rank_by_seniority(open_tables(spark, source))


def sample_hires_for_audit(
    spark: SparkSession,
    source: str,
    year: int = REPORT_YEAR,
    size: int = 25,
    seed: int = 2021,
) -> DataFrame:
    """Draw a stratified sample of up to ``size`` hires per department in a year for manual audit.

    The sample is deterministic for the same hires and ``seed``. ``weight`` is the number of hires
    each sampled row represents.
    """
    return sample_per_department(open_tables(spark, source, year), size, seed)
