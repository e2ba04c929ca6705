"""Reports on departments with an above-average number of hires.

The mean is computed over known departments with at least one hire, and the comparison is strict.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    least,
    nullifzero,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from muster.plans.reports.counts import PAIR_KEYS, count_hires, year_total
from muster.schemas import REPORT_YEAR
from muster.store.tables import HiringTables, open_tables


def above_average_sort_order() -> list[Column]:
    """Return the report's sort order: hires descending, with ties broken by department id."""
    return [desc("hired"), asc("id")]


def join_department_names(
    tables: HiringTables, counts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join counts to departments, replacing ``department_id`` with ``id`` and ``department``."""
    other_columns = [name for name in counts.columns if name != "department_id"]
    joined = tables.with_department(counts, how)
    return joined.select(col("department_id").alias("id"), "department", *other_columns)


def department_counts(tables: HiringTables, known_jobs_only: bool = False) -> DataFrame:
    """Return ``id``, ``department`` and ``hired`` for each known department with a hire."""
    if not known_jobs_only:
        return join_department_names(
            tables, count_hires(tables.signed_hires, "department_id")
        )
    pair_counts = tables.with_job(count_hires(tables.signed_hires, *PAIR_KEYS))
    return join_department_names(
        tables, pair_counts.groupBy("department_id").agg(F.sum("hired").alias("hired"))
    )


def department_totals(tables: HiringTables, quarter_counts: DataFrame) -> DataFrame:
    """Roll up pre-aggregated quarterly counts to the same output as ``department_counts``."""
    totals = quarter_counts.groupBy("department_id").agg(
        F.sum(year_total()).alias("hired")
    )
    return join_department_names(tables, totals)


def above_average(counts: DataFrame) -> DataFrame:
    """Return the rows where ``hired`` is strictly greater than its mean over all rows."""
    return counts.filter(col("hired") > _global_aggregate(counts, avg("hired")))


def with_mean_and_share(tables: HiringTables) -> DataFrame:
    """Return every department, even without hires, with the mean and its share of all hires."""
    hire_counts = count_hires(tables.signed_hires, "department_id")
    counts = join_department_names(tables, hire_counts, "right").fillna(0, ["hired"])
    overall = _global_aggregate(
        counts,
        struct(_mean_of_nonzero("hired").alias("mean"), F.sum("hired").alias("sum")),
    )
    return counts.withColumns(
        {"mean_hired": overall["mean"], "share": try_divide("hired", overall["sum"])}
    )


def apply_average_rules(tables: HiringTables) -> DataFrame:
    """Flag every department under each of the three definitions of "above average"."""
    pair_counts = tables.with_job(count_hires(tables.signed_hires, *PAIR_KEYS), "left")
    totals = pair_counts.groupBy("department_id").agg(
        F.sum("hired").alias("hired"),
        F.sum(when(isnotnull("job"), col("hired"))).alias("hired_known_job"),
    )
    counts = join_department_names(tables, totals, "right").fillna(
        0, ["hired", "hired_known_job"]
    )
    mean_aggregates = struct(
        _mean_of_nonzero("hired").alias("served"),
        _mean_of_nonzero("hired_known_job").alias("offline"),
        avg("hired").alias("documented"),
    )
    means = _global_aggregate(counts, mean_aggregates)
    flags = {
        "above_served": col("hired") > means["served"],
        "above_offline": col("hired_known_job") > means["offline"],
        "above_documented": col("hired") > means["documented"],
    }
    flagged = counts.withColumns(flags).fillna(False, list(flags))
    return flagged.withColumn("agree", least(*flags) == greatest(*flags))


def compute_yearly_streaks(tables: HiringTables) -> DataFrame:
    """Return the departments above each year's mean, with their streak of consecutive years."""
    year = F.year("hire_datetime").alias("hire_year")
    counts = join_department_names(
        tables, count_hires(tables.signed_hires, "department_id", year)
    )
    with_mean = counts.withColumn(
        "mean_hired", avg("hired").over(Window.partitionBy("hire_year"))
    )
    above_mean = with_mean.filter(col("hired") > col("mean_hired"))
    # Gaps and islands: year minus row number is constant across a department's consecutive years.
    run_id = col("hire_year") - row_number().over(
        Window.partitionBy("id").orderBy("hire_year")
    )
    streak = count("*").over(Window.partitionBy("id", "run").orderBy("hire_year"))
    return above_mean.withColumn("run", run_id).select(
        "hire_year", "id", "department", "hired", "mean_hired", streak.alias("streak")
    )


def _global_aggregate(counts: DataFrame, aggregate: Column) -> Column:
    """Aggregate all rows in a scalar subquery, which reuses the shuffle of ``counts``."""
    return counts.agg(aggregate).scalar()


def _mean_of_nonzero(column: str) -> Column:
    return avg(nullifzero(column))


def departments_above_average(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return departments with above-average hires in a year, regardless of job, highest first."""
    counts = department_counts(open_tables(spark, source, year))
    return above_average(counts).orderBy(above_average_sort_order())


def departments_above_average_known_job(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the above-average report for only the hires included in the quarterly report.

    Hires with a null or unknown job are excluded from both the department counts and the mean.
    """
    counts = department_counts(open_tables(spark, source, year), known_jobs_only=True)
    return above_average(counts).orderBy(above_average_sort_order())


def mean_department_hires(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return a year's mean hires per department, with the underlying department and hire counts."""
    return department_counts(open_tables(spark, source, year)).agg(
        count("*").alias("departments"),
        zeroifnull(F.sum("hired")).alias("hired"),
        avg("hired").alias("mean_hired"),
    )


def hires_per_department(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each department's hire count for a year, with the mean and its share of the total."""
    return with_mean_and_share(open_tables(spark, source, year))


def compare_average_rules(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare the three definitions of "above average" and show where they disagree.

    The served report averages over departments with hires. The offline report does too, but
    counts only hires with a known job. The documented definition averages over all departments.
    """
    return apply_average_rules(open_tables(spark, source, year))


def departments_above_average_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Return the above-average departments for each year, with their streak length."""
    return compute_yearly_streaks(open_tables(spark, source))
