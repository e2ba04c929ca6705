"""Hiring trends per department.

Window functions here run over quarterly or daily counts, so the date range bounds partition size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    pmod,
    quarter,
    sequence,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from muster.plans.reports.counts import count_hires
from muster.store.tables import HiringTables, open_tables


def growth_by_quarter(tables: HiringTables) -> DataFrame:
    """Return one row per department and quarter from its first hire to its last, filling gaps."""
    quarter_index = (year("hire_datetime") * 4 + quarter("hire_datetime") - 1).alias(
        "counted"
    )
    counts = tables.with_department(
        count_hires(tables.signed_hires, "department_id", quarter_index)
    )
    next_hire_quarter = lead("counted").over(
        Window.partitionBy("department_id").orderBy("counted")
    )
    spans = counts.withColumn("until", coalesce(next_hire_quarter - 1, "counted"))
    quarters = spans.withColumn(
        "quarter_no", explode(sequence("counted", "until"))
    ).withColumn(
        "hired", when(col("quarter_no") == col("counted"), col("hired")).otherwise(0)
    )
    window = Window.partitionBy("department_id").orderBy("quarter_no")

    def growth_rate(lag_quarters: int) -> Column:
        previous = lag("hired", lag_quarters).over(window)
        return try_divide(col("hired") - previous, previous)

    return quarters.select(
        "department_id",
        floor(col("quarter_no") / 4).cast("int").alias("hire_year"),
        (pmod("quarter_no", lit(4)) + 1).alias("hire_quarter"),
        "hired",
        F.sum("hired").over(window).alias("running_total"),
        growth_rate(1).alias("quarter_growth"),
        growth_rate(4).alias("year_growth"),
    )


def find_hiring_spikes(
    tables: HiringTables, days: int, factor: int, min_hires: int
) -> DataFrame:
    """Find days with at least ``min_hires`` and over ``factor`` times the trailing daily mean."""
    hire_date = col("hire_datetime").cast("date").alias("hire_date")
    counts = tables.with_department(
        count_hires(tables.signed_hires, "department_id", hire_date)
    )
    window = Window.partitionBy("department_id").orderBy(unix_date("hire_date"))
    trailing_sum = zeroifnull(F.sum("hired").over(window.rangeBetween(-days, -1)))
    hired = col("hired")
    return (
        counts.withColumn("before", trailing_sum)
        .filter((hired >= min_hires) & (hired * days > col("before") * factor))
        .select(
            "department_id",
            "hire_date",
            "hired",
            (col("before") / days).alias("baseline"),
        )
    )


def quarterly_hiring_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return a gap-filled quarterly time series per department, from its first hire to its last.

    ``running_total`` is the cumulative sum of ``hired``. The quarter-over-quarter and
    year-over-year growth rates are null if the comparison quarter had no hires.
    """
    return growth_by_quarter(open_tables(spark, source))


def unusual_hiring_days(
    spark: SparkSession,
    source: str,
    days: int = 28,
    factor: int = 4,
    min_hires: int = 5,
) -> DataFrame:
    """Detect hiring spikes, which often indicate a group intake or a placeholder date.

    A department's day is returned if it has at least ``min_hires`` and more than ``factor`` times
    the ``baseline``, which is the daily mean over the preceding ``days``.
    """
    return find_hiring_spikes(open_tables(spark, source), days, factor, min_hires)
