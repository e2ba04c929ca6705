"""Hire count aggregations shared by the reports.

Hires are aggregated by numeric id before joining dimension names. Partial aggregation reduces each
task's rows to one per department and job, regardless of skew, so the size of all downstream data
depends only on the dimensions.

All counts are sums of ``sign``, so a row superseded by a correction cancels out.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when, zeroifnull

QUARTERS = ("Q1", "Q2", "Q3", "Q4")
PAIR_KEYS = ("department_id", "job_id")


def count_by_quarter(signed_hires: DataFrame, *extra_keys: str) -> DataFrame:
    """Count ``Q1`` to ``Q4`` per department and job id, known or not, dropping all-zero rows."""
    counts = signed_hires.groupBy(*extra_keys, *PAIR_KEYS).agg(*quarter_counts())
    return counts.filter(greatest(*map(F.abs, QUARTERS)) > 0)


def count_hires(signed_hires: DataFrame, *keys: str | Column) -> DataFrame:
    """Count hires as ``hired``, grouped by ``keys``, dropping groups with a zero count."""
    return (
        signed_hires.groupBy(*keys)
        .agg(F.sum("sign").alias("hired"))
        .filter("hired != 0")
    )


def quarter_counts() -> list[Column]:
    """Return aggregate expressions that count signed hires into ``Q1`` to ``Q4``."""
    quarter = F.quarter("hire_datetime")
    sign = col("sign")
    return [
        F.sum(when(quarter == number, sign).otherwise(0)).alias(name)
        for number, name in enumerate(QUARTERS, 1)
    ]


def quarter_sums() -> list[Column]:
    """Return aggregate expressions that sum each of ``Q1`` to ``Q4``, or 0 for empty input."""
    return [zeroifnull(F.sum(name)).alias(name) for name in QUARTERS]


def year_total() -> Column:
    """Return the row-wise sum of the four quarter columns."""
    return reduce(operator.add, map(col, QUARTERS))
