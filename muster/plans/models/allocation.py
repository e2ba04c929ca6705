"""Proportional allocation of orphan hires, whose department or job is unknown."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from muster.plans.reports.counts import PAIR_KEYS, count_hires
from muster.schemas import REPORT_YEAR
from muster.store.scratch import materialize
from muster.store.tables import HiringTables, open_tables

# Truncate the lineage after this many iterations; planning a longer chain costs more than a write.
_ITERATIONS_PER_PLAN = 5


def estimate_pair_counts(tables: HiringTables, iterations: int) -> DataFrame:
    """Return ``observed`` and ``estimated`` hires per known pair, using expectation maximisation.

    Each iteration allocates a department's hires with an unknown job, and a job's hires with an
    unknown department, across their department-job pairs in proportion to the previous estimates.
    The hires are scanned once, so a window partition holds at most one row per job or department.
    """
    pairs = _observed_pairs(tables).withColumn(
        "estimated", col("observed").cast("double")
    )
    estimated = col("estimated")
    allocations = [
        col(f"{key}_orphans") * estimated / col(f"{key}_total") for key in PAIR_KEYS
    ]
    totals = [
        (f"{key}_total", F.sum(estimated).over(Window.partitionBy(key)))
        for key in PAIR_KEYS
    ]
    for iteration in range(iterations):
        if iteration % _ITERATIONS_PER_PLAN == 0:
            pairs = materialize(pairs)
        for name, total in totals:
            pairs = pairs.withColumn(name, total)
        pairs = pairs.withColumn("estimated", sum(allocations, col("observed")))
        # Start the next iteration with the current partition key to avoid every other shuffle.
        totals.reverse()
    return pairs.select(*PAIR_KEYS, "observed", "estimated")


def _observed_pairs(tables: HiringTables) -> DataFrame:
    """Count hires per known pair, adding the orphan counts of its department and its job."""
    counts = tables.with_names(count_hires(tables.signed_hires, *PAIR_KEYS), "left")
    for key, other_dimension in [("department_id", "job"), ("job_id", "department")]:
        orphan_count = F.sum(when(isnull(other_dimension), col("hired")).otherwise(0))
        counts = counts.withColumn(
            f"{key}_orphans", orphan_count.over(Window.partitionBy(key))
        )
    known_pairs = counts.dropna(subset=["department", "job"]).drop("department", "job")
    return known_pairs.withColumnRenamed("hired", "observed")


def allocate_orphan_hires(
    spark: SparkSession, source: str, year: int = REPORT_YEAR, iterations: int = 20
) -> DataFrame:
    """Adjust a year's counts for hires with an unknown department or an unknown job.

    Each orphan hire is allocated across the department-job pairs that match its known key, in
    proportion to their size. ``estimated`` is ``observed`` plus the pair's allocation.
    """
    return estimate_pair_counts(open_tables(spark, source, year), iterations)
