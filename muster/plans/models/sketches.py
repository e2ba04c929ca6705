"""Metrics computed from sketches and partial aggregates to avoid shuffling all rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    substring_index,
    zeroifnull,
)

from muster.functions.timestamps import seconds_between
from muster.operators.merge import union_by_name
from muster.operators.seen_keys import build_key_bitmaps, with_seen_flag
from muster.plans.batches.rows import is_complete, drop_redelivered_rows
from muster.plans.reports.counts import PAIR_KEYS
from muster.sources.inputs import read_input
from muster.store.tables import open_tables, open_working_store
from muster.store.versions import Transaction

DAILY_ID_SKETCHES = "daily_id_sketches"
SKETCHED_ROWS = "sketched_rows"

# HyperLogLog with 2^14 registers: at most 16 kB per day, with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
LAG_QUANTILES = {"lag_p50": 0.5, "lag_p90": 0.9, "lag_p99": 0.99}


def build_daily_id_sketches(batches: DataFrame) -> DataFrame:
    """Return the ``row_count`` and a mergeable HyperLogLog id ``sketch`` per arrival ``day``."""
    by_day = batches.filter(isnotnull("id")).groupBy(
        col("received_at").cast("date").alias("day")
    )
    return by_day.agg(
        count("*").alias("row_count"), hll_sketch_agg("id", SKETCH_BITS).alias("sketch")
    )


def update_sketches(transaction: Transaction, batches: DataFrame) -> DataFrame:
    """Merge rows with an unprocessed ``seq`` into the stored sketches and return the sketches."""
    stored_sketches = []
    if SKETCHED_ROWS in transaction.tables:
        batches = with_seen_flag(
            batches, "seq", transaction.read(SKETCHED_ROWS)
        ).filter("NOT seen")
        stored_sketches = [transaction.read(DAILY_ID_SKETCHES)]
    transaction.append(SKETCHED_ROWS, build_key_bitmaps(batches.select("seq"), "seq"))
    by_day = union_by_name(
        [*stored_sketches, build_daily_id_sketches(batches)]
    ).groupBy("day")
    aggregates = F.sum("row_count").alias("row_count"), hll_union_agg("sketch").alias(
        "sketch"
    )
    return transaction.replace(DAILY_ID_SKETCHES, by_day.agg(*aggregates))


def ids_touched_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge daily sketches into ``row_count`` and ``approx_ids`` for an inclusive date range."""
    return _merge_sketches(sketches.filter(col("day").between(start_date, end_date)))


def ids_touched_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up ``row_count`` and ``approx_ids`` by day, by month and overall."""
    day = col("day").cast("string")
    periods = {"day": day, "month": substring_index(day, "-", 2), "all": lit("all")}
    period_structs = [
        struct(lit(grain).alias("grain"), period.alias("period"))
        for grain, period in periods.items()
    ]
    return _merge_sketches(
        sketches.select("*", inline(array(*period_structs))), "grain", "period"
    )


def _merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        zeroifnull(F.sum("row_count")).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_ids"),
    )


def compute_lag_quantiles(batches: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the reporting lag in seconds for each department."""
    lag = seconds_between(col("hire_datetime"), col("received_at")).alias("lag")
    lags = drop_redelivered_rows(
        batches.filter(is_complete()).select("seq", "department_id", lag)
    )
    quantiles = percentile_approx(
        "lag", list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return lags.groupBy("department_id").agg(
        count("*").alias("row_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)],
    )


def find_frequent_pairs(hires: DataFrame, min_share: float) -> DataFrame:
    """Return the department-job pairs with at least ``min_share`` of the hires that have a job.

    Partial aggregation already reduces each task to one counter per pair, and those counters merge
    exactly. A lossy sketch would be no smaller, so ``approx_hires`` is the exact count.
    """
    with_job = hires.filter(isnotnull("job_id"))
    counts = with_job.groupBy(*PAIR_KEYS).agg(count("*").alias("approx_hires"))
    with_total = counts.withColumn(
        "total_hires", counts.agg(F.sum("approx_hires")).scalar()
    )
    return with_total.filter(col("approx_hires") / col("total_hires") >= min_share)


def approx_ids_touched(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Estimate batch churn as approximate distinct id counts by day, by month and overall.

    The daily sketches are stored, so ``ids_touched_between`` can query any other date range.
    Updates are incremental and idempotent: each run adds only rows not processed before.
    """
    batches = read_input(spark, source, "hire_batches")
    with open_working_store(spark, source, store).transaction() as transaction:
        return ids_touched_by_period(update_sketches(transaction, batches))


def approx_reporting_lag(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the lag in seconds between a hire and its arrival in a batch, by department.

    The approximate median, 90th and 99th percentiles indicate how long to wait for late data before
    closing a quarter. The lag is negative for a hire reported in advance.
    """
    return compute_lag_quantiles(read_input(spark, source, "hire_batches"))


def frequent_department_jobs(
    spark: SparkSession, source: str, min_share: float = 0.002
) -> DataFrame:
    """Return the most frequent department-job pairs (heavy hitters) among the hires."""
    return find_frequent_pairs(open_tables(spark, source).hires, min_share)
