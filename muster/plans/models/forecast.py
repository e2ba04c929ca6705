"""Forecast each department's quarterly hires from its growth trend and seasonality.

The forecast extrapolates the department's recent annual level by its growth rate and splits it by
its seasonal share per quarter. Growth and shares are shrunk toward the values for all departments
combined, which matters only for departments with few hires.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from muster.plans.reports.counts import QUARTERS, quarter_counts, year_total
from muster.schemas import REPORT_YEAR
from muster.store.scratch import materialize
from muster.store.tables import HiringTables, read_tables, open_working_store

FORECAST = "quarterly_forecast"
FORECAST_ERROR = "quarterly_forecast_error"

# Weight of a year relative to the next one. Old placeholder dates decay to a negligible weight.
DECAY = 0.5
# Prior strengths of the overall growth and the overall seasonality, as pseudo-counts of hires.
GROWTH_PRIOR, SEASON_PRIOR = 200, 10
# Annual growth is clamped to these bounds so that a partial first year does not inflate the trend.
MIN_GROWTH, MAX_GROWTH = 0.6, 2.0

_log = logging.getLogger(__name__)


def forecast_quarters(tables: HiringTables, year: int) -> DataFrame:
    """Return quarterly ``forecast``, ``actual`` and ``last_year`` for departments with history."""
    age = col("age")
    hires = tables.signed_hires.withColumn(
        "age", year - F.year("hire_datetime")
    ).filter(age >= 0)
    counts = tables.with_department(
        hires.groupBy("department_id", "age").agg(*quarter_counts())
    )
    counts = materialize(counts.withColumn("hired", year_total()).filter("hired > 0"))

    observed = counts.groupBy("department_id").agg(
        _quarter_counts_at_age(0).alias("actual"),
        _quarter_counts_at_age(1).alias("last_year"),
        F.max(age).alias("age"),
    )
    predicted = _predict(counts.filter(age >= 1))
    departments = observed.filter(age >= 1).join(predicted, "department_id", "left")
    by_quarter = posexplode(
        arrays_zip(coalesce("forecast", array()), "actual", "last_year")
    )
    exploded = departments.select("department_id", by_quarter)
    flattened = exploded.select("department_id", col("pos") + 1, "col.*")
    return flattened.toDF(
        "department_id", "hire_quarter", "forecast", "actual", "last_year"
    ).fillna(0)


def compute_forecast_error(forecast: DataFrame) -> DataFrame:
    """Compare the forecast's total absolute error with a naive baseline that repeats last year."""
    model_error, baseline_error = (
        F.sum(F.abs(col(c) - col("actual"))) for c in ("forecast", "last_year")
    )
    return forecast.agg(
        model_error.alias("forecast_error"),
        baseline_error.alias("last_year_error"),
        try_divide(model_error, baseline_error).alias("ratio"),
    )


def _quarter_counts_at_age(age: int) -> Column:
    counts = [
        when(col("age") == age, col(quarter)).otherwise(0) for quarter in QUARTERS
    ]
    return array(*map(F.sum, counts))


def _predict(history: DataFrame) -> DataFrame:
    """Predict an array of four quarterly values per department from counts by ``age`` in years."""
    age, hired = col("age"), col("hired")
    weight = F.pow(DECAY, age)
    has_previous_year = (
        lead(age).over(Window.partitionBy("department_id").orderBy(age)) == age + 1
    )
    by_department = history.withColumn("follows_a_year", has_previous_year).groupBy(
        "department_id"
    )
    # Growth compares each year that has hires with the next, using the later year's weight for both.
    departments = by_department.agg(
        *[F.sum(weight * col(quarter)).alias(quarter) for quarter in QUARTERS],
        array_union(sequence(lit(1), F.min(age)), collect_set(age)).alias("ages"),
        F.sum(when(col("follows_a_year"), weight * hired).otherwise(0)).alias("later"),
        F.sum(when(age > 1, weight / DECAY * hired).otherwise(0)).alias("earlier"),
    )
    later, earlier = col("later"), col("earlier")
    overall_growth = _safe_ratio(F.sum(later), F.sum(earlier), otherwise=1.0)
    overall_shares = [
        _safe_ratio(F.sum(q), F.sum(year_total()), 0.25).alias(q) for q in QUARTERS
    ]
    overall = departments.agg(
        struct(overall_growth.alias("growth"), *overall_shares)
    ).scalar()

    growth = _smoothed_ratio(later, earlier, col("overall.growth"), GROWTH_PRIOR)
    growth = least(greatest(growth, lit(MIN_GROWTH)), lit(MAX_GROWTH))
    # The weighted hire count if constant growth led to exactly one hire in the forecast year. It
    # covers the years with hires and the zero-hire years since the most recent of them.
    normalizer = aggregate(
        sort_array("ages"),
        lit(0.0),
        lambda acc, years_ago: acc + (DECAY / growth) ** years_ago,
    )
    level = year_total() / normalizer
    shares = [
        _smoothed_ratio(col(q), year_total(), col("overall")[q], SEASON_PRIOR)
        for q in QUARTERS
    ]
    forecast = array(*[level * share for share in shares]).alias("forecast")
    return departments.withColumn("overall", overall).select("department_id", forecast)


def _safe_ratio(numerator: Column, denominator: Column, otherwise: float) -> Column:
    """Divide two weighted counts, returning ``otherwise`` if the denominator is near zero."""
    return when(denominator > 1e-3, numerator / denominator).otherwise(otherwise)


def _smoothed_ratio(
    numerator: Column, denominator: Column, prior_ratio: Column, prior_weight: int
) -> Column:
    """Shrink the ratio of two counts toward ``prior_ratio`` by ``prior_weight`` pseudo-counts."""
    return (numerator + prior_weight * prior_ratio) / (denominator + prior_weight)


def forecast_quarterly_hires(
    spark: SparkSession, source: str, store: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Forecast a year's hires per department and quarter from earlier years, alongside actuals.

    Both the forecast and its error, compared with a baseline that repeats last year, are saved as
    tables.
    """
    with open_working_store(spark, source, store).transaction() as transaction:
        forecast = transaction.replace(
            FORECAST, forecast_quarters(read_tables(transaction), year)
        )
        metrics = transaction.replace(FORECAST_ERROR, compute_forecast_error(forecast))
    _log.info("forecast of %d: %s", year, metrics.first().asDict())
    return forecast
