"""Predict a department for hires whose department is unknown.

Departments favour certain jobs, so the model is a lookup table from each job to its most frequent
department. An unseen job falls back to the department with the most hires overall.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
    year,
)

from muster.operators.merge import union_by_name
from muster.plans.reports.counts import PAIR_KEYS, count_hires
from muster.store.tables import read_tables, open_working_store

DEPARTMENT_MODEL = "department_model"
DEPARTMENT_MODEL_ACCURACY = "department_model_accuracy"

_SUGGESTION_COLUMNS = ("suggested_department_id", "confidence")

_log = logging.getLogger(__name__)


def train_model(signed_hires: DataFrame) -> DataFrame:
    """Build one suggestion per ``job_id``, including null, plus one ``is_fallback`` row."""
    pair_counts = count_hires(signed_hires, *PAIR_KEYS).withColumn(
        "is_fallback", lit(False)
    )
    department_counts = pair_counts.groupBy("department_id").agg(
        F.sum("hired").alias("hired")
    )
    counts = union_by_name(
        [pair_counts, department_counts.withColumn("is_fallback", lit(True))]
    )
    return counts.groupBy("is_fallback", "job_id").agg(
        min_by("department_id", struct(-col("hired"), "department_id")).alias(
            _SUGGESTION_COLUMNS[0]
        ),
        # Apply Laplace smoothing so that a job seen only once does not get full confidence.
        ((F.max("hired") + 1) / (F.sum("hired") + 2)).alias(_SUGGESTION_COLUMNS[1]),
    )


def apply_model(model: DataFrame, hires: DataFrame) -> DataFrame:
    """Add ``suggested_department_id`` and ``confidence``; both are null if the model is empty."""
    suggestion = struct(*_SUGGESTION_COLUMNS)
    job_lookup = model.filter(~col("is_fallback")).select(
        col("job_id").alias("seen_job_id"), suggestion.alias("for_job")
    )
    fallback = model.filter("is_fallback").select(suggestion).scalar()
    joined = hires.join(
        job_lookup, col("job_id").eqNullSafe(col("seen_job_id")), "left"
    )
    prediction = coalesce("for_job", fallback)
    return joined.select(
        *hires.columns, *[prediction[name].alias(name) for name in _SUGGESTION_COLUMNS]
    )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the number of ``hires`` and the fraction whose suggested department is correct."""
    correct_count = count_if(col("suggested_department_id") == col("department_id"))
    return predictions.agg(
        count("*").alias("hires"),
        try_divide(correct_count, count("*")).alias("accuracy"),
    )


def suggest_departments(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    held_out_from: int = 2022,
) -> DataFrame:
    """Suggest a department, with a ``confidence``, for each hire whose department is unknown.

    Hires from the year ``held_out_from`` onward are excluded from training. Those with a known
    department are also scored, flagged ``held_out`` and used to evaluate the model. The model and
    its accuracy are saved as tables.
    """
    with open_working_store(spark, source, store).transaction() as transaction:
        tables = read_tables(transaction)
        hires = tables.with_department(tables.hires, "left")
        is_labeled = isnotnull("department")
        is_before_cutoff = year("hire_datetime") < held_out_from
        training_hires = tables.with_department(tables.signed_hires).filter(
            is_before_cutoff
        )
        model = transaction.replace(DEPARTMENT_MODEL, train_model(training_hires))
        hires_to_score = hires.filter(~(is_labeled & is_before_cutoff)).withColumn(
            "held_out", is_labeled
        )
        predictions = apply_model(model, hires_to_score)
        held_out = predictions.filter("held_out")
        metrics = transaction.replace(
            DEPARTMENT_MODEL_ACCURACY, compute_accuracy(held_out)
        )
    _log.info("suggestions for held-out hires: %s", metrics.first().asDict())
    return predictions.select("id", "department_id", "held_out", *_SUGGESTION_COLUMNS)
