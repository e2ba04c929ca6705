"""Data quality profiling of staged rows, per file and per column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from muster.functions.cells import is_missing
from muster.functions.numbers import parse_id
from muster.functions.timestamps import parse_strict_timestamp
from muster.operators.merge import union_by_name
from muster.plans.cleaning.validation import (
    ACCEPTED,
    EMPTY,
    REJECTION_COLUMNS,
    classify_hires,
    is_rejected,
)
from muster.schemas import HIRE_CSV_COLUMNS
from muster.sources.inputs import read_input


def summarize_files(staged: DataFrame) -> DataFrame:
    """Count rows by validation outcome and compute the reject rate for each ``file_id``."""
    outcome = col("outcome")
    is_accepted = outcome == ACCEPTED
    accepted_id = when(is_accepted, col("typed.id"))
    # Pre-aggregating by id spreads a large file over many tasks and leaves one row per kept hire.
    group_counts = (
        classify_hires(staged).groupBy("file_id", outcome, accepted_id).count()
    )
    reject_rate = try_divide(
        _count_where(is_rejected()), _count_where(outcome != EMPTY)
    )
    return group_counts.groupBy("file_id").agg(
        F.sum("count").alias("row_count"),
        *[
            _count_where(outcome == name).alias(name)
            for name in (EMPTY, *REJECTION_COLUMNS)
        ],
        (_count_where(is_accepted) - count_if(is_accepted)).alias("superseded"),
        count_if(is_accepted).alias("kept"),
        reject_rate.alias("reject_rate"),
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of statistics per string column, even if the input is empty.

    Each distinct value is parsed only once.
    """
    normalized = df.select(*[when(~is_missing(df[c]), df[c]).alias(c) for c in columns])
    unpivoted = normalized.unpivot([], list(columns), "column_name", "value")
    column_names = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    value_counts = union_by_name(
        [unpivoted.groupBy("column_name", "value").count(), column_names]
    )
    value = col("value")
    frequency_sort_key = when(value.isNotNull(), struct(-col("count"), value))
    return value_counts.groupBy("column_name").agg(
        _count_where(value.isNull()).alias("missing"),
        count(value).alias("distinct_values"),
        _count_where(parse_id(value).isNotNull()).alias("valid_ids"),
        _count_where(parse_strict_timestamp(value).isNotNull()).alias("strict_times"),
        F.max(length(value)).alias("max_length"),
        F.min(frequency_sort_key)["value"].alias("top_value"),
        zeroifnull(F.max(when(value.isNotNull(), col("count")))).alias("top_count"),
    )


def _count_where(condition: Column) -> Column:
    """Sum the pre-aggregated ``count`` of the groups that match a condition."""
    return zeroifnull(F.sum(when(condition, col("count"))))


def file_quality_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize data quality per staged file, to identify senders of bad data.

    Each row is counted as ``empty``, under its rejection reason, as ``superseded`` within its
    file, or as ``kept``. ``reject_rate`` excludes empty rows.
    """
    return summarize_files(read_input(spark, source, "staged_hires"))


def profile_staged_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile the five staged columns, for example to explore a new sender's data.

    Counts ``missing`` cells, distinct values and cells that parse as an id or a timestamp, and
    reports the maximum length and the most frequent value.
    """
    return profile_columns(read_input(spark, source, "staged_hires"), HIRE_CSV_COLUMNS)
