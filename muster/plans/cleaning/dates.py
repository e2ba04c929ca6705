"""Profile, normalize and leniently parse raw date strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    create_map,
    explode,
    get,
    lit,
    month,
    quarter,
    struct,
    when,
    year,
)

from muster.functions.cells import blank_if_missing
from muster.functions.free_form_dates import parse_date_candidates, split_date_text
from muster.functions.timestamps import (
    parse_iso_like_timestamp,
    parse_strict_timestamp,
    trim_date,
)
from muster.operators.projection import with_columns_no_pushdown
from muster.schemas import HIRE_CSV_COLUMNS
from muster.sources.inputs import read_input
from muster.store.tables import open_working_store

UNREADABLE_DATES = "unreadable_dates"


def normalize_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Format date columns as ``YYYY-MM-DD HH:MM:SS``, or null if invalid. Skips absent columns."""
    return df.withColumns(
        {
            name: parse_strict_timestamp(trim_date(col(name))).cast("string")
            for name in columns
            if name in df.columns
        }
    )


def find_unparseable_dates(
    df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Return ``column_name`` and ``value`` of non-missing cells that ``normalize_dates`` nulls."""
    map_args = [
        arg for name in columns if name in df.columns for arg in (lit(name), name)
    ]
    values_by_column = create_map(*map_args).cast("map<string, string>")
    unpivoted = df.select(key, explode(values_by_column).alias("column_name", "value"))
    trimmed = trim_date(blank_if_missing(col("value")))
    return unpivoted.filter((trimmed != "") & parse_strict_timestamp(trimmed).isNull())


def count_date_values(df: DataFrame, column: str) -> DataFrame:
    """Count rows per trimmed ``value`` of a date column, and flag those that parse strictly."""
    value = trim_date(blank_if_missing(col(column))).alias("value")
    counts = df.groupBy(value).agg(count("*").alias("row_count"))
    return counts.withColumn(
        "is_strict", parse_strict_timestamp(col("value")).isNotNull()
    )


def with_calendar_parts(df: DataFrame) -> DataFrame:
    """Add the year, quarter and month of ``hire_datetime``."""
    timestamp = col("hire_datetime")
    return df.withColumns(
        {
            "hire_year": year(timestamp),
            "hire_quarter": quarter(timestamp),
            "hire_month": month(timestamp),
        }
    )


def with_parsed_dates(df: DataFrame, column: str, day_first: bool = False) -> DataFrame:
    """Add ``hire_datetime``, the matched ``layout`` and, for ambiguous dates, ``other_reading``."""
    # Fast path: nearly all values are ISO dates, which skip the much slower free-form parser.
    with_iso = with_columns_no_pushdown(df, _iso=parse_iso_like_timestamp(col(column)))
    iso = col("_iso")
    with_parts = with_columns_no_pushdown(
        with_iso, _parts=when(iso.isNull(), split_date_text(col(column)))
    )
    candidates = when(
        iso.isNull(), parse_date_candidates(col("_parts"), day_first)
    ).otherwise(array(struct(lit("ymd").alias("layout"), iso.alias("time"))))
    return with_parts.withColumn("_readings", candidates).select(
        *df.columns,
        get("_readings", 0)["time"].alias("hire_datetime"),
        get("_readings", 0)["layout"].alias("layout"),
        get(array_distinct("_readings.time"), 1).alias("other_reading"),
    )


def normalize_date_columns(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    columns: Sequence[str] = ("datetime", "end_date"),
) -> DataFrame:
    """Normalize staged dates to a single format. Unparseable values are logged and set to null."""
    staged = read_input(spark, source, "staged_hires").select(
        "row_no", *HIRE_CSV_COLUMNS
    )
    with open_working_store(spark, source, store).transaction() as transaction:
        transaction.replace(
            UNREADABLE_DATES, find_unparseable_dates(staged, columns, "row_no")
        )
    return normalize_dates(staged, columns)


def distinct_date_values(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct trimmed value of the staged date column with its row count."""
    return count_date_values(read_input(spark, source, "staged_hires"), "datetime")


def coerce_timestamps(spark: SparkSession, source: str) -> DataFrame:
    """Parse staged timestamps more leniently than a load does, and add their calendar parts.

    Accepts date-only values, a space instead of ``T``, fractional seconds and a time zone, which is
    ignored. The timestamp, year, quarter and month are null for any other format.
    """
    timestamp = parse_iso_like_timestamp(col("datetime")).alias("hire_datetime")
    return with_calendar_parts(
        read_input(spark, source, "staged_hires").select("row_no", timestamp)
    )


def parse_free_form_dates(
    spark: SparkSession, source: str, day_first: bool = False
) -> DataFrame:
    """Parse staged dates in any common format, and report the alternative for ambiguous ones.

    ``03/04/21`` is parsed month first unless ``day_first`` is set, while ``18/10/2021`` can only be
    day first. Month names, weekdays, ordinals, two-digit years and AM/PM are supported.
    """
    staged = read_input(spark, source, "staged_hires").select("row_no", "datetime")
    return with_parsed_dates(staged, "datetime", day_first)


def parse_written_dates(
    spark: SparkSession, source: str, day_first: bool = False
) -> DataFrame:
    """Parse manually entered hire dates using the same rules as ``parse_free_form_dates``."""
    return with_parsed_dates(
        read_input(spark, source, "written_dates"), "datetime", day_first
    )
