"""Parallel, order-preserving readers for large headerless CSV files."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    ltrim,
    rtrim,
    sequence,
    sort_array,
    split,
    struct,
    try_validate_utf8,
    when,
)

from muster.functions import csv
from muster.operators.ordering import (
    SkewAwareWindow,
    find_hot_keys,
    number_presorted_rows,
)
from muster.operators.projection import with_columns_no_pushdown
from muster.schemas import LINES_SCHEMA
from muster.store.files import FileSystem
from muster.store.scratch import materialize

_SNIFF_BYTES = 2**18


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file as ``line_no`` and ``line``, with one row per record or blank line.

    ``path`` is a text file, a folder of part files read in name order, or a ``.parquet`` table
    that already has this schema. A multiline record takes the number of its first line. ``line``
    is null if the bytes are not valid UTF-8.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    lines = read_lines(spark, path)
    if _find_multiline_spans(lines) is None:
        return lines
    # Re-read the file: quoted fields must keep their line terminators, which the first read drops.
    records = _join_quoted_lines(_read_lines_with_terminators(spark, path))
    return records.withColumn("line", btrim("line", lit("\r\n")))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder of part files as lines numbered from 1. Accepts LF, CRLF or CR."""
    return _number_lines(spark.read.text(path), try_validate_utf8("value"))


def split_cells(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace ``line`` with one string column per field, by position, and a ``malformed`` flag.

    Empty fields, missing trailing fields and all fields of a malformed record are null.
    """
    line = col("line")
    parsed_fields = when(~csv.is_malformed(line, len(fields)), csv.split_fields(line))
    parsed = with_columns_no_pushdown(records, _fields=parsed_fields)
    cells = {
        name: csv.get_cell(col("_fields"), position)
        for position, name in enumerate(fields)
    }
    return parsed.withColumns({**cells, "malformed": isnull("_fields")}).drop(
        "line", "_fields"
    )


def _number_lines(text_df: DataFrame, line: Column) -> DataFrame:
    block = struct("_metadata.file_path", "_metadata.file_block_start")
    lines = text_df.select(block.alias("block"), line.alias("line"))
    return number_presorted_rows(lines, "line_no", "block").select("line_no", "line")


def _read_lines_with_terminators(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their terminators intact, splitting files on the predominant terminator."""
    first_file = unquote(min(spark.read.text(path).inputFiles()))
    sample = FileSystem(spark, path).read_start(first_file, _SNIFF_BYTES)
    if sample.count(b"\r") > 2 * sample.count(b"\n"):
        # When splitting on CR, the LF of a CRLF stays at the start of the next line.
        line_sep = "\r"
        other_sep = "\n"
        split_pattern = r"(?s)(?<=.\n)"
    else:
        line_sep = "\n"
        other_sep = "\r"
        split_pattern = r"(?<=\r)(?!\n)"
    text = concat(try_validate_utf8("value"), lit(line_sep))
    lines = when(text.contains(other_sep), split(text, split_pattern)).otherwise(
        array(text)
    )
    return _number_lines(spark.read.text(path, lineSep=line_sep), explode(lines))


def _join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge the lines of each record whose quoted fields contain line breaks."""
    spans = _find_multiline_spans(lines)
    if spans is None:
        return lines
    line_no = explode(sequence("first", "last")).alias("line_no")
    span_lines = materialize(spans.select("first", line_no))
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    grouped = (
        lines.join(span_lines, "line_no")
        .groupBy("first")
        .agg(sorted_lines.alias("lines"))
    )
    text = when(forall("lines.line", isnotnull), array_join("lines.line", ""))
    records = grouped.select(col("first").alias("line_no"), text.alias("line"))
    return lines.join(span_lines, "line_no", "left_anti").unionByName(records)


def _find_multiline_spans(lines: DataFrame) -> DataFrame | None:
    """Return the ``first`` and ``last`` line number of each multiline record, or None if none.

    Whether a line starts inside quotes depends on all preceding lines. However, each line either
    preserves that state, flips it, or forces it to a fixed value, so the state can be derived from
    the last forcing line and the number of flips since. Nearly all lines preserve the state and
    are filtered out.

    Two stray quotes can be arbitrarily far apart. Their two lines are enough to show that they do
    not form a valid record, so the lines between them are never collected, and the first is left
    as an unclosed quote.
    """
    line = ltrim("line", lit("\n"))
    quoted_lines = with_columns_no_pushdown(
        lines.filter(line.contains('"')),
        opens=csv.ends_in_quotes(line),
        closes=~csv.ends_in_quotes(concat(lit('"'), line)),
    )
    opens, closes = col("opens"), col("closes")
    transitions = quoted_lines.filter(opens | closes).withColumns(
        {"line": line, "file": lit(0)}
    )
    transitions = materialize(transitions)
    if transitions.filter(opens).isEmpty():
        return None

    window = SkewAwareWindow("file", "line_no", find_hot_keys(transitions, "file"))
    transitions = window.sum_before(
        window.arrange(transitions), "flips", (opens & closes).cast("int")
    )
    flipped = col("flips") % 2 == 1
    transitions = window.previous(
        transitions, "forced", when(opens != closes, opens != flipped)
    )
    in_quotes = coalesce("forced", lit(False)) != flipped
    transitions = window.previous(
        transitions, "first", when(~in_quotes & opens, struct("line_no", "line"))
    )
    boundary_text = concat("first.line", rtrim("line", lit("\r\n")))
    spans = transitions.filter(
        in_quotes & closes & ~csv.has_malformed_quotes(boundary_text)
    )
    spans = materialize(spans.select("first.line_no", "line_no").toDF("first", "last"))
    return None if spans.isEmpty() else spans
