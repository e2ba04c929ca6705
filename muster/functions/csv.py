"""Regex-based Spark expressions for parsing and validating the CSV dialect of deliveries.

A field that starts with a quote is quoted: it may contain commas and line breaks, and a doubled
quote inside it is an escaped quote. Other quotes and backslashes are literal; nothing is trimmed.

Spark's CSV reader silently repairs an unclosed quote or text after a closing quote, and cannot
distinguish too few fields from too many. Loads must reject such files, hence these expressions.
All quantifiers are possessive, so matching takes linear time and constant stack at any length.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'"{_QUOTED_CONTENT}"'
_RECORD_FIELD = rf'(?>{_QUOTED_FIELD}|(?!")[^,]*+)'
_FILE_FIELD = rf'(?>{_QUOTED_FIELD}|(?!")[^,\r\n]*+)'


def _build_record_pattern(field_pattern: str, num_fields: int) -> str:
    """Build a regex matching up to ``num_fields`` fields plus any trailing empty fields."""
    return rf'{field_pattern}(?:,{field_pattern}){{0,{num_fields - 1}}}+(?:,(?:"")?+)*+'


def is_blank(line: Column) -> Column:
    """Return whether a line contains only spaces and tabs, and so is not a record."""
    return line.isNotNull() & line.rlike(r"\A[ \t]*+\z")


def is_malformed(record: Column, num_fields: int) -> Column:
    """Check for a non-empty extra field, an unclosed quote or text after a closing quote."""
    return ~record.rlike(rf"\A{_build_record_pattern(_RECORD_FIELD, num_fields)}\z")


def has_malformed_quotes(record: Column) -> Column:
    """Check for an unclosed quote or text after a closing quote, regardless of field count."""
    return ~record.rlike(rf"\A{_RECORD_FIELD}(?:,{_RECORD_FIELD})*+\z")


def join_fields(cells: Sequence[Column]) -> Column:
    """Serialize cells as a CSV record, quoting where needed. Nulls become empty fields."""

    def format_field(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike(r'[",\r\n]'), quoted).otherwise(coalesce(cell, lit("")))

    return concat_ws(",", *map(format_field, cells))


def split_fields(record: Column) -> Column:
    """Split a well-formed record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_RECORD_FIELD}),")
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def get_cell(fields: Column, index: int) -> Column:
    """Return the unquoted field at a zero-based index, or null if it is empty or out of range."""
    field = get(fields, index)
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def has_records(text: Column) -> Column:
    """Return whether a file's text contains any non-blank line."""
    return text.rlike(r"[^ \t\r\n]")


def has_malformed_record(text: Column, num_fields: int) -> Column:
    """Return whether any record in a file's text is malformed."""
    record_pattern = _build_record_pattern(_FILE_FIELD, num_fields)
    return ~text.rlike(rf"\A{record_pattern}(?:[\r\n]{record_pattern})*+\z")


def split_records(text: Column) -> Column:
    """Split a well-formed file into records in order, dropping line endings and blank lines."""
    blank_lines_pattern = r"(?:[ \t]*+[\r\n])*+(?![ \t]*+\z)"
    record_pattern = rf"{_FILE_FIELD}(?:,{_FILE_FIELD})*+"
    return regexp_extract_all(text, lit(rf"\G{blank_lines_pattern}({record_pattern})"))


def ends_in_quotes(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    closed_field_pattern = rf'(?>{_QUOTED_FIELD}|(?!"))[^,]*+'
    return line.rlike(rf'\A(?:{closed_field_pattern},)*+"{_QUOTED_CONTENT}\z')
