"""Parsing and arithmetic for timestamps without a time zone.

Everything here stays in ``timestamp_ntz``. Converting through a zoned timestamp, as
``to_timestamp``, ``date_format`` and ``timestamp_diff`` do, would shift values that fall in a DST
transition of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, translate, when

_YEAR_MONTH = r"(?!0000)[0-9]{4}-[0-9]{1,2}"
_TIME = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
_STRICT_TIMESTAMP = rf"\A{_YEAR_MONTH}-[ 0-9]?[0-9][Tt]{_TIME}[Zz]\z"
_TIMEZONE = r"(?:[Zz]|[+-][0-9]{2}:[0-9]{2})"
_ISO_LIKE_TIMESTAMP = (
    rf"\A{_YEAR_MONTH}-[0-9]{{1,2}}(?:[Tt ]{_TIME}(?:\.[0-9]++)?{_TIMEZONE}?)?\z"
)


def parse_strict_timestamp(cell: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SSZ``, the only format loads accept. Return null otherwise.

    Fields after the year may omit their leading zero, the day may be space-padded, and ``t`` and
    ``z`` may be lowercase.
    """
    return when(
        cell.rlike(_STRICT_TIMESTAMP),
        translate(cell, " tZz", "0T").try_cast("timestamp_ntz"),
    )


def parse_iso_like_timestamp(cell: Column) -> Column:
    """Parse an ISO date with an optional time, fraction and zone offset. The offset is ignored."""
    text = btrim(cell, lit(" \t"))
    normalized = regexp_replace(text, rf"(?<=\.[0-9]{{6}})[0-9]+|{_TIMEZONE}\z", "")
    return when(
        text.rlike(_ISO_LIKE_TIMESTAMP),
        translate(normalized, "t", "T").try_cast("timestamp_ntz"),
    )


def trim_date(cell: Column) -> Column:
    """Strip the spaces and commas that some exports leave around a date."""
    return btrim(cell, lit(" ,"))


def in_year(timestamp: Column, year: int) -> Column:
    """Return whether a timestamp is in ``year``. A range check avoids per-row date arithmetic."""
    year_start = lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    year_end = lit(f"{year:04d}-12-31 23:59:59.999999").cast("timestamp_ntz")
    return timestamp.between(year_start, year_end)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("bigint")
