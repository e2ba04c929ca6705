"""Free-form date parsing.

Parsing has two steps. ``split_date_text`` tokenizes a string into a time of day, a month name
and numbers. ``parse_date_candidates`` then lists the valid dates those tokens can represent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    btrim,
    concat,
    concat_ws,
    get,
    instr,
    left,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    rpad,
    size,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Two-digit years at or above the pivot map to 19xx; the rest map to 20xx.
CENTURY_PIVOT = 70

_MONTH_NAME = (
    r"jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    r"|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?"
)
_WEEKDAY = r"(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
_FILLER_WORDS = rf"(?<![a-z])(?:{_WEEKDAY}|st|nd|rd|th|the|of|on|at|t)(?![a-z])"
_TIMEZONE = r"(?: *(?:z|utc|gmt))?(?: *[+-][0-9]{1,2}(?::?[0-9]{2})?)?"
_TIME = (
    r"(?<![0-9])([0-9]{1,2})(?=:| *[ap]\.?m)"
    r"(?::([0-9]{1,2})(?::([0-9]{1,2})(?:[.,]([0-9]{1,6})[0-9]*)?)?)?"
    rf"(?: *([ap])\.?m\.?)?{_TIMEZONE}(?![0-9a-z:])"
)
_COMPACT_DATETIME = r"\A([0-9]{8})[t ]?([0-9]{2})([0-9]{2})([0-9]{2})"
_COMPACT_DATE = r"\A([0-9]{4}|[0-9]{2})([0-9]{2})([0-9]{2})(?![0-9])"
_SEPARATORS = r"[\s,./'-]+|(?<=[0-9])(?=[a-z])|(?<=[a-z])(?=[0-9])"


def split_date_text(cell: Column) -> Column:
    """Split a date string into a struct of ``clock`` (raw time of day) and ``words`` (tokens)."""
    text = lower(btrim(cell, lit(" \t\r\n,")))
    text = regexp_replace(text, rf"\A{_WEEKDAY}[\s,.]+", "")
    text = regexp_replace(text, _COMPACT_DATETIME, "$1 $2:$3:$4")
    text = regexp_replace(text, _COMPACT_DATE, "$1-$2-$3")
    date_text = regexp_replace(
        array_join(split(text, _TIME, 2), " "), _FILLER_WORDS, " "
    )
    tokens = split(trim(regexp_replace(date_text, _SEPARATORS, " ")), " ")
    return struct(regexp_extract(text, _TIME, 0).alias("clock"), tokens.alias("words"))


def parse_date_candidates(parts: Column, day_first: bool = False) -> Column:
    """Return the valid parses of a split date as ``(layout, time)`` structs, most likely first.

    Month-first is preferred to day-first unless ``day_first`` is set, and both to a leading
    two-digit year. Year-first is never a fallback for an invalid day, as in ``30-Feb-19``. Year,
    month and day are all required. Time zone offsets are ignored.
    """
    preferred_layouts = ["dmy", "mdy"] if day_first else ["mdy", "dmy"]
    layouts = array(*map(lit, [*preferred_layouts, "ymd"]))

    def parse_with_layout(layout: Column) -> Column:
        year, month, day = (
            try_element_at(parts["words"], instr(layout, x)) for x in "ymd"
        )
        date_text = concat_ws("-", _normalize_year(year), _normalize_month(month), day)
        is_date = (size(parts["words"]) == 3) & date_text.rlike(
            r"\A(?!0000)[0-9]{4}(-[0-9]{1,2}){2}\z"
        )
        timestamp = concat(
            date_text, lit(" "), _normalize_time(parts["clock"])
        ).try_cast("timestamp_ntz")
        return struct(layout.alias("layout"), when(is_date, timestamp).alias("time"))

    def drop_year_first_fallback(candidates: Column) -> Column:
        could_be_day = get(parts["words"], 0).rlike(r"\A(?:0[1-9]|[12][0-9]|3[01])\z")
        is_fallback = could_be_day & (get(candidates, 0)["layout"] == "ymd")
        return when(is_fallback, array()).otherwise(candidates)

    candidates = F.filter(
        transform(layouts, parse_with_layout), lambda parsed: parsed["time"].isNotNull()
    )
    return transform(array(candidates), drop_year_first_fallback)[0]


def _normalize_year(token: Column) -> Column:
    century = when(token >= str(CENTURY_PIVOT), "19").otherwise("20")
    return when(length(token) == 2, concat(century, token)).otherwise(token)


def _normalize_month(token: Column) -> Column:
    month_number = array_position(lit(list(MONTHS)), left(token, lit(3)))
    return when(
        token.rlike(rf"\A(?:{_MONTH_NAME})\z"), month_number.cast("string")
    ).otherwise(token)


def _normalize_time(time_text: Column) -> Column:
    """Format a time as 24-hour ``H:M:S.f``. Return null for an hour above 12 with am or pm."""
    hour, minute, second, fraction, am_pm = (
        regexp_extract(time_text, _TIME, n) for n in range(1, 6)
    )
    raw_hour = lpad(hour, 2, "0").cast("int")
    hour_24 = when(am_pm == "", raw_hour).when(
        raw_hour <= 12, raw_hour % 12 + when(am_pm == "p", 12).otherwise(0)
    )
    minute_second = concat_ws(":", lit(""), lpad(minute, 2, "0"), lpad(second, 2, "0"))
    return concat(
        hour_24.cast("string"), minute_second, lit("."), rpad(fraction, 6, "0")
    )
