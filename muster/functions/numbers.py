"""Parsing of numeric ids from strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    when,
)

UNSIGNED_NUMBER = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER = rf"\A *+[+-]?{UNSIGNED_NUMBER} *+\z"

# One more digit than a bigint can hold, so that anything longer still overflows.
_OVERFLOW_DIGITS = 20


def parse_id(cell: Column) -> Column:
    """Parse a cell as a bigint, truncating toward zero. Return null if invalid or on overflow.

    Surrounding spaces, a sign, a fraction and an exponent are allowed: ``" 12"``, ``"12.7"`` and
    ``"1.2E+1"`` all parse to 12.
    """
    digits = when(cell.rlike(_INTEGER), cell).when(
        cell.rlike(_NUMBER), _extract_integer_part(cell)
    )
    return digits.try_cast("bigint")


def _extract_integer_part(number: Column) -> Column:
    """Extract the signed integer part using string ops, as doubles and decimals lose precision."""
    sign = regexp_extract(number, r"\A *(-?)", 1)
    significant_digits = regexp_replace(number, r"\A[ +\-0.]+|[eE].*|[. ]", "")
    fraction = regexp_extract(number, r"\.([0-9]*)", 1)
    exponent = regexp_extract(number, r"[eE](\S+)", 1).try_cast("double")
    num_digits = (
        length(significant_digits) - length(fraction) + coalesce(exponent, lit(0))
    )
    num_digits = least(greatest(num_digits, lit(0)), lit(_OVERFLOW_DIGITS)).cast("int")
    return concat(sign, lit("0"), rpad(significant_digits, num_digits, "0"))
