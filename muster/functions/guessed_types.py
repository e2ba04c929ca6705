"""Column type inference and the resulting coercion of each cell. Missing cells must be null."""

import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    format_string,
    lit,
    min_by,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from muster.functions.numbers import UNSIGNED_NUMBER

# One bit flag per cell type, so the types found in a column combine into a single bitmask.
_GAP, _INTEGER, _UNSIGNED_INTEGER, _HUGE_INTEGER, _FLOAT, _TRUTH, _WORD = (
    2**n for n in range(7)
)

_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
_FLOAT_PATTERN = rf"(?i)\A\s*+[+-]?(?:{UNSIGNED_NUMBER}|inf|infinity)\s*+\z"
_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"
# String-to-integer conversion also accepts any Unicode digits, and underscores between them.
_INT_CASTABLE_PATTERN = r"(?U)\A\s*+[+-]?\d++(?:_\d++)*+\s*+\z"


def infer_cell_type(cell: Column) -> Column:
    """Return a cell's type flag, for use as input to ``infer_column_type``."""
    integer_type = (
        when(cell.try_cast("bigint").isNotNull(), _INTEGER)
        .when(cell.try_cast("double").between(0, 2.0**64), _UNSIGNED_INTEGER)
        .otherwise(_HUGE_INTEGER)
    )
    return (
        when(cell.isNull(), _GAP)
        .when(cell.rlike(_INTEGER_PATTERN), integer_type)
        .when(cell.rlike(_FLOAT_PATTERN), _FLOAT)
        .when(cell.rlike(_BOOLEAN_PATTERN), _TRUTH)
        .otherwise(_WORD)
    )


def infer_column_type(cell_type: Column, row_order: Column) -> Column:
    """Aggregate cell types into ``integer``, ``float``, ``truth`` (boolean) or ``text``."""

    def contains_only(type_mask: int) -> Column:
        return bit_or(cell_type).bitwiseOR(type_mask) == type_mask

    # Row order matters: a float triggers a fallback to float parsing, but an earlier integer
    # beyond 64 bits aborts numeric parsing.
    first_fallback_type = min_by(
        cell_type, when(cell_type.isin(_FLOAT, _HUGE_INTEGER), row_order)
    )
    return (
        when(contains_only(_INTEGER), "integer")
        .when(contains_only(_GAP | _INTEGER), "float")
        .when(
            contains_only(~(_TRUTH | _WORD)) & (first_fallback_type == _FLOAT), "float"
        )
        .when(contains_only(_GAP | _TRUTH), "truth")
        .otherwise("text")
    )


def coerce_to_integer(cell: Column, inferred_type: Column) -> Column:
    """Coerce a cell to a struct of ``converts`` and ``infinite`` flags and a bigint ``value``."""
    number = cell.try_cast("double")
    is_infinite = F.abs(number).eqNullSafe(float("inf"))
    from_float = struct(
        (number.isNotNull() & ~is_infinite).alias("converts"),
        is_infinite.alias("infinite"),
        when(number < 2.0**63, number.try_cast("bigint")).alias("value"),
    )
    normalized = translate(
        regexp_replace(cell, r"(?U)[\s_]", ""), *_build_digit_translation()
    )
    digits = when(cell.rlike(_INTEGER_PATTERN), cell).when(
        cell.rlike(_INT_CASTABLE_PATTERN), normalized
    )
    from_text = struct(
        digits.isNotNull().alias("converts"),
        lit(False).alias("infinite"),
        digits.try_cast("bigint").alias("value"),
    )
    return when(inferred_type == "float", from_float).otherwise(from_text)


def coerce_to_text(cell: Column, inferred_type: Column) -> Column:
    """Cast a cell to the inferred type and back to a string. Missing cells become ``""``."""
    return (
        when(cell.isNull(), "")
        .when(inferred_type == "integer", cell.try_cast("bigint").cast("string"))
        .when(inferred_type == "float", _format_float(cell.try_cast("double")))
        .when(
            inferred_type == "truth",
            cell.try_cast("boolean").cast("int").cast("string"),
        )
        .otherwise(cell)
    )


def _format_float(number: Column) -> Column:
    """Format a float with up to 15 significant digits and at least one decimal place."""
    with_decimal_point = regexp_replace(
        format_string("%.15g", number), r"\A(-?[0-9]+)\z", "$1.0"
    )
    trimmed = regexp_replace(with_decimal_point, r"(\.[0-9]+?)0+(?=e|\z)", "$1")
    return replace(trimmed, lit("Infinity"), lit("Inf"))


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return all Unicode decimal digits and their ASCII equivalents, for ``F.translate``."""
    digits = "".join(filter(str.isdecimal, map(chr, range(sys.maxunicode + 1))))
    return digits, "".join(str(int(digit)) for digit in digits)
