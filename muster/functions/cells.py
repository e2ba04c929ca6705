"""Missing-value handling for string cells."""

import operator
from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Null markers used by spreadsheets and exports. Matching is case- and whitespace-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)


def is_missing(cell: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Return whether a cell is null or one of ``tokens``. The result is never null."""
    return cell.isNull() | cell.isin(*_to_literals(tokens))


def all_missing(
    cells: Iterable[Column], tokens: tuple[str, ...] = MISSING_TOKENS
) -> Column:
    """Return whether every cell in a record is missing."""
    return reduce(operator.and_, [is_missing(cell, tokens) for cell in cells])


def blank_if_missing(cell: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Replace missing values with the empty string."""
    return when(is_missing(cell, tokens), "").otherwise(cell)


@cache
def _to_literals(tokens: tuple[str, ...]) -> tuple[Column, ...]:
    return tuple(map(lit, tokens))
