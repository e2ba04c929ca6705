"""Normalization of person names."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, trim, when


def normalize_name(name: Column) -> Column:
    """Lowercase and trim a name and collapse spaces and tabs. Keep accents and Unicode form."""
    has_extra_whitespace = name.contains("  ") | name.contains("\t")
    collapsed = when(
        has_extra_whitespace, regexp_replace(name, r"[ \t]+", " ")
    ).otherwise(name)
    return trim(lower(collapsed))
