"""Projection helpers that prevent expensive expressions from being re-evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, so later filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions once per
    reference, which multiplies the cost of text parsing. Filters on a generator's output are not
    pushed down, so each column is produced by exploding a single-element array. Each column also
    gets its own codegen method, which keeps wide parsers under the JVM's JIT method size limit.
    """
    for name, column in columns.items():
        df = df.withColumn(name, explode(array(column)))
    return df
