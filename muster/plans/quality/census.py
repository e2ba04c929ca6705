"""Row counts for the tables in a store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from muster.operators.merge import union_by_name
from muster.store.tables import read_all_tables, open_working_store
from muster.store.versions import Snapshot


def count_table_rows(snapshot: Snapshot) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table in the snapshot."""
    return union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in read_all_tables(snapshot).items()
    )


def table_census(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Report the ``row_count`` of each table in a store.

    If any of the three main tables is missing, it is first created as an empty table.
    """
    return count_table_rows(open_working_store(spark, source, store).snapshot())
