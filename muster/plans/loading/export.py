"""Export a store as a CSV delivery, so that it can be rebuilt elsewhere."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    substring_index,
    translate,
    when,
)

from muster.functions import csv
from muster.functions.cells import is_missing
from muster.operators.merge import union_by_name
from muster.schemas import HIRES, HIRE_ID_COLUMNS, TABLES, Table
from muster.session import run_concurrently
from muster.sources.csv_files import read_records, split_cells
from muster.store.editions import publish
from muster.store.scratch import materialize, scratch_path
from muster.store.tables import open_tables


def export_csv_delivery(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Export a store snapshot to ``folder`` as the three CSV files that a load expects.

    Each file is a directory of part files, and a rerun overwrites the previous export. Returns the
    records as read back. ``reload`` gives each record's round-trip status: ``skipped`` for a hire
    without a job, ``altered`` if its name parses as missing or its timestamp was truncated to
    seconds, and ``same`` otherwise.
    """
    tables, folder = open_tables(spark, source), folder or scratch_path(spark)
    table_dfs = tables.departments, tables.jobs, tables.hires
    exports = [
        partial(_export_table, table, rows, folder)
        for table, rows in zip(TABLES, table_dfs)
    ]
    exported = union_by_name(run_concurrently(spark, exports))
    return exported.select("table_name", *HIRES.csv_fields, "reload")


def _export_table(table: Table, rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{table.name}.csv"
    publish(_lines(table, rows), path, "text", "csv")
    raw_df = split_cells(read_records(rows.sparkSession, path), table.csv_fields)
    typed = raw_df.filter(isnotnull("id")).withColumns(
        {
            **{
                name: col(name).cast("bigint")
                for name in HIRE_ID_COLUMNS
                if name in raw_df.columns
            },
            "name": coalesce(table.name_column, lit("")),
            "table_name": lit(table.name),
        }
    )
    name_status = when(
        (col("name") != "") & is_missing(col("name")), "altered"
    ).otherwise("same")
    if table is not HIRES:
        return typed.withColumn("reload", name_status)
    truncated_ids = materialize(
        rows.filter(_hire_datetime_string().contains(".")).select(
            "id", lit(True).alias("cut")
        )
    )
    reload_status = (
        when(isnull("job_id"), "skipped")
        .when(col("cut"), "altered")
        .otherwise(name_status)
    )
    return typed.join(truncated_ids, "id", "left").withColumn("reload", reload_status)


def _lines(table: Table, rows: DataFrame) -> DataFrame:
    if rows.isEmpty():
        # Write one blank record: a load rejects a file with no records, but skips blank ones.
        return rows.sparkSession.range(0, 1, numPartitions=1).select(lit(","))
    if table is HIRES:
        iso_seconds = translate(
            substring_index(_hire_datetime_string(), ".", 1), " ", "T"
        )
        rows = rows.withColumn("datetime", concat(iso_seconds, lit("Z")))
    return rows.select(
        csv.join_fields([col(name).cast("string") for name in table.csv_fields])
    )


def _hire_datetime_string() -> Column:
    return col("hire_datetime").cast("string")
