"""Test helpers for writing input data and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from muster.schemas import DIMENSIONS, HIRES, HIRE_COLUMNS, INPUT_SCHEMAS
from muster.statements import load_sql

SCHEMAS = {
    **INPUT_SCHEMAS,
    **{table.name: table.schema for table in DIMENSIONS},
    HIRES.name: HIRES.schema[: len(HIRE_COLUMNS)],
}

parse_timestamp = datetime.fromisoformat


def make_arrow_table(schema: StructType, table_rows) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in table_rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(spark, schema_ddl: str, table_rows):
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(make_arrow_table(schema, table_rows), schema)


def write_table(path, name, table_rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[name], table_rows), path)


def write_source(source_dir, **tables) -> str:
    assert tables.keys() <= SCHEMAS.keys()
    for name in SCHEMAS:
        write_table(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def read_table(source, name) -> list[tuple]:
    return to_tuples(pq.read_table(f"{source}/{name}.parquet"))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def rows(df) -> list[tuple]:
    return to_tuples(df.toArrow())


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with floats rounded to ten significant digits."""

    def to_multiset(table_rows):
        return Counter(
            repr(
                [
                    float(f"{value:.10g}") if isinstance(value, float) else value
                    for value in row
                ]
            )
            for row in table_rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def run_duckdb_query(source, name) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        return connection.sql(load_sql(name)).to_arrow_table()


def to_line_rows(text: str) -> list[tuple]:
    """Split a file's text into (line number, line) rows, numbered from 1."""
    return list(enumerate(text.split("\n"), 1))


def make_hire(id, time="2021-02-01", department_id=1, job_id=1, name="Ana") -> tuple:
    return (id, name, time and parse_timestamp(time), department_id, job_id)


def sent(seq, hire_row, batch_id=1, received="2023-01-10") -> tuple:
    return (seq, batch_id, parse_timestamp(received), *hire_row)


def executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def count_shuffled_records(df) -> int:
    """Execute the DataFrame and count the records written by all shuffles in its own plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        if name == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            nodes.append(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        nodes += [children.apply(index) for index in range(children.size())]
    return total


@contextmanager
def override_spark_conf(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*args, **kwargs):
    raise SimulatedJobFailure
