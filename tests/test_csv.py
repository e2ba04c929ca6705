"""Tests for reading CSV from uploads and large files. The malformed files are synthetic."""

import gzip
from itertools import product
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from muster import jobs
from muster.functions import csv
from muster.sources.csv_files import read_records, split_cells
from tests import one_by_one
from tests.support import parse_timestamp, make_dataframe, rows, count_shuffled_records


def read_csv_cells(spark, path) -> list[tuple]:
    records_df = read_records(spark, str(path)).filter(~csv.is_blank(col("line")))
    return rows(
        split_cells(records_df, ["id", "name"]).orderBy("line_no").drop("line_no")
    )


def test_split_cells_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"\\', repeat=length)
    ]
    df = make_dataframe(
        spark, "text string, line string", [(line, line) for line in lines]
    )
    for line, *actual in rows(split_cells(df, ["id", "name"])):
        status, records = one_by_one.read_file(line.encode(), 2)
        assert actual == (
            [*records[0], False] if status == "ok" else [None, None, True]
        ), line


def test_large_fields_and_files_are_not_truncated(spark, make_source):
    name = 'a "b",\n' * 50_000
    escaped_name = name.replace('"', '""')
    content = f'1,"{escaped_name}"{"," * 50_000}\n{" " * 200_000}\n' + "2,b\n" * 100_000
    source = make_source(
        uploads=[(1, parse_timestamp("2023-01-01"), None, None, content.encode())]
    )
    records_df = jobs.scan_upload_files(spark, source)
    assert records_df.count() == 100_001
    assert records_df.filter("record_no = 1").first()["name"] == name


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_quoted_line_breaks_are_preserved_across_file_splits(
    spark, settings, tmp_path, line_end
):
    rng = Random(5)
    names = [
        "plain",
        'in"side',
        '"a\nb"',
        '"\n"',
        '"\r\n\r\n,"',
        '"x""\n""\n"',
        '"1,\n2,""y"',
        '"\r"',
    ]
    lines = [f"{row_id},{rng.choice(names)}" for row_id in range(300)]
    content = ("\N{BYTE ORDER MARK}" + line_end.join(lines)).encode()
    (tmp_path / "file.csv").write_bytes(content)
    with settings({"spark.sql.files.maxPartitionBytes": "257"}):
        actual = read_csv_cells(spark, tmp_path / "file.csv")
    assert actual == [
        (*record, False) for record in one_by_one.read_file(content, 2)[1]
    ]


def test_unclosed_quote_does_not_affect_subsequent_records(spark, tmp_path):
    (tmp_path / "file.csv").write_text('1,"a\nb"\n2,"open\n3,c\n')
    assert read_csv_cells(spark, tmp_path / "file.csv") == [
        ("1", "a\nb", False),
        (None, None, True),
        ("3", "c", False),
    ]


@pytest.mark.parametrize("first_line", ["0,plain\n", '0,"two\rlines"\r'])
def test_file_with_carriage_returns_is_split_across_tasks(
    spark, settings, tmp_path, first_line
):
    (tmp_path / "file.csv").write_bytes((first_line + "1,name\r" * 5000).encode())
    with settings({"spark.sql.files.maxPartitionBytes": "4096"}):
        records_df = read_records(spark, str(tmp_path / "file.csv"))
    row_counts = [pq.read_metadata(file).num_rows for file in records_df.inputFiles()]
    assert records_df.count() == 5001 and max(row_counts) < 700


def test_unbalanced_quotes_do_not_merge_or_shuffle_lines(spark, settings, tmp_path):
    (tmp_path / "file.csv").write_text(
        '0,"open\n' + "1,name\n" * 5000 + '2,"Pa, Jr."\n'
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffled_records(read_records(spark, str(tmp_path / "file.csv"))) < 10
        )
    cells = read_csv_cells(spark, tmp_path / "file.csv")
    assert cells == [
        (None, None, True),
        *[("1", "name", False)] * 5000,
        ("2", "Pa, Jr.", False),
    ]


def test_directory_is_read_in_filename_order_and_invalid_utf8_lines_are_null(
    spark, tmp_path
):
    (tmp_path / "part-1.csv").write_bytes(b"1,a\n\n")
    (tmp_path / "part-2.csv.gz").write_bytes(
        gzip.compress(b"2,\xff\n3,longer than the first")
    )
    assert sorted(rows(read_records(spark, str(tmp_path)))) == [
        (1, "1,a"),
        (2, ""),
        (3, None),
        (4, "3,longer than the first"),
    ]
