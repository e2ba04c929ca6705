"""Test upload replay against a sequential reference loader. All test files are synthetic."""

import io
import sqlite3
from contextlib import closing
from functools import partial

import pandas as pd
import pytest

from muster import jobs
from muster.functions.cells import MISSING_TOKENS
from tests import one_by_one
from tests.support import assert_same_rows, parse_timestamp, read_table, rows


def run_reference_load(source):
    stored = [
        read_table(source, name) for name in ("departments", "jobs", "hired_employees")
    ]
    tables = one_by_one.ReferenceTables(*stored)
    uploads = sorted(read_table(source, "uploads"))
    return tables, [
        (upload_id, *tables.load(*files)) for upload_id, _, *files in uploads
    ]


def test_edge_case_uploads_cover_every_status(awkward_source):
    assert (
        len({status for _, status, _, _ in run_reference_load(awkward_source)[1]}) == 7
    )


def cast_to_sqlite_text(value) -> str:
    with closing(sqlite3.connect(":memory:")) as connection:
        return connection.execute("SELECT CAST(? AS TEXT)", [value]).fetchone()[0]


def load_with_inferred_types(content) -> dict:
    """Return the rows stored when pandas infers the column types, keyed by record number."""
    read_csv = partial(
        pd.read_csv, header=None, keep_default_na=False, na_values=MISSING_TOKENS
    )
    stored = {}
    try:
        pdf = read_csv(io.BytesIO(content), float_precision="round_trip").astype(object)
        if pdf.shape[1] != 5:
            return {}
        for record_no, cells in enumerate(
            pdf.where(pdf.notna(), "").values.tolist(), 1
        ):
            if one_by_one.parse_time(str(cells[2])) and (
                ids := coerce_ids_to_int(cells)
            ):
                stored[record_no] = (ids[0], cast_to_sqlite_text(cells[1]), *ids[1:])
    except (pd.errors.ParserError, OverflowError):
        return {}
    return stored


def coerce_ids_to_int(cells):
    try:
        ids = [int(cells[position]) for position in (0, 3, 4)]
    except ValueError:
        return None
    return [int(cast_to_sqlite_text(value)) for value in ids]


def expected_differences(source):
    for upload_id, *_, content in read_table(source, "uploads"):
        _, records = one_by_one.read_file(content, 5)
        legacy_rows = load_with_inferred_types(content) if records else {}
        for record_no, record in enumerate(records or [], 1):
            parsed = next(
                map(one_by_one.parse_hire, one_by_one.normalize_records([record])), None
            )
            reference_row = (*parsed[:2], *parsed[3:]) if parsed else (None,) * 4
            legacy_row = legacy_rows.get(record_no, (None,) * 4)
            if reference_row != legacy_row:
                yield (upload_id, record_no, *reference_row, *legacy_row)


TYPE_INFERENCE_CASES = {
    "1,Ana,T,1,1\n2.0,Bo,T,1,1": None,
    "x,Ana,T,1,1\n2.0,Bo,T,1,1\n3,Cy,T,1,1": ("skipped", "text_id_column"),
    "9007199254740993,Ana,T,1,1\n,Bo,T,1,1": (
        "stored_differently",
        "floating_id_column",
    ),
    "9007199254740993,Ana,T,1,1\n2,Bo,T,1.5,1": None,
    "1,007,T,1,1\n2,8,T,1,1": ("stored_differently", "converted_name_column"),
    "1,007,T,1,1\n2,,T,1,1\n3,1e20,T,1,1\n4,0.50,T,1,1": (
        "stored_differently",
        "converted_name_column",
    ),
    "1,True,T,1,1": ("stored_differently", "converted_name_column"),
    "1_000,Ana,T,1,1": ("not_skipped", "lenient_id_reading"),
    "1,Ana\n2,Bo,T,1,1": ("file_refused", "record_width"),
    "1,Ana,T,1,1\n2,Bo,T,1,1,": ("file_refused", "record_width"),
    "1,Ana,T,1,1\ninf,Bo,T,1,1": ("file_refused", "id_overflow"),
    "1,Ana,T,1,1\n99999999999999999999999,Bo,T,1,1": ("file_refused", "id_overflow"),
    "1,Ana,T,1,1\n99999999999999999999999,Bo,,1,1": None,
}


@pytest.fixture
def guessing_source(make_source):
    files = [
        text.replace(",T,", ",2021-01-01T00:00:00Z,").encode()
        for text in TYPE_INFERENCE_CASES
    ]
    return make_source(
        uploads=[
            (n, parse_timestamp("2023-01-01"), None, None, f)
            for n, f in enumerate(files)
        ]
    )


@pytest.mark.parametrize("folder", ["guessing", "sample", "awkward", "empty"])
def test_parity_reports_exact_differences_from_pandas_loader(spark, request, folder):
    source = request.getfixturevalue(f"{folder}_source")
    actual = jobs.legacy_loader_parity(spark, source).drop("difference", "cause")
    assert_same_rows(rows(actual), expected_differences(source))


def test_parity_reports_cause_of_each_difference(spark, guessing_source):
    actual = jobs.legacy_loader_parity(spark, guessing_source).select(
        "upload_id", "difference", "cause"
    )
    assert set(rows(actual)) == {
        (n, *expected)
        for n, expected in enumerate(TYPE_INFERENCE_CASES.values())
        if expected
    }
