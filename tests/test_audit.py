"""Audit trail and load log tests against the reference implementation. All files are synthetic."""

import os
from collections import Counter
from pathlib import Path

import pytest

from muster import jobs
from muster.schemas import TABLES
from muster.sources.landing import MARKER_FILE, read_finished_uploads
from muster.store.tables import open_working_store
from tests import one_by_one
from tests.support import assert_same_rows, make_dataframe, read_table, rows, stop

VALID_FILES = (
    b"1,Alpha",
    b"1,Analyst",
    b"1,Ana,2021-01-01T00:00:00Z,1,1\n1,Bo,2021-01-01T00:00:00Z,1,1",
)


def compute_reference_audit(source):
    tables = one_by_one.ReferenceTables(
        *(read_table(source, table.name) for table in TABLES)
    )
    current_rows = {row[:2]: (*row[2:], None) for row in tables.rows()}
    row_counts = Counter(name for name, _ in current_rows)
    audit_trail = []
    load_log = []
    for upload_id, _, *files in sorted(read_table(source, "uploads")):
        status, inserted, written_keys = tables.load(*files)[0], Counter(), set()
        for name, record_no, row in tables.applied:
            previous = current_rows.get((name, row[0]))
            action = (
                "insert"
                if previous is None
                else "unchanged" if previous[:4] == row[1:] else "update"
            )
            audit_trail.append(
                (upload_id, name, record_no, action, *row, *(previous or [None] * 5))
            )
            current_rows[name, row[0]] = (*row[1:], upload_id)
            inserted[name] += previous is None
            written_keys.add((name, row[0]))
        row_counts.update(inserted)
        for name in (table.name for table in TABLES):
            updated = sum(key[0] == name for key in written_keys) - inserted[name]
            load_log.append(
                (
                    upload_id,
                    name,
                    status,
                    inserted[name],
                    updated,
                    row_counts[name],
                    False,
                )
            )
    return audit_trail, load_log


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "the landing").mkdir()
    return tmp_path / "the landing"


def write_landing_upload(landing_dir, upload_id, files, finished_at=None):
    upload_dir = landing_dir / str(upload_id)
    upload_dir.mkdir(exist_ok=True)
    for table, content in zip(TABLES, files):
        if content is not None:
            (upload_dir / f"{table.name}.csv").write_bytes(content)
    if finished_at is not None:
        (upload_dir / MARKER_FILE).write_text("finished")
        os.utime(upload_dir / MARKER_FILE, (10**9 + finished_at,) * 2)


@pytest.mark.parametrize("mounted", [True, False])
def test_distinguishes_empty_from_missing_files_on_any_file_system(
    spark, landing, settings, mounted
):
    uploads = [(1, *VALID_FILES), (2, b"", None, b"\xff\x00"), (3, None, None, None)]
    for upload_id, *files in uploads:
        write_landing_upload(landing, upload_id, files, finished_at=upload_id)
    root_uri = landing.as_uri() if mounted else "viewfs://landing/all/the%20landing"
    markers = [(f"{root_uri}/{upload[0]}/{MARKER_FILE}", None) for upload in uploads]
    with settings({"fs.viewfs.mounttable.landing.link./all": landing.parent.as_uri()}):
        markers_df = make_dataframe(
            spark, "marker string, landed_at timestamp", markers
        )
        assert_same_rows(
            rows(read_finished_uploads(markers_df).drop("landed_at")), uploads
        )
