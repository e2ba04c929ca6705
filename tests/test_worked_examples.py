"""Test small cases against hand-computed results. All names and malformed values are synthetic."""

from datetime import date
from functools import partial

import pytest

from muster import jobs
from muster.plans.batches.merging import HIRE_CHANGES
from muster.plans.cleaning.validation import STAGED_QUARANTINE
from muster.session import run_concurrently
from muster.store.tables import read_all_tables
from muster.store.versions import Store
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_hire,
    to_line_rows,
    rows,
    sent,
    write_source,
)

MAX_LENGTH_NAME = "\U0001f600" * 255
TIME = "2021-02-01T00:00:00Z"
PLAIN_TIME = "2021-02-01 00:00:00"

ANA = make_hire(1)
BO = make_hire(2, "2021-07-01", name="Bo", job_id=None)
CY = make_hire(3, "2020-01-01", name="Cy")
DI = make_hire(4, name="Di", department_id=9, job_id=9)
MAX_LENGTH_NAME_HIRE = make_hire(5, name=MAX_LENGTH_NAME, department_id=2, job_id=9)
RENAMED = make_hire(1, name=MAX_LENGTH_NAME + "x", job_id=None)
NEW = make_hire(6, name="Fi")

INPUT_TABLES = {
    "departments": [(1, "Alpha"), (2, ""), (3, "Idle")],
    "jobs": [(1, "Analyst"), (2, "Vacant")],
    "hired_employees": [ANA, BO, CY, DI, MAX_LENGTH_NAME_HIRE],
    "hire_batches": [
        sent(2, RENAMED),
        sent(1, ANA),
        sent(1, ANA),
        sent(3, make_hire(1, name=None, department_id=None)),
        sent(4, NEW, batch_id=2),
        sent(5, NEW, batch_id=2),
    ],
    "staged_hires": [
        (1, 1, "7", "Gu", TIME, "1", "1"),
        (2, 1, "7.0", "Gu", TIME, "1", "1"),
        (3, 1, "8", "Ha", f" {TIME},", "1", "1"),
        (4, 1, "x", None, TIME, "1", "NA"),
        (5, 2, None, "NA", "null", "", None),
    ],
    "uploads": [
        (1, parse_timestamp("2023-01-01"), b"4,Alpha", b"id,job\n\nNA,\nx,", b"same"),
        (2, parse_timestamp("2023-01-02"), b"4,Alpha", None, b"same"),
    ],
    "department_lines": to_line_rows("1,Alpha"),
    "job_lines": to_line_rows("9,Clerk"),
    "hire_lines": to_line_rows(f"7,Gu,{TIME},1,1\n \nbroken"),
}

EXPECTED_RESULTS = {
    "duplicate_hire_ids": [(1, True, 3, 3), (6, False, 2, 1)],
    "column_rule_violations": [
        ("hire_batches", 2, "name", "too_long", 256),
        ("hire_batches", 3, "name", "required", None),
        ("hire_batches", 3, "department_id", "required", None),
    ],
    "dimension_name_clashes": [
        ("departments", "Alpha", 1, True, None),
        ("departments", "Alpha", 4, False, 1),
    ],
    "orphan_hires": [(4, 9, 9, True, True), (5, 2, 9, False, True)],
    "report_coverage": [(2020, 1, 0, 0, 0, 1), (2021, 4, 1, 1, 1, 1)],
    "enrich_hires": [
        (*ANA, "Alpha", "Analyst"),
        (*BO, "Alpha", None),
        (*CY, "Alpha", "Analyst"),
        (*DI, None, None),
        (*MAX_LENGTH_NAME_HIRE, "", None),
    ],
    "department_rosters": [
        (1, "Alpha", 1, [{"id": row[0], "name": row[1]} for row in (ANA, BO, CY)]),
        (2, "", 1, [{"id": 5, "name": MAX_LENGTH_NAME}]),
        (3, "Idle", 1, []),
    ],
    "job_rosters": [
        (1, "Analyst", 1, *CY[:3]),
        (1, "Analyst", 2, *ANA[:3]),
        (2, "Vacant", 0, None, None, None),
    ],
    "mean_department_hires": [(2, 3, 1.5)],
    "hires_per_department": [
        (1, "Alpha", 2, 1.5, 2 / 3),
        (2, "", 1, 1.5, 1 / 3),
        (3, "Idle", 0, 1.5, 0.0),
    ],
    "top_jobs_per_department": [(1, "Alpha", 1, 1, "Analyst", 1, 1.0)],
    "quarterly_hires_with_totals": [
        ("pair", "Alpha", "Analyst", 1, 0, 0, 0, 1),
        ("department", "Alpha", None, 1, 0, 0, 0, 1),
        ("job", None, "Analyst", 1, 0, 0, 0, 1),
        ("total", None, None, 1, 0, 0, 0, 1),
    ],
    "distinct_date_values": [(TIME, 4, True), ("", 1, False)],
    "quarantine_hires": [
        (*INPUT_TABLES["staged_hires"][2], "bad_datetime"),
        (*INPUT_TABLES["staged_hires"][3], "bad_id"),
    ],
    "file_quality_summary": [
        (1, 4, 0, 1, 1, 0, 0, 1, 1, 0.5),
        (2, 1, 1, 0, 0, 0, 0, 0, 0, None),
    ],
    "keep_last_in_batch": [(1, *RENAMED, 2, 1), (2, *NEW, 5, 1)],
    "reconcile_batches": [(1, 3, 1, 0, 1, 1), (2, 2, 0, 2, 0, 0)],
    "upsert_change_feed": [
        (*RENAMED, "update", *ANA[1:]),
        (*NEW, "insert", *[None] * 4),
    ],
    "split_into_batches": [(1, f"7,Gu,{TIME},1,1", 1, 1), (3, "broken", 1, 2)],
    "repeated_uploads": [(2, 1, 1, False)],
    "check_dimension_ids": [(1, "jobs", 1, "id", "job"), (1, "jobs", 3, "x", "")],
    "accept_hires": [(1, *make_hire(7, name="Gu")), (2, *make_hire(7, name="Gu"))],
    "repair_rejected_hires": [(3, *make_hire(8, name="Ha"), True, False)],
    "clean_missing_values": [
        (1, "7", "Gu", TIME, "1", "1"),
        (2, "7.0", "Gu", TIME, "1", "1"),
        (3, "8", "Ha", f" {TIME},", "1", "1"),
        (4, "x", "", TIME, "1", ""),
    ],
    "normalize_date_columns": [
        (1, "7", "Gu", PLAIN_TIME, "1", "1"),
        (2, "7.0", "Gu", PLAIN_TIME, "1", "1"),
        (3, "8", "Ha", PLAIN_TIME, "1", "1"),
        (4, "x", None, PLAIN_TIME, "1", "NA"),
        (5, None, "NA", None, "", None),
    ],
    "coerce_timestamps": [
        *[(row_no, parse_timestamp(PLAIN_TIME), 2021, 1, 2) for row_no in (1, 2, 4)],
        *[(row_no, None, None, None, None) for row_no in (3, 5)],
    ],
    "profile_staged_columns": [
        ("id", 1, 4, 3, 0, 3, "7", 1),
        ("name", 2, 2, 0, 0, 2, "Gu", 2),
        ("datetime", 1, 2, 0, 3, 22, TIME, 3),
        ("department_id", 1, 1, 4, 0, 1, "1", 4),
        ("job_id", 2, 1, 3, 0, 1, "1", 3),
    ],
    "check_upload_files": [
        (1, "departments", "ok", 1, True),
        (1, "jobs", "ok", 3, True),
        (1, "hired_employees", "ok", 1, True),
        (2, "departments", "ok", 1, False),
        (2, "jobs", "missing", None, False),
        (2, "hired_employees", "ok", 1, False),
    ],
    "scan_upload_files": [(upload_id, 1, "same", *[None] * 4) for upload_id in (1, 2)],
    "scan_hire_csv": [
        (1, "7", "Gu", TIME, "1", "1", False),
        (3, "broken", *[None] * 4, False),
    ],
    "delivery_dry_run": [
        (1, "insert", 7, None),
        (2, "blank", None, None),
        (3, "rejected", None, None),
    ],
    "resolve_orphans": [("departments", 9, 1, 1, None), ("jobs", 9, 2, 2, "Clerk")],
    "quarterly_hires_all_years": [
        (year, "Alpha", "Analyst", 1, 0, 0, 0) for year in (2020, 2021)
    ],
    "departments_above_average_by_year": [(2021, 1, "Alpha", 2, 1.5, 1)],
    "compare_average_rules": [
        (1, "Alpha", 2, 1, True, False, True, False),
        (2, "", 1, 0, False, False, False, True),
        (3, "Idle", 0, 0, False, False, False, True),
    ],
    "quarterly_hiring_growth": [
        (1, 2020, 1, 1, 1, None, None),
        (1, 2020, 2, 0, 1, -1.0, None),
        (1, 2020, 3, 0, 1, None, None),
        (1, 2020, 4, 0, 1, None, None),
        (1, 2021, 1, 1, 2, None, 0.0),
        (1, 2021, 2, 0, 2, -1.0, None),
        (1, 2021, 3, 1, 3, None, None),
        (2, 2021, 1, 1, 1, None, None),
    ],
    "allocate_orphan_hires": [(1, 1, 1, 2.0)],
}

WRITER_JOBS = """
    append_new_batches approx_ids_touched commit_batches_atomically forecast_quarterly_hires
    hire_version_history normalize_date_columns quarantine_hires quarterly_hires_all_years
    refresh_quarterly_report repair_rejected_hires rewrite_changed_years suggest_departments
    upload_outcomes upsert_change_feed upsert_dimensions upsert_hire_batches
""".split()


@pytest.fixture(scope="module")
def worked_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, worked_source, job):
    assert_same_rows(
        rows(getattr(jobs, job)(spark, worked_source)), EXPECTED_RESULTS[job]
    )


def test_unusual_day_must_exceed_four_times_trailing_28_day_mean(spark, make_source):
    daily_counts = [
        (1, "2021-01-01", 35),
        (1, "2021-01-29", 5),  # Exactly four times 35 / 28.
        (
            1,
            "2021-01-30",
            5,
        ),  # The January 1 hires are 29 days back, outside the window.
        (2, "2021-01-30", 4),
        (9, "2021-01-30", 50),
    ]
    days = [
        (day, department)
        for department, day, count in daily_counts
        for _ in range(count)
    ]
    hires = [
        make_hire(hire_id, day, department, job_id=None)
        for hire_id, (day, department) in enumerate(days)
    ]
    source = make_source(departments=INPUT_TABLES["departments"], hired_employees=hires)
    assert_same_rows(
        rows(jobs.unusual_hiring_days(spark, source)),
        [(1, date(2021, 1, 1), 35, 0.0), (1, date(2021, 1, 30), 5, 5 / 28)],
    )


def test_identity_linking_uses_superseded_versions_and_ignores_blank_names(
    spark, make_source
):
    stored = [
        make_hire(1, name="Ana Gil"),
        make_hire(2, name=" ANA \t gil"),
        make_hire(3, "2021-03-01", name="Bo"),
        make_hire(4, name="Ána Gil"),
        make_hire(5, "2021-02-02", name="Ana Gil"),
        make_hire(6, name=""),
        make_hire(7, name=" "),
    ]
    batches = [
        sent(1, make_hire(2, "2021-03-01", name="bo")),
        sent(2, make_hire(2, name="Cy")),
        sent(3, make_hire(8, name="Ana Gil", department_id=None)),
    ]
    source = make_source(hired_employees=stored, hire_batches=batches)
    linked = jobs.link_hire_identities(spark, source)
    assert_same_rows(rows(linked), [(1, 1, 3), (2, 1, 3), (3, 1, 3)])


def test_writer_jobs_are_idempotent(spark, worked_source, tmp_path):
    def run_twice(job):
        store, states = Store(spark, tmp_path / job), []
        for _ in range(2):
            getattr(jobs, job)(spark, worked_source, store.location)
            states.append(
                {
                    name: rows(table)
                    for name, table in read_all_tables(store.snapshot()).items()
                }
            )
        assert states[0].keys() == states[1].keys(), job
        for name in states[0]:
            assert_same_rows(states[1][name], states[0][name])
        return states[1]

    tables_by_job = dict(
        zip(
            WRITER_JOBS,
            run_concurrently(spark, [partial(run_twice, job) for job in WRITER_JOBS]),
        )
    )
    assert_same_rows(
        tables_by_job["upsert_change_feed"][HIRE_CHANGES],
        EXPECTED_RESULTS["upsert_change_feed"],
    )
    assert_same_rows(
        tables_by_job["quarantine_hires"][STAGED_QUARANTINE],
        EXPECTED_RESULTS["quarantine_hires"],
    )
