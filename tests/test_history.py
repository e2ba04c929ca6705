"""Tests for history and sketches across incremental loads interleaved with upserts on one store."""

import pytest

from muster import jobs
from muster.plans.batches.history import HIRE_HISTORY
from muster.store.versions import Store
from tests.support import assert_same_rows, parse_timestamp, make_hire, rows, sent

INITIAL_TABLES = {
    "departments": [(1, "A"), (2, "B")],
    "hired_employees": [make_hire(1, name="Orig"), make_hire(2)],
}
JANUARY_BATCHES = [
    sent(1, make_hire(1, name="V2", department_id=2), received="2023-01-10"),
    sent(2, make_hire(1, name="V3"), received="2023-01-20"),
    sent(2, make_hire(1, name="V3"), received="2023-01-20"),
    sent(4, make_hire(2), received="2023-01-31"),
]
FEBRUARY_BATCHES = [
    sent(3, make_hire(2, name="Late", department_id=2), received="2023-01-31"),
    sent(5, make_hire(1, name="V4", department_id=2), received="2023-02-05"),
    sent(6, make_hire(3), received="2023-02-06"),
]
HISTORY_JOBS = [
    jobs.hire_version_history,
    jobs.department_reassignments,
    jobs.report_as_of_month_ends,
    jobs.approx_ids_touched,
]


def test_incremental_loads_with_interleaved_upserts_match_full_load(
    spark, make_source, location
):
    full_source = make_source(
        **INITIAL_TABLES, hire_batches=JANUARY_BATCHES + FEBRUARY_BATCHES
    )
    expected_results = [rows(job(spark, full_source)) for job in HISTORY_JOBS]
    january_source = make_source(**INITIAL_TABLES, hire_batches=JANUARY_BATCHES)
    february_source = make_source(hire_batches=FEBRUARY_BATCHES)
    jobs.hire_version_history(spark, january_source, location)
    jobs.approx_ids_touched(spark, january_source, location)
    for upsert_source in (january_source, february_source):
        jobs.upsert_hire_batches(spark, upsert_source, location)
        for job, expected in zip(HISTORY_JOBS, expected_results):
            assert_same_rows(rows(job(spark, february_source, location)), expected)

    history_df = (
        Store(spark, location).snapshot().read(HIRE_HISTORY).orderBy("id", "version")
    )
    assert [
        row[1] for row in rows(history_df)
    ] == "Orig V2 V3 V4 Ana Late Ana Ana".split()


@pytest.mark.parametrize("job", HISTORY_JOBS[:3])
def test_upserted_row_keeps_its_seq_position_in_history(
    spark, make_source, location, job
):
    source = make_source(
        departments=INITIAL_TABLES["departments"],
        hire_batches=JANUARY_BATCHES + FEBRUARY_BATCHES,
    )
    jobs.upsert_hire_batches(spark, source, location)
    assert_same_rows(rows(job(spark, source, location)), rows(job(spark, source)))
