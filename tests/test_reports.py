"""Test row ordering, publishing and the tables written by reporting and cleaning jobs."""

import json

import pytest

from muster import jobs
from muster.plans.cleaning.dates import UNREADABLE_DATES
from muster.plans.reports.quarterly import QUARTERLY_REPORT
from muster.store.versions import Store
from tests.support import assert_same_rows, make_hire, rows, run_duckdb_query, sent


@pytest.mark.usefixtures("tiny_tasks")
def test_published_json_round_trips_in_order(spark, source):
    expected = [
        (report, position, record["department"], record)
        for report, query_name in [
            ("above_average", "departments_above_average"),
            ("quarterly", "quarterly_hires"),
        ]
        for position, record in enumerate(
            run_duckdb_query(source, query_name).to_pylist(), 1
        )
    ]
    published = sorted(rows(jobs.publish_reports_json(spark, source)))
    assert [(*row, json.loads(record)) for *row, record in published] == expected
    assert not any("\n" in record for *_, record in published)


def test_backfill_year_partition_can_be_read_and_overwritten_independently(
    spark, make_source, location
):
    source = make_source(
        departments=[(1, "Alpha")],
        jobs=[(1, "Analyst")],
        hired_employees=[make_hire(1, "2020-01-01"), make_hire(2, "2021-01-01")],
        hire_batches=[
            sent(1, make_hire(3, "2020-12-01")),
            sent(2, make_hire(4, "2021-12-01")),
        ],
    )
    jobs.quarterly_hires_all_years(spark, source, location)
    jobs.append_new_batches(spark, source, location)
    jobs.quarterly_hires_all_years(spark, source, location, only_year=2021)
    snapshot = Store(spark, location).snapshot()
    assert rows(snapshot.read(QUARTERLY_REPORT, [2020])) == [
        (2020, "Alpha", "Analyst", 1, 0, 0, 0)
    ]
    assert rows(snapshot.read(QUARTERLY_REPORT, [2021])) == [
        (2021, "Alpha", "Analyst", 1, 0, 0, 1)
    ]


def test_quarterly_report_groups_departments_by_name(spark, make_source):
    source = make_source(
        departments=[(1, "Alpha"), (2, "Alpha")],
        jobs=[(1, "Analyst")],
        hired_employees=[make_hire(1), make_hire(2, department_id=2)],
    )
    assert rows(jobs.quarterly_hires(spark, source)) == [
        ("Alpha", "Analyst", 2, 0, 0, 0)
    ]


def test_unusual_day_must_strictly_exceed_threshold(spark, make_source):
    days = (
        ["2021-01-01"] * 35
        + ["2021-01-29"] * 5
        + ["2021-01-30"] * 5
        + ["2021-06-01"] * 4
    )
    hires = [make_hire(hire_id, day) for hire_id, day in enumerate(days)]
    flagged = jobs.unusual_hiring_days(
        spark, make_source(departments=[(1, "")], hired_employees=hires)
    )
    assert {str(day): baseline for _, day, _, baseline in rows(flagged)} == {
        "2021-01-01": 0,
        "2021-01-30": 5 / 28,
    }


@pytest.mark.parametrize(
    ("columns", "recorded"),
    [
        (["datetime", "absent"], [(1, "datetime", " soon,")]),
        (["absent"], []),
    ],
)
def test_unparseable_dates_are_recorded(
    spark, make_source, location, columns, recorded
):
    dates = [" 2021-5-3T4:5:6Z,", " soon,", "NA", None]
    source = make_source(
        staged_hires=[
            (n, 1, "1", "Ana", date, "1", "1") for n, date in enumerate(dates)
        ]
    )
    jobs.normalize_date_columns(spark, source, location, columns)
    assert_same_rows(
        rows(Store(spark, location).snapshot().read(UNREADABLE_DATES)), recorded
    )
