"""Tests for the store state left by the batch writers after a first run, a rerun or a failure."""

import pytest
from pyspark.sql.functions import expr, lit

from muster import jobs
from muster.operators.ordering import MAX_GROUP_ROWS_CONF
from muster.plans.batches import merging
from muster.plans.batches.live_reports import quarterly_table_name
from muster.schemas import HIRES
from muster.store import tables
from muster.store.tables import (
    PENDING_HIRES,
    ensure_partitioned_by_year,
    open_tables,
    open_working_store,
)
from muster.store.versions import Store, Transaction
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    make_hire,
    rows,
    sent,
    stop,
)

DIMENSION_TABLES = {
    "departments": [(1, "Alpha"), (2, "Beta")],
    "jobs": [(1, "Analyst")],
}


def table(spark, location, name):
    return Store(spark, location).snapshot().read(name)


def test_upsert_is_idempotent_and_quarantines_incomplete_rows_once(
    spark, make_source, location
):
    incomplete_row = sent(3, make_hire(1, name=None))
    batches = [
        sent(2, make_hire(1, job_id=None)),
        sent(1, make_hire(1, name="Early")),
        incomplete_row,
        incomplete_row,
    ]
    source = make_source(
        hired_employees=[make_hire(1), make_hire(2)], hire_batches=batches
    )
    for _ in range(2):
        merged_df = jobs.upsert_hire_batches(spark, source, location)
        assert_same_rows(rows(merged_df), [make_hire(1, job_id=None), make_hire(2)])
        assert rows(table(spark, location, merging.INCOMPLETE_ROWS)) == [incomplete_row]


@pytest.mark.parametrize(
    "job",
    [
        jobs.upsert_hire_batches,
        jobs.rewrite_changed_years,
        jobs.refresh_quarterly_report,
    ],
)
def test_late_arriving_older_row_is_ignored_even_after_noop_update(
    spark, make_source, location, job
):
    job(
        spark,
        make_source(
            hired_employees=[make_hire(1)], hire_batches=[sent(20, make_hire(1))]
        ),
        location,
    )
    job(
        spark,
        make_source(
            hire_batches=[sent(10, make_hire(1, name="Late")), sent(11, make_hire(2))]
        ),
        location,
    )
    assert_same_rows(
        rows(open_tables(spark, location).hires), [make_hire(1), make_hire(2)]
    )


def test_failure_during_write_leaves_table_unchanged(
    spark, make_source, location, monkeypatch
):
    source = make_source(
        hired_employees=[make_hire(1)], hire_batches=[sent(1, make_hire(1, name="New"))]
    )
    monkeypatch.setattr(Transaction, "replace_years", stop)
    with pytest.raises(SimulatedJobFailure):
        jobs.upsert_hire_batches(spark, source, location)
    assert rows(open_tables(spark, location).hires) == [make_hire(1)]


def test_table_failing_reconciliation_is_not_committed(
    spark, make_source, location, monkeypatch
):
    source = make_source(
        hired_employees=[make_hire(1)], hire_batches=[sent(1, make_hire(2))]
    )
    original_replace_years = Transaction.replace_years

    def replace_with_corrupt_rows(transaction, name, hires, *args, **kwargs):
        return original_replace_years(
            transaction, name, hires.withColumn("name", lit("?")), *args, **kwargs
        )

    monkeypatch.setattr(Transaction, "replace_years", replace_with_corrupt_rows)
    with pytest.raises(merging.ReconciliationError):
        jobs.upsert_hire_batches(spark, source, location)
    assert rows(open_tables(spark, location).hires) == [make_hire(1)]


@pytest.mark.parametrize("pending_share", [0, 1000], ids=["folded", "pending"])
@pytest.mark.parametrize("fault", ["dropped", "changed"])
def test_reconciliation_detects_corrupt_write_of_pending_hires(
    spark, make_source, location, monkeypatch, pending_share, fault
):
    source = make_source(
        hired_employees=[make_hire(1)],
        hire_batches=[sent(1, make_hire(2)), sent(2, make_hire(3))],
    )
    original_append = Transaction.append

    def append_with_fault(transaction, name, df):
        if name == PENDING_HIRES and fault == "dropped":
            df = df.filter("id != 2")
        elif name == PENDING_HIRES:
            df = df.withColumn("name", expr("if(id = 2, '?', name)"))
        return original_append(transaction, name, df)

    monkeypatch.setattr(tables, "MAX_PENDING_SHARE", pending_share)
    monkeypatch.setattr(Transaction, "append", append_with_fault)
    with pytest.raises(merging.ReconciliationError):
        jobs.upsert_hire_batches(spark, source, location)
    assert rows(open_tables(spark, location).hires) == [make_hire(1)]


def test_rolled_back_batch_is_logged_with_cause(spark, make_source, location):
    batches = [
        sent(1, make_hire(1), batch_id=1),
        sent(2, make_hire(1, name="Lost"), batch_id=2),
        sent(3, make_hire(None, time=None), batch_id=2),
    ]
    merged_df = jobs.commit_batches_atomically(
        spark, make_source(hire_batches=batches), location
    )
    assert rows(merged_df) == [(*make_hire(1), 1)]
    assert rows(table(spark, location, merging.ROLLED_BACK_BATCHES)) == [
        (2, 3, ["id", "hire_datetime"])
    ]


def test_rolled_back_batch_can_be_corrected_and_resubmitted(
    spark, make_source, location
):
    for name, expected in [(None, []), ("Ana", [(*make_hire(1), 1)])]:
        source = make_source(hire_batches=[sent(1, make_hire(1, name=name))])
        assert rows(jobs.commit_batches_atomically(spark, source, location)) == expected


def test_append_adds_only_entirely_new_batches_and_is_idempotent(
    spark, make_source, location
):
    batches = [
        sent(1, make_hire(2)),
        sent(1, make_hire(2)),
        sent(2, make_hire(1), 2),
        sent(3, make_hire(3), 2),
    ]
    source = make_source(hired_employees=[make_hire(1)], hire_batches=batches)
    assert rows(jobs.append_new_batches(spark, source, location)) == [
        (*make_hire(2), 1)
    ]
    assert rows(jobs.append_new_batches(spark, source, location)) == []
    assert rows(table(spark, location, merging.UNAPPENDED_BATCHES)) == [(2, 2, 1)]
    assert_same_rows(
        rows(open_tables(spark, location, 2021).hires), [make_hire(1), make_hire(2)]
    )

    jobs.append_new_batches(
        spark, make_source(hire_batches=[sent(4, make_hire(2), 3)]), location
    )
    assert sorted(rows(table(spark, location, merging.UNAPPENDED_BATCHES))) == [
        (2, 2, 1),
        (3, 1, 0),
    ]


def test_rewrites_only_changed_year_partitions_in_one_commit(
    spark, make_source, location
):
    existing_hires = [
        make_hire(1, "2018-01-01"),
        make_hire(2, "2019-01-01"),
        make_hire(3, "2020-01-01"),
    ]
    batches = [sent(1, existing_hires[1]), sent(2, make_hire(3, "2021-01-01"))]
    source = make_source(hired_employees=existing_hires, hire_batches=batches)
    store = open_working_store(spark, source, location)
    with store.transaction() as before:
        ensure_partitioned_by_year(before)

    summary_df = jobs.rewrite_changed_years(spark, source, location)
    assert_same_rows(
        rows(summary_df.select("hire_year", "rows_after", "rewritten")),
        [(2018, 1, False), (2019, 1, False), (2020, 0, True), (2021, 1, True)],
    )
    after = store.snapshot()
    old_folders = set(before.folders(HIRES.name))
    new_folders = set(after.folders(HIRES.name))
    assert {folder.year for folder in old_folders & new_folders} == {2018, 2019}
    assert {folder.year for folder in new_folders - old_folders} == {2021}
    assert after.version == before.version + 1

    assert (
        not jobs.rewrite_changed_years(spark, source, location)
        .filter("rewritten")
        .count()
    )
    assert set(store.snapshot().folders(HIRES.name)) == new_folders


def test_partition_rewrite_preserves_pending_rows_of_other_years(
    spark, make_source, location, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_SHARE", 1000)
    existing_hires = [
        make_hire(1, "2018-01-01"),
        make_hire(2, "2019-01-01"),
        make_hire(3, "2019-01-01"),
    ]
    updated_hires = [
        make_hire(1, "2018-02-02"),
        make_hire(2, "2020-01-01"),
        make_hire(3, "2019-03-03"),
    ]
    batches = [sent(1, updated_hires[0]), sent(2, updated_hires[1])]
    jobs.rewrite_changed_years(
        spark, make_source(hired_employees=existing_hires), location
    )
    jobs.upsert_hire_batches(spark, make_source(hire_batches=batches), location)
    old_folders = set(Store(spark, location).snapshot().folders(HIRES.name))

    jobs.rewrite_changed_years(
        spark, make_source(hire_batches=[sent(3, updated_hires[2])]), location
    )
    new_folders = set(Store(spark, location).snapshot().folders(HIRES.name))
    assert {folder.year for folder in old_folders ^ new_folders} == {2019}
    assert_same_rows(rows(open_tables(spark, location).hires), updated_hires)


def test_report_refresh_drops_empty_groups_and_is_idempotent(
    spark, make_source, location
):
    batches = [sent(1, make_hire(1, "2021-05-01", department_id=2))]
    source = make_source(
        **DIMENSION_TABLES, hired_employees=[make_hire(1)], hire_batches=batches
    )
    for expected_statuses in ({"Alpha": "removed", "Beta": "added"}, {"Beta": "same"}):
        changes_df = jobs.refresh_quarterly_report(spark, source, location)
        assert (
            dict(rows(changes_df.select("department", "status"))) == expected_statuses
        )
        assert rows(table(spark, location, quarterly_table_name(2021))) == [
            ("Beta", "Analyst", 0, 1, 0, 0)
        ]


def test_repaired_hire_does_not_block_later_upserts(spark, make_source, location):
    staged_rows = [(5000, 9, "1", "Ana", " 2021-02-01T00:00:00Z,", "1", "NA")]
    jobs.repair_rejected_hires(
        spark, make_source(staged_hires=staged_rows), location, apply=True
    )
    assert rows(open_tables(spark, location).hires) == [make_hire(1, job_id=None)]
    corrected_df = jobs.upsert_hire_batches(
        spark, make_source(hire_batches=[sent(7, make_hire(1))]), location
    )
    assert rows(corrected_df) == [make_hire(1)]


@pytest.mark.parametrize(
    "limit", ["100000", "4", "1"], ids=["none hot", "some hot", "all hot"]
)
def test_deduplication_of_edge_cases_is_independent_of_hot_key_threshold(
    spark, make_source, settings, limit
):
    # These rows and their data quality issues are synthetic.
    batches = [
        *[sent(2, make_hire(1, job_id=None))] * 2,
        sent(2, make_hire(1, job_id=None), received="2023-02-01"),
        *[sent(1, make_hire(1, name="Early"))] * 2,
        sent(3, make_hire(1, name=None)),
        sent(4, make_hire(1, name=""), batch_id=2),
        sent(5, make_hire(None)),
        sent(6, make_hire(2, time=None)),
        sent(7, make_hire(2, department_id=None)),
        *[sent(seq, make_hire(1), batch_id=None) for seq in (8, 9, 9)],
        sent(10, make_hire(3)),
        sent(10, make_hire(3, name="No copy")),
        sent(11, make_hire(3)),
        sent(None, make_hire(4)),
        sent(11, make_hire(4)),
        sent(None, make_hire(5)),
    ]
    with settings({MAX_GROUP_ROWS_CONF: limit}):
        latest_rows = rows(
            jobs.keep_last_in_batch(spark, make_source(hire_batches=batches))
        )
        assert rows(jobs.keep_last_in_batch(spark, make_source())) == []
    assert_same_rows(
        latest_rows,
        [
            (1, *make_hire(1, job_id=None), 2, 1),
            (2, *make_hire(1, name=""), 4, 0),
            (None, *make_hire(1), 9, 1),
            (1, *make_hire(3), 11, 2),
            (1, *make_hire(4), 11, 1),
            (1, 5, None, None, None, None, None, 0),
        ],
    )


def test_batch_size_limit_is_1000_rows(spark, make_source):
    batches = [
        sent(seq, make_hire(1), batch_id=1 if seq < 1000 else 2)
        for seq in [0, *range(2001)]
    ]
    sizes_df = jobs.check_batch_sizes(spark, make_source(hire_batches=batches))
    assert_same_rows(rows(sizes_df), [(1, 1000, 1, True), (2, 1001, 0, False)])
