"""Tests for concurrent execution, join strategy and fault tolerance."""

from threading import Barrier

import pytest

from muster import jobs
from muster.session import run_concurrently
from muster.store.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    materialize_for_join,
    materialize,
    scratch_path,
    scratch_scope,
    eager_shuffle_cleanup,
)
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    executed_plan,
    rows,
    stop,
)


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = Barrier(2, timeout=30)

    def run_step(result):
        barrier.wait()
        return result

    assert run_concurrently(
        spark, [lambda: run_step("first"), lambda: run_step("last")]
    ) == ["first", "last"]


def test_step_failure_propagates_after_other_steps_complete(spark):
    results = []
    with pytest.raises(SimulatedJobFailure):
        run_concurrently(spark, [stop, lambda: results.append(spark.range(5).count())])
    assert results == [5]


def test_steps_inherit_caller_scratch_scope(spark):
    def get_scratch_dir():
        return scratch_path(spark).rpartition("/")[0]

    outer_dir = get_scratch_dir()
    with scratch_scope(spark):
        assert (
            run_concurrently(spark, [get_scratch_dir])
            == [get_scratch_dir()]
            != [outer_dir]
        )
    assert get_scratch_dir() == outer_dir


@pytest.mark.parametrize(("limit", "broadcast"), [(5, True), (4, False)])
def test_join_side_is_broadcast_only_within_row_limit(
    spark, settings, limit, broadcast
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(100).join(
            materialize_for_join(spark.range(5), limit), "id", "left_semi"
        )
        assert ("BroadcastHashJoin" in executed_plan(joined_df)) == broadcast
        assert len(rows(joined_df)) == 5


def test_shuffle_cleanup_preserves_materialized_rows_and_restores_conf(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with pytest.raises(SimulatedJobFailure), eager_shuffle_cleanup(spark):
        materialized_df = materialize(
            spark.range(6).selectExpr("id % 2 AS odd").groupBy("odd").count()
        )
        stop()
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_value
    assert_same_rows(rows(materialized_df), [(0, 3), (1, 3)])


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize(
    "job",
    [jobs.department_rosters, jobs.department_reassignments, jobs.similar_hire_pairs],
)
def test_recomputation_after_shuffle_output_loss_is_deterministic(
    spark, awkward_source, job
):
    result_df = job(spark, awkward_source)
    expected = result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), expected)
