"""Test the physical plan properties that the jobs rely on to scale."""

import re
from itertools import starmap

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id, when

from muster import jobs
from muster.operators.components import build_edges_by_key
from muster.plans.batches.rows import plan_merge
from muster.sources.inputs import read_input
from muster.store.tables import PENDING_HIRES, open_working_store
from muster.store.versions import Store
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_hire,
    read_table,
    rows,
    sent,
    count_shuffled_records,
)

# The JVM does not JIT-compile methods with more bytecode than this; they run interpreted.
JIT_METHOD_SIZE_LIMIT = 8000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def find_hire_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "hired_employees" in line
    ]


@pytest.fixture(autouse=True)
def whole_plan_text(settings):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def test_quarterly_report_scans_once_with_filter_pushdown_and_column_pruning(
    spark, sample_source
):
    (scan,) = find_hire_scans(executed_plan(jobs.quarterly_hires(spark, sample_source)))
    assert "GreaterThanOrEqual(hire_datetime,2021-01-01" in scan
    assert scan.endswith(
        "struct<hire_datetime:timestamp_ntz,department_id:bigint,job_id:bigint>"
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.departments_above_average,
        jobs.departments_above_average_known_job,
        jobs.hires_per_department,
        jobs.compare_average_rules,
        jobs.frequent_department_jobs,
    ],
)
def test_global_aggregate_reuses_exchange_without_cross_join(spark, sample_source, job):
    plan = executed_plan(job(spark, sample_source))
    assert "ReusedExchange [department_id" in plan
    assert not re.search("Cartesian|NestedLoop|Window", plan)


@pytest.mark.parametrize(
    "job", [jobs.enrich_hires, jobs.quarterly_hires, jobs.job_rosters]
)
def test_joins_respect_broadcast_threshold(spark, sample_source, settings, job):
    with settings(NO_BROADCAST_CONF):
        assert "Broadcast" not in executed_plan(job(spark, sample_source))


def test_small_batch_merge_does_not_shuffle_hires(spark, sample_source, make_source):
    batches = read_input(
        spark, make_source(hire_batches=[sent(1, make_hire(1))]), "hire_batches"
    )
    plan = executed_plan(plan_merge(batches, Store(spark, sample_source).snapshot()))
    plan_above_scan = plan[: plan.index(find_hire_scans(plan)[0])]
    assert plan_above_scan.rindex("BroadcastHashJoin") > plan_above_scan.rindex(
        "Exchange"
    )


@pytest.mark.parametrize(
    "report", [jobs.quarterly_hires, jobs.departments_above_average]
)
def test_reports_apply_pending_upserts_without_joining_on_id(
    spark, sample_source, make_source, location, settings, report
):
    hires = read_table(sample_source, "hired_employees")
    corrected = [
        make_hire(row[0], department_id=7, job_id=hires[0][4]) for row in hires[:40]
    ]
    store = open_working_store(spark, sample_source, location)
    for batch in (enumerate(hires[20:60]), enumerate(corrected, 100)):
        jobs.upsert_hire_batches(
            spark, make_source(hire_batches=starmap(sent, batch)), location
        )
    assert len(store.snapshot().folders(PENDING_HIRES)) == 2

    dimensions = {
        name: read_table(sample_source, name) for name in ("departments", "jobs")
    }
    compacted_source = make_source(**dimensions, hired_employees=corrected + hires[40:])
    with settings(NO_BROADCAST_CONF):
        result = report(spark, location)
        plan = executed_plan(result)
    assert "LeftAnti" not in plan and not any(
        "<id:" in scan for scan in find_hire_scans(plan)
    )
    assert_same_rows(result.collect(), rows(report(spark, compacted_source)))


def test_batch_deduplication_uses_one_shuffle_and_one_sort(spark, sample_source):
    deduplicated = jobs.keep_last_in_batch(spark, sample_source)
    assert count_shuffled_records(deduplicated) <= len(
        read_table(sample_source, "hire_batches")
    )
    operators = re.findall(
        r"\b(?:Exchange|Sort|HashAggregate)\b", executed_plan(deduplicated)
    )
    assert operators == ["Sort", "Exchange"]


@pytest.mark.usefixtures("tiny_tasks")
def test_large_batch_of_distinct_ids_is_shuffled_once_across_partitions(
    spark, make_source
):
    source = make_source(hire_batches=[sent(seq, make_hire(seq)) for seq in range(400)])
    deduplicated = jobs.keep_last_in_batch(spark, source)
    assert count_shuffled_records(deduplicated) == 400
    assert (
        max(
            count
            for _, count in rows(deduplicated.groupBy(spark_partition_id()).count())
        )
        < 100
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_hot_id_in_batch_is_pre_aggregated_before_final_shuffle(spark, make_source):
    hot_rows = [sent(seq, make_hire(1)) for seq in range(100)] * 10
    deduplicated = jobs.keep_last_in_batch(
        spark, make_source(hire_batches=[*hot_rows, sent(100, make_hire(2))])
    )
    assert count_shuffled_records(deduplicated) < 120
    assert re.search(
        r"Exchange hashpartitioning\([^)]*seq", executed_plan(deduplicated)
    )
    assert_same_rows(
        rows(deduplicated), [(1, *make_hire(1), 99, 99), (1, *make_hire(2), 100, 0)]
    )


def test_audit_sample_applies_group_limit_before_shuffle(spark, sample_source):
    plan = executed_plan(jobs.sample_hires_for_audit(spark, sample_source))
    assert re.search(r"WindowGroupLimit .* 25, Partial", plan)


def test_joining_aggregate_back_uses_skew_join_for_hot_key(spark, settings):
    key = when(col("id") % 3 == 0, -1).otherwise(floor(col("id") / 2))
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "40",
    }
    with settings(NO_BROADCAST_CONF | skew_join_conf):
        df = spark.range(0, 30_000, numPartitions=8).withColumn("key", key)
        assert "skew=true" in executed_plan(build_edges_by_key(df, ["key"]))


def test_pair_generation_for_identical_hires_is_parallelized(spark, make_source):
    pairs = jobs.similar_hire_pairs(
        spark, make_source(hired_employees=map(make_hire, range(4000)))
    )
    partition_sizes = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 * 3999 // 2
    assert len(partition_sizes) >= min(4, spark.sparkContext.defaultParallelism)
