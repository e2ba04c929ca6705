"""Test approximations against exact results and models against held-out hires."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from statistics import mean

import numpy as np
import pytest

from muster import jobs
from muster.plans.models.forecast import FORECAST_ERROR
from muster.plans.models.sketches import DAILY_ID_SKETCHES, ids_touched_between
from muster.plans.models.suggestions import (
    DEPARTMENT_MODEL,
    DEPARTMENT_MODEL_ACCURACY,
    apply_model,
)
from muster.store.versions import Store
from tests.support import assert_same_rows, make_dataframe, make_hire, read_table, rows


def read_hires_with_known_department(source) -> list[tuple]:
    departments = dict(read_table(source, "departments"))
    return [
        row for row in read_table(source, "hired_employees") if row[3] in departments
    ]


def make_source_with_hires(make_source, source, hires) -> str:
    dimensions = {name: read_table(source, name) for name in ("departments", "jobs")}
    return make_source(**dimensions, hired_employees=hires)


def read_saved_table(spark, location, name):
    return Store(spark, location).snapshot().read(name)


def test_approx_distinct_ids_within_tolerance_per_period_and_date_range(
    spark, source, location
):
    ids_by_period = defaultdict(list)
    start = date(2023, 1, 20)
    end = date(2023, 3, 12)
    ids_in_range = []
    for _, _, received, hire_id, *_ in read_table(source, "hire_batches"):
        if hire_id is not None:
            for period in [
                ("day", f"{received:%F}"),
                ("month", f"{received:%Y-%m}"),
                ("all", "all"),
            ]:
                ids_by_period[period].append(hire_id)
            ids_in_range += [hire_id] * (start <= received.date() <= end)

    def expected_counts(ids):
        return (len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))

    actual = {
        row[:2]: row[2:]
        for row in rows(jobs.approx_ids_touched(spark, source, location))
    }
    assert actual == {
        period: expected_counts(ids) for period, ids in ids_by_period.items()
    }
    sketches = read_saved_table(spark, location, DAILY_ID_SKETCHES)
    assert rows(ids_touched_between(sketches, start, end)) == [
        expected_counts(ids_in_range)
    ]


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    lags = defaultdict(list)
    for _, _, received, *required, _ in set(read_table(source, "hire_batches")):
        if None not in required:
            lags[required[3]].append(int((received - required[2]).total_seconds()))
    actual = rows(jobs.approx_reporting_lag(spark, source))
    assert {row[:2] for row in actual} == {
        (key, len(values)) for key, values in lags.items()
    }
    for department_id, n, *quantiles in actual:
        sorted_lags = sorted(lags[department_id])
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles):
            assert lag in sorted_lags
            assert bisect_left(sorted_lags, lag) <= (probability + 0.01) * n
            assert bisect_right(sorted_lags, lag) >= (probability - 0.01) * n


def test_frequent_pairs_match_exact_counts(spark, source):
    pairs = Counter(
        row[3:] for row in read_table(source, "hired_employees") if row[4] is not None
    )
    total = pairs.total()
    expected = [
        (*pair, count, total) for pair, count in pairs.items() if count * 500 >= total
    ]
    assert_same_rows(rows(jobs.frequent_department_jobs(spark, source)), expected)


def test_audit_sample_has_expected_stratum_sizes_and_ignores_row_order(
    spark, source, make_source
):
    hires = read_hires_with_known_department(source)
    sample = rows(jobs.sample_hires_for_audit(spark, source))
    sizes = Counter(row[3] for row in hires if row[2].year == 2021)
    assert Counter(row[3] for row in set(sample)) == {
        key: min(n, 25) for key, n in sizes.items()
    }
    assert set(sample) <= {
        (*row, max(1, sizes[row[3]] / 25)) for row in hires if row[2].year == 2021
    }
    reordered = make_source_with_hires(make_source, source, hires[::-1])
    assert_same_rows(rows(jobs.sample_hires_for_audit(spark, reordered)), sample)


def test_audit_sample_is_not_biased_by_id_or_hire_date(spark, sample_source):
    sampled_ids = {
        row[0] for row in rows(jobs.sample_hires_for_audit(spark, sample_source))
    }
    assert sampled_ids != {
        row[0]
        for row in rows(jobs.sample_hires_for_audit(spark, sample_source, seed=1))
    }
    hires_by_department = defaultdict(list)
    for hire_id, _, hired_at, department_id, _ in read_hires_with_known_department(
        sample_source
    ):
        if hired_at.year == 2021:
            hires_by_department[department_id].append((hire_id, hired_at))
    for sort_key in (tuple, lambda row: row[::-1]):
        percentile_ranks = [
            (rank + 0.5) / len(hires)
            for hires in hires_by_department.values()
            for rank, (hire_id, _) in enumerate(sorted(hires, key=sort_key))
            if hire_id in sampled_ids
        ]
        assert len(percentile_ranks) >= 500 and 0.44 < mean(percentile_ranks) < 0.56


def test_suggestion_accuracy_meets_per_job_mode_baseline(
    spark, sample_source, location
):
    hires = read_hires_with_known_department(sample_source)
    counts_by_job = defaultdict(Counter)
    for *_, department_id, job_id in sorted(
        (row for row in hires if row[2].year < 2022), key=lambda r: r[3]
    ):
        counts_by_job[job_id][department_id] += 1
    mode_by_job = {
        job_id: counts.most_common(1)[0][0] for job_id, counts in counts_by_job.items()
    }
    held_out = [row for row in hires if row[2].year >= 2022]

    actual = rows(jobs.suggest_departments(spark, sample_source, location))
    unlabeled = set(read_table(sample_source, "hired_employees")) - set(hires)
    assert {row[:3] for row in actual} == {
        (r[0], r[3], r not in unlabeled) for r in [*held_out, *unlabeled]
    }
    assert all(0 < confidence < 1 for *_, confidence in actual)
    accuracy = mean(
        label == suggested
        for _, label, is_held_out, suggested, _ in actual
        if is_held_out
    )
    assert accuracy >= mean(mode_by_job.get(row[4]) == row[3] for row in held_out)
    assert rows(read_saved_table(spark, location, DEPARTMENT_MODEL_ACCURACY)) == [
        (len(held_out), accuracy)
    ]


def test_saved_model_handles_null_and_unseen_jobs_and_ignores_held_out_hires(
    spark, make_source, location
):
    training = [make_hire(1), make_hire(2), make_hire(3, department_id=2, job_id=None)]
    held_out = [
        make_hire(hire_id, "2022-01-01", department_id=3) for hire_id in range(4, 20)
    ]
    source = make_source(
        departments=[(1, "A"), (2, "B"), (3, "C")], hired_employees=training + held_out
    )
    jobs.suggest_departments(spark, source, location)
    new_hires = make_dataframe(spark, "job_id bigint", [(1,), (None,), (77,)])
    suggested = apply_model(
        read_saved_table(spark, location, DEPARTMENT_MODEL), new_hires
    )
    assert_same_rows(rows(suggested), [(1, 1, 3 / 4), (None, 2, 2 / 3), (77, 1, 3 / 5)])


def test_suggestion_is_null_without_training_rows(spark, make_source):
    actual = jobs.suggest_departments(
        spark, make_source(hired_employees=[make_hire(1)])
    )
    assert rows(actual) == [(1, 1, False, None, None)]


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, location):
    result = rows(
        jobs.forecast_quarterly_hires(spark, str(data_dir / "sf0.1"), location)
    )
    error = sum(abs(forecast - actual) for _, _, forecast, actual, _ in result)
    naive_error = sum(abs(last_year - actual) for *_, actual, last_year in result)
    assert error <= 0.9 * naive_error
    assert rows(read_saved_table(spark, location, FORECAST_ERROR)) == [
        pytest.approx((error, naive_error, error / naive_error))
    ]


def test_forecast_does_not_leak_target_year_data(spark, source, make_source):
    hires = read_hires_with_known_department(source)
    counts = Counter((row[3], (row[2].month + 2) // 3, row[2].year) for row in hires)
    history = [row for row in hires if row[2].year < 2021]
    actual = rows(jobs.forecast_quarterly_hires(spark, source))
    assert all(0 <= row[2] < float("inf") for row in actual)
    assert_same_rows(
        [(*row[:2], *row[3:]) for row in actual],
        [
            (d, q, counts[d, q, 2021], counts[d, q, 2020])
            for d in {r[3] for r in history}
            for q in (1, 2, 3, 4)
        ],
    )
    from_history = rows(
        jobs.forecast_quarterly_hires(
            spark, make_source_with_hires(make_source, source, history)
        )
    )
    assert_same_rows([row[:3] for row in from_history], [row[:3] for row in actual])


def test_forecast_extrapolates_trend_and_seasonality_and_ignores_outlier_dates(
    spark, make_source
):
    days = (
        ["2018-05-01"] * 40
        + ["2019-05-01"] * 60
        + ["2020-05-01"] * 90
        + ["1970-01-01"] * 9
    )
    hires = [make_hire(hire_id, day) for hire_id, day in enumerate(days)] + [
        make_hire(-1, "0001-01-01", department_id=2)
    ]
    source = make_source(departments=[(1, "A"), (2, "B")], hired_employees=hires)
    actual = sorted(rows(jobs.forecast_quarterly_hires(spark, source)))
    assert [row[2] for row in actual] == pytest.approx([0, 135, 0, 0, 0, 0, 0, 0])


def test_forecast_uses_older_history(spark, make_source):
    hires = [make_hire(hire_id, "2014-05-01") for hire_id in range(500)]
    source = make_source(departments=[(1, "A")], hired_employees=hires)
    forecast = [
        row[2] for row in sorted(rows(jobs.forecast_quarterly_hires(spark, source)))
    ]
    assert 0 < forecast[1] == sum(forecast) < 100


def test_forecast_decays_for_inactive_department(spark, make_source):
    hires = [
        make_hire(hire_id, "2016-05-01" if hire_id < 200 else "2017-05-01")
        for hire_id in range(500)
    ]
    source = make_source(departments=[(1, "A")], hired_employees=hires)
    assert (
        sum(row[2] for row in rows(jobs.forecast_quarterly_hires(spark, source))) < 20
    )


def assert_valid_clusters(spark, source):
    job_index = {
        job_id: index for index, (job_id, _) in enumerate(read_table(source, "jobs"))
    }
    counts = defaultdict(lambda: np.zeros(len(job_index)))
    for *_, department_id, job_id in read_hires_with_known_department(source):
        if job_id in job_index:
            counts[department_id][job_index[job_id]] += 1
    profiles = {key: vector / vector.sum() for key, vector in counts.items()}

    actual = rows(jobs.cluster_departments(spark, source))
    assert sorted(row[:2] for row in actual) == sorted(
        (key, v.sum()) for key, v in counts.items()
    )
    members = {
        cluster: [row[0] for row in actual if row[2] == cluster]
        for _, _, cluster, _ in actual
    }
    assert len(members) == min(
        6, len({tuple(profile) for profile in profiles.values()})
    )
    centroids = {
        key: np.mean([profiles[member] for member in ids], axis=0)
        for key, ids in members.items()
    }
    for department_id, _, cluster, distance in actual:
        distances = {
            key: np.linalg.norm(profiles[department_id] - centroid)
            for key, centroid in centroids.items()
        }
        assert cluster == min(members[cluster])
        assert distance == pytest.approx(distances[cluster], abs=1e-12)
        assert distance <= min(distances.values()) + 1e-6
    return actual


def test_clustering_assigns_nearest_centroid_regardless_of_partitioning(
    spark, source, settings
):
    expected = assert_valid_clusters(spark, source)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(shuffle_conf):
        assert_same_rows(rows(jobs.cluster_departments(spark, source)), expected)


@pytest.mark.parametrize("distinct_profiles", [1, 6, 7])
def test_identical_profiles_share_a_cluster(spark, make_source, distinct_profiles):
    dimension_rows = [(i, str(i)) for i in range(21)]
    hires = [
        make_hire(i, department_id=i % 21, job_id=i % 21 % distinct_profiles)
        for i in range(30)
    ]
    assert_valid_clusters(
        spark,
        make_source(
            departments=dimension_rows, jobs=dimension_rows, hired_employees=hires
        ),
    )
