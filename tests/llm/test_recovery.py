"""Test that operators that shuffle packed intermediate results recover from shuffle data loss."""

import pytest

from muster.llm import jobs
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "job", [jobs.repeated_passages, jobs.nearest_embeddings, jobs.near_duplicate_groups]
)
def test_recomputes_same_result_after_shuffle_output_loss(spark, data_dir, job):
    result = job(spark, str(data_dir / "sf0.001"))
    expected = result.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result.collect(), expected)
