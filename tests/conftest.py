"""Fixtures shared by all tests."""

import os
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from muster.operators.ordering import MAX_GROUP_ROWS_CONF
from muster.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import override_spark_conf, write_source


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A time zone with DST exposes accidental conversions to time-zone-aware timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            # Fail on codegen compile errors instead of falling back to interpreted execution.
            "spark.sql.codegen.fallback": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_source(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(params=["sample", "awkward", "empty"])
def source(request) -> str:
    """Parametrize a test over the sample, edge-case and empty source directories."""
    return request.getfixturevalue(f"{request.param}_source")


@pytest.fixture
def make_source(tmp_path):
    """Return a factory that writes tables to a new source directory; omitted tables are empty."""
    counter = count()
    return lambda **tables: write_source(tmp_path / f"source-{next(counter)}", **tables)


@pytest.fixture
def location(tmp_path) -> str:
    """Return an unused path for a store."""
    return str(tmp_path / "the store")


@pytest.fixture
def settings(spark):
    return partial(override_spark_conf, spark)


@pytest.fixture
def tiny_tasks(settings):
    """Lower the per-task group size limit to a few rows and disable AQE partition coalescing."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings({MAX_GROUP_ROWS_CONF: "8", **no_coalesce_conf}):
        yield
