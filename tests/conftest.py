"""Shared test fixtures: the Spark session and data snapshots."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from registry_lake.operators.skew import HOT_KEY_ROWS_OPTION
from registry_lake.session import build_session, overriding
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_snapshot

# Make Hypothesis deterministic, and disable timing checks so tests don't flake on a busy machine.
settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "registry-lake-tests",
        {
            # Allow two attempts per task so that tests can exercise task retries.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample snapshot."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a snapshot of edge cases and return its path."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the two non-empty snapshots."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_at_scale(spark: SparkSession) -> Iterator[None]:
    """Force large-scale code paths (hot keys, no broadcast joins) and use a non-UTC time zone."""
    options = {
        HOT_KEY_ROWS_OPTION: "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with overriding(spark, options):
        yield
