"""Shared fixtures for the Spark session and the test data directories."""

import os

import pytest

from martwright.session import build_session
from tests import datasets

# Query planning dominates the runtime on small data, and warms up fastest with the JVM's C1 compiler.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Return the sample directory with added nulls and duplicates, or the smallest sample if absent."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return (
        data_dir
        if os.path.isdir(data_dir)
        else os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    )


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return datasets.write_data_folder(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def clean_dir(spark, tmp_path_factory) -> str:
    return datasets.write_data_folder(
        tmp_path_factory.mktemp("clean"), datasets.make_clean_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return datasets.write_data_folder(tmp_path_factory.mktemp("empty"), {})
