import os
from pathlib import Path

import pytest

from cinestrata.runtime.session import build_session
from cinestrata.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.building import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.buffer.pageSize": "2m",
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large, fractional-hour UTC offset to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir():
    """Sample dataset with a few thousand realistic titles."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_sample_dir():
    """Sample dataset with a few hundred realistic titles."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case dataset with nulls, ties, hot keys and boundary values."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset in which every input table exists but is empty."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


def _get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))
