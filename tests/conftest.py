import os
from pathlib import Path

import pytest

from fareloom.session import build_session
from tests import odd_tables
from tests.support import write_source


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession. Its time zone observes DST to expose unintended timestamp shifts."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("fareloom tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_source():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_source():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("odd"), **odd_tables.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
