import os
import shlex

import pytest

from tests import awkward_data
from wakeline import cli
from wakeline.session import build_session


def pytest_configure():
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """SparkSession in a time zone far from UTC, so that every test also checks time zone independence."""
    settings = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "2g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("wakeline-tests", "local[*]", 8, settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def gulf_dir():
    """Path to a dataset with one year of typical vessel traffic in a single gulf."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_gulf_dir():
    """Path to a dataset ten times the size of `gulf_dir`, large enough to train models on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, gulf_dir):
    """Path to a small dataset of edge cases."""
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), gulf_dir, awkward_data.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, gulf_dir):
    """Path to a dataset in which every table is empty."""
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), gulf_dir, {})


@pytest.fixture
def wakeline(spark, monkeypatch, capsys):
    """Run a CLI command in the test session and return stdout without spaces (table padding), or stderr on failure."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_cli(command_line, status=0):
        assert cli.main(shlex.split(command_line)) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out.replace(" ", "")

    return run_cli
