"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from riskloom.session import build_session
from tests import made_up
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task, because some tests inject a single task failure.
    session = build_session("local[8, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    """Generated tables with 2,000 applications."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    """Small edge-case tables with many nulls, duplicates, ties and adversarial strings."""
    return write_tables(spark, tmp_path_factory.mktemp("odd"), **made_up.odd_tables())


@pytest.fixture(scope="session")
def blank_tables(spark, tmp_path_factory):
    """Tables in which every nullable column is null."""
    return write_tables(
        spark, tmp_path_factory.mktemp("blank"), **made_up.blank_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    """Tables with no rows."""
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_tables", "odd_tables", "blank_tables", "empty_tables"])
def any_tables(request):
    """Parametrise a test over all test data directories."""
    return request.getfixturevalue(request.param)
