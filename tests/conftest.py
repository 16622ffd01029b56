"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from halfstar.session import build_session
from halfstar.sources.store import Store
from tests.support import check_plan, session_settings, watching_actions


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tables are tiny, so the optimising JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.maxMetadataStringLength": "2000",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    # Check the query plan of every action in every test, not just that of the returned DataFrame.
    with watching_actions(check_plan):
        yield session


@pytest.fixture(scope="session")
def data_root():
    """Return the folder containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to exercise the join strategies used for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
