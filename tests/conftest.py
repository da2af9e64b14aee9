"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelftime.operators.lookup import BROADCAST_LIMIT_KEY
from shelftime.session import start_session
from shelftime.storage import CHECKPOINT_SETTING
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def market_dir():
    """Directory of marketplace tables with a few thousand listings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables in which nearly every value is an edge case."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="module")
def pool():
    """Thread pool for running jobs concurrently. On small tables one job leaves most cores idle."""
    executor = ThreadPoolExecutor(4)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_broadcast(setting):
    """Disable broadcast joins to force shuffle joins."""
    setting(BROADCAST_LIMIT_KEY, "-1")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
