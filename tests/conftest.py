import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import SparkSession

from keyloom.operators.lookup import BROADCAST_LIMIT_KEY
from keyloom.session import get_session
from tests import odd_tables

pytest.register_assert_rewrite("tests.comparison")

# Test jobs are too short to benefit from the optimizing JIT compiler.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="the folder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.log.level": "OFF",
        }
    )
    # Forking to launch the JVM stops OpenBLAS's threads. A matmul restarts them; a solve would hang.
    np.matmul(np.eye(512), np.eye(512))
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Return a session with broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir(pytestconfig) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("scale"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.TABLES)
