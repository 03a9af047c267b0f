"""Shared fixtures for the Spark session, test data directories and warehouse."""

import os
import sys
from pathlib import Path

import pytest

from telemill.runtime.session import build_session
from telemill.sinks import Warehouse

# Disable the optimizing JIT compiler, which is not worth its overhead on thousands of tiny jobs.
SHORT_RUN_JVM = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
if sys.platform == "linux":
    # Hadoop spawns a process to chmod every local file; vfork is the cheapest launch mechanism.
    SHORT_RUN_JVM += " -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Allow two attempts per task, so that tests can make the first one fail.
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{SHORT_RUN_JVM} -Dderby.system.home={spark_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            # A half-hour offset and a DST transition in March expose any reliance on UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")
