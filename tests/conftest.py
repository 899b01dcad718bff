import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession


# Collected timestamps are naive datetimes in the process zone; keep it UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def _tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("slowlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="slowlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(_tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(_tables_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(_tables_root(), "odd")
