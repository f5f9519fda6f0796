import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from eventloom.session import DEFAULT_CONF


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="eventloom-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    builder = SparkSession.builder.master("local[8]").appName("eventloom-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    # A non-UTC session zone checks that no result depends on it.
    builder = builder.config("spark.sql.session.timeZone", os.environ.get("TEST_SESSION_TZ", "UTC"))
    builder = builder.config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
