import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
AS_OF = "2024-06-15"


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("strata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):  # only a new session takes it
        session.stop()
        session = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="strata-test-ckpt-")).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return DATA_DIR


@pytest.fixture()
def workdir():
    """A fresh folder per test for stored tables."""
    return tempfile.mkdtemp(prefix="strata-test-")
