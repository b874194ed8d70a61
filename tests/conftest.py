import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="starmart-ckpt-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("starmart.warehouse.dir", tempfile.mkdtemp(prefix="starmart-wh-"))
    yield session


@pytest.fixture
def fresh_warehouse(spark):
    """Points the warehouse at a new folder for one test."""
    old = spark.conf.get("starmart.warehouse.dir")
    spark.conf.set("starmart.warehouse.dir", tempfile.mkdtemp(prefix="starmart-wh-"))
    yield spark.conf.get("starmart.warehouse.dir")
    spark.conf.set("starmart.warehouse.dir", old)
