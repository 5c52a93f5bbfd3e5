import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("feedlane-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedlane-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def envelope_rows(spark, rows):
    """Build change records from (partition, offset, ts_ms, value) tuples."""
    from pyspark.sql import functions as F

    frame = spark.createDataFrame(rows, "partition int, offset bigint, ts_ms bigint, value string")
    return frame.select(
        F.lit(None).cast("string").alias("key"),
        "value",
        F.lit("recentchange").alias("topic"),
        "partition",
        "offset",
        F.timestamp_millis("ts_ms").alias("timestamp"),
    )
