"""Session settings and work folders the jobs need."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Render times in UTC, as the published statistics require."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs: the cluster's ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (a single machine), a fresh folder is created and
    registered as the checkpoint directory. On a cluster an unset directory is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state and outputs")
        root = tempfile.mkdtemp(prefix="feedlane-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/feedlane/{name}-{uuid.uuid4().hex}"
