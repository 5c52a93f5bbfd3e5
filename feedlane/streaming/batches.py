"""Helpers for ``foreachBatch`` jobs that keep their outputs replay-safe on files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def batch_dir(root: str, batch_id: int) -> str:
    """The folder one micro-batch writes; rewriting it on replay leaves no duplicates."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(frame: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    frame.write.mode("overwrite").format(fmt).save(batch_dir(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str | None = None, before: int | None = None) -> DataFrame | None:
    """Everything written under ``root`` (with ``batch_id``), or None when nothing was written yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        frame = reader.parquet(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return None
    if before is not None:
        frame = frame.where(frame["batch_id"] < before)
    return frame
