"""Single steps on the shared file system that Spark's readers and writers don't offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlane.streaming.batches import batch_dir, write_batch


def _open(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists, so that a stream can wait for its first file."""
    system, folder = _open(spark, path)
    system.mkdirs(folder)


def delete_folder(spark: SparkSession, path: str) -> None:
    system, folder = _open(spark, path)
    system.delete(folder, True)


def publish_once(frame: DataFrame, root: str, batch_id: int) -> None:
    """Write a batch's rows so that they appear under ``root`` all at once, and only once.

    They are written to a hidden folder and then renamed. A batch that is replayed after that keeps
    its files, so that a stream reading ``root`` neither misses nor repeats a row.
    """
    spark, final = frame.sparkSession, batch_dir(root, batch_id)
    system, target = _open(spark, final)
    if system.exists(target):
        return
    write_batch(frame, f"{root}/_staged", batch_id)
    if not system.rename(_open(spark, batch_dir(f"{root}/_staged", batch_id))[1], target):
        raise OSError(f"could not publish {final}")
