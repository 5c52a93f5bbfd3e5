"""The tap consumer: print one line per record from a group's position, storing its position.

It reads the topic from the group's committed position (the earliest offset where it has none) and
writes, per micro-batch, the records' lines and then the group's new position per partition. A stop
request takes effect between micro-batches, so a run always closes after finishing its batch and
storing its position; the next run resumes from the checkpoint and prints nothing twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlane.sources.log import DEFAULT_TOPIC, of_topic, read_log_stream
from feedlane.sources.positions import RESET_OF_GROUP, tap_lines
from feedlane.streaming.batches import read_batches, write_batch
from feedlane.streaming.group import commits_after, next_commit_seq, since, start_positions
from feedlane.streaming.seen import SeenOffsets


class TapBatch:
    def __init__(self, out: str, group: str, on_written: Callable[[int], None] | None = None, commit_seq: int = 0):
        self.out = out.rstrip("/")
        self.group = group
        self.commit_seq = commit_seq
        self.on_written = on_written

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        seen = SeenOffsets(f"{self.out}/seen")
        once = seen.unseen(batch, batch_id).dropDuplicates(["topic", "partition", "offset"])
        write_batch(tap_lines(once), f"{self.out}/lines", batch_id)
        write_batch(commits_after(seen.add(batch, batch_id), self.group, self.commit_seq + batch_id), f"{self.out}/commits", batch_id)
        if self.on_written is not None:
            self.on_written(batch_id)


def start_tap(
    spark: SparkSession, source: str, commits: DataFrame, out: str, checkpoint: str,
    topic: str = DEFAULT_TOPIC, group: str = "tap-reader", reset: str | None = None,
    glob: str | None = None, files_per_batch: int | None = None, available_now: bool = True,
    on_written: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the tap consumer on the landed topic folder ``source``."""
    reset = reset or RESET_OF_GROUP.get(group, "earliest")
    start = start_positions(spark, source, commits, f"{out.rstrip('/')}/start", topic, group, reset, glob)
    stream = of_topic(read_log_stream(spark, source, glob=glob, files_per_batch=files_per_batch), topic)
    writer = (
        since(stream, start)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(TapBatch(out, group, on_written, next_commit_seq(commits)))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def stop_after_batch(query: StreamingQuery, poll_seconds: float = 0.2, timeout_seconds: float | None = None) -> None:
    """Stop a running query between micro-batches: wait for the current batch to finish, then stop.

    A batch that finished has stored its lines and position; should a new trigger start in the
    instant before the stop, that batch is replayed by the next run and rewrites the same folders.
    """
    waited = 0.0
    while query.isActive and query.status.get("isTriggerActive"):
        if timeout_seconds is not None and waited >= timeout_seconds:
            break
        time.sleep(poll_seconds)
        waited += poll_seconds
    query.stop()


def printed(spark: SparkSession, out: str) -> DataFrame:
    """Every line the tap printed: partition, offset and line."""
    lines = read_batches(spark, f"{out}/lines")
    if lines is None:
        return spark.createDataFrame([], "partition int, offset bigint, line string")
    return lines.select("partition", "offset", "line")


def stored_positions(spark: SparkSession, out: str) -> DataFrame | None:
    return read_batches(spark, f"{out}/commits")
