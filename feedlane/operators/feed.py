"""Statistics and documents taken straight from captured feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.functions import payload
from feedlane.sources.feed import feed_frames


def feed_bot_counts(captures: DataFrame) -> DataFrame:
    """Records per bot class over every frame value of the captures; repeated frames count again."""
    values = feed_frames(captures).select("value")
    return payload.classify(values).groupBy("bot_class").agg(F.count(F.lit(1)).alias("count"))


def feed_to_index(captures: DataFrame) -> DataFrame:
    """Upsert every accepted frame value under its ``meta.id``; the last in publish order wins.

    Publish order is by file (captured_at, then capture_id), then by frame.
    """
    values = payload.with_doc_id(feed_frames(captures)).where(F.col("doc_id").isNotNull())
    latest = values.groupBy("doc_id").agg(
        F.max(F.struct("captured_at", "capture_id", "frame_no", "value")).alias("w")
    )
    return latest.select(
        "doc_id",
        F.col("w.value").alias("source"),
        F.col("w.capture_id").alias("capture_id"),
        F.col("w.frame_no").alias("frame_no"),
    )
