"""The same envelope over Spark's Kafka connector.

Reading subscribes to a topic and casts key and value to strings, so every operator of the package
applies unchanged. Starting offsets can come from a group's committed positions. Writing publishes
``key``/``value`` columns with the producer settings of the original ingest: 20 ms linger, 32 KiB
batches and snappy compression. The connector must be on the classpath
(``spark-sql-kafka-0-10``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.sources.log import ENVELOPE

# Producer settings of the original feed ingest.
PRODUCER_OPTIONS = {
    "kafka.linger.ms": "20",
    "kafka.batch.size": str(32 * 1024),
    "kafka.compression.type": "snappy",
}


def starting_offsets(topic: str, positions: DataFrame, partitions: int, reset: str = "earliest") -> str:
    """``startingOffsets`` JSON from a group's positions (``partition``, ``position``).

    The connector wants every one of the topic's ``partitions`` named. Those without a position get
    the reset policy: -2 for earliest, -1 for latest. One row per partition is collected.
    """
    offsets = dict.fromkeys(range(partitions), {"earliest": -2, "latest": -1}[reset])
    offsets.update((r.partition, r.position) for r in positions.select("partition", "position").collect())
    return json.dumps({topic: {str(partition): int(offset) for partition, offset in sorted(offsets.items())}})


def _envelope(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    ).select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields])


def read_topic(
    spark: SparkSession, servers: str, topic: str, starting: str = "earliest", stream: bool = True,
    max_offsets_per_trigger: int | None = None, **options: str,
) -> DataFrame:
    """The topic as envelope rows, as a stream (default) or a batch up to the latest offsets."""
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    reader = reader.option("startingOffsets", starting)
    if max_offsets_per_trigger and stream:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for name, value in options.items():
        reader = reader.option(name, value)
    return _envelope(reader.load())


def publish(records: DataFrame, servers: str, topic: str | None = None, **options: str):
    """A writer for ``key``/``value`` rows (and ``topic`` when ``topic`` is None) to Kafka.

    Returns the configured ``DataFrameWriter`` or ``DataStreamWriter``; call ``save()`` or ``start()``.
    """
    cols = [c for c in ("key", "value", "topic", "partition") if c in records.columns]
    out = records.select(*cols)
    writer = out.writeStream if records.isStreaming else out.write
    writer = writer.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    for name, value in {**PRODUCER_OPTIONS, **options}.items():
        writer = writer.option(name, value)
    return writer
