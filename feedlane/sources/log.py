"""The landed message log: records of a topic with their coordinates.

A topic is stored as Parquet files with the *envelope* schema below, one row per delivered record.
Delivery is at least once, so a record can appear more than once at the same coordinates
(topic, partition, offset); those rows are identical copies and every job counts them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

COORDINATES = ["topic", "partition", "offset"]

DEFAULT_TOPIC = "recentchange"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read landed records with the declared envelope schema (never an inferred one)."""
    return spark.read.schema(ENVELOPE).parquet(path)


# Files per micro-batch unless a job asks otherwise: a backlog is processed in bounded batches, so
# the per-partition state updates of one batch stay bounded too.
DEFAULT_FILES_PER_BATCH = 100


def read_log_stream(
    spark: SparkSession, path: str, glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Read landed records as a stream of new files, also in subfolders, with the envelope schema."""
    reader = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    reader = reader.option("maxFilesPerTrigger", files_per_batch or DEFAULT_FILES_PER_BATCH)
    return reader.parquet(path)


def of_topic(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Rows of one topic. The filter reaches the Parquet scan."""
    return log.where(F.col("topic") == F.lit(topic))


def ts_ms(col: str = "timestamp"):
    """Record time as epoch milliseconds."""
    return F.unix_millis(F.col(col))


def once_per_coordinate(df: DataFrame, keys=("partition", "offset")) -> DataFrame:
    """Keep one row per coordinate.

    Copies are identical, so any representative will do. The aggregate combines on the map side
    first, so even a coordinate copied millions of times ships only one row per map task.
    """
    return df.dropDuplicates(list(keys))


def distinct_copies(df: DataFrame) -> DataFrame:
    """One row per coordinate for narrow rows derived from records (coordinates plus derived keys).

    Copies at one coordinate are identical, so the rows derived from them are too, and a plain
    ``distinct`` removes them. It groups on every column with no aggregate buffer, so Spark keeps it
    a hash aggregate that combines on the map side; ``dropDuplicates`` on a subset would carry the
    other columns as ``first()`` buffers and fall back to sorting when any of them is a string.
    """
    return df.distinct()


def scan_records(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One row per distinct (partition, offset) of the topic, envelope columns unchanged."""
    return once_per_coordinate(of_topic(log, topic)).select(*[f.name for f in ENVELOPE.fields])
