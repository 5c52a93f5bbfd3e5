"""Tables between the steps of a job: written once to the shared folder, then read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.session import fresh_dir

#: Bits in one row that Spark's bitmap functions build.
_BITS = 1 << 15
#: Rows of a filter at most: 32 MB in all. Above 17 million values it lets more rows through.
_FILTER_ROWS = 1 << 13


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a step's rows under the shared work folder and go on from the files.

    The files outlive any executor, so a lost machine never sends the job back past this point.
    """
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def probably_in(frame: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """The rows of ``frame`` whose ``column`` is in the one column of ``values``, and about one in 16 others.

    Only two bytes per value go to each task, and ``frame`` stays where it is. Put before a join with
    few partners, this saves moving wide rows that have none.
    """
    rows = min(_FILTER_ROWS, 16 * values.count() // _BITS + 1)

    def bit(value: str):
        return F.pmod(F.xxhash64(F.col(value).cast("string")), F.lit(rows * _BITS))

    marked = values.select(bit(values.columns[0]).alias("bit")).select(F.floor(F.col("bit") / _BITS).alias("row"), F.col("bit") % _BITS)
    marked = marked.toDF("__row", "place").groupBy("__row").agg(F.bitmap_construct_agg("place").alias("__bits"))
    place = bit(column) % _BITS
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = frame.withColumn("__row", F.floor(bit(column) / _BITS)).join(F.broadcast(marked), "__row")
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*frame.columns)
