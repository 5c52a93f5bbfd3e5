"""Checks of the landed log and of the document index against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlane.operators.documents import read_versions
from feedlane.sources.log import DEFAULT_TOPIC, of_topic
from feedlane.sources.positions import group_positions

#: Offsets are put in order in buckets of this many, so no task orders a whole partition.
BUCKET = 1 << 20


def log_audit(log: DataFrame, bucket_size: int = BUCKET) -> DataFrame:
    """Loss and repetition per topic partition: offsets missing, rows repeated, values empty, times going back.

    Neighbours are compared within buckets of offsets; the few rows that sum up the buckets are then
    compared at their edges.
    """
    at = ["topic", "partition"]
    empty = (F.coalesce("value", F.lit("")) == "").cast("long").alias("no_value")
    rows = log.select(*at, "offset", F.unix_millis("timestamp").alias("ts"), empty).groupBy(*at, "offset", "ts", "no_value").count()
    bucketed = rows.withColumn("bucket", F.floor(F.col("offset") / bucket_size))
    order = Window.partitionBy(*at, "bucket").orderBy("offset")
    near = bucketed.withColumns({"before": F.lag("offset").over(order), "ts_before": F.lag("ts").over(order)})

    def gap(low, high):
        return F.coalesce((high - low > 1).cast("long"), F.lit(0))

    def back(low, high):
        return F.coalesce((high < low).cast("long"), F.lit(0))

    buckets = near.groupBy(*at, "bucket").agg(
        F.count(F.lit(1)).alias("records"), (F.sum("count") - F.count(F.lit(1))).alias("copies"), F.sum("no_value").alias("no_value"),
        F.min(F.struct("offset", "ts")).alias("first"), F.max(F.struct("offset", "ts")).alias("last"),
        F.sum(gap(F.col("before"), F.col("offset"))).alias("gaps"), F.sum(back(F.col("ts_before"), F.col("ts"))).alias("backward"),
    )
    edge = F.lag("last").over(Window.partitionBy(*at).orderBy("bucket"))
    joined = buckets.withColumn("edge", edge)
    summed = joined.groupBy(*at).agg(
        F.sum("records").alias("records"), F.sum("copies").alias("copies"),
        F.min("first.offset").alias("first_offset"), F.max("last.offset").alias("last_offset"),
        F.sum(F.col("gaps") + gap(F.col("edge.offset"), F.col("first.offset"))).alias("gaps"), F.sum("no_value").alias("no_value"),
        F.sum(F.col("backward") + back(F.col("edge.ts"), F.col("first.ts"))).alias("backward"),
    )
    missing = (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing")
    return summed.select(*at, "records", "copies", "first_offset", "last_offset", missing, "gaps", "no_value", "backward")


def index_reconcile(
    log: DataFrame, index: DataFrame, commits: DataFrame, topic: str = DEFAULT_TOPIC, group: str = "doc-indexer"
) -> DataFrame:
    """Whether the index holds what the group committed: per id the winning version and its status.

    Only digests of the documents are compared, so no text is shuffled: ``missing`` if the index has
    no such id, ``stale`` if its text differs in any character, else ``current``.
    """
    committed = F.broadcast(group_positions(commits, group, topic))  # one row per partition of the topic
    read = of_topic(log, topic).join(committed, "partition").where(F.col("offset") < F.col("position")).drop("position")
    versions = read_versions(read, topic).where(F.col("doc_id").isNotNull())
    narrow = versions.select("doc_id", "partition", "offset", "ts_ms", F.sha2("value", 256).alias("digest"))
    last = narrow.groupBy("doc_id", "partition").agg(F.max(F.struct("offset", "ts_ms", "digest")).alias("v"))
    winner = F.max(F.struct("v.ts_ms", "partition", "v.offset", "v.digest")).alias("w")
    winners = last.groupBy("doc_id").agg(winner).select("doc_id", "w.partition", "w.offset", "w.digest")
    held = index.select("doc_id", F.sha2("source", 256).alias("held"), F.lit(True).alias("present"))
    status = F.when(F.col("present").isNull(), "missing").when(F.col("digest").eqNullSafe(F.col("held")), "current").otherwise("stale")
    return winners.join(held, "doc_id", "left").select("doc_id", "partition", "offset", status.alias("status"))


def versions_to_send(report: DataFrame, log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The versions that the index lacks, fetched by their coordinates, as the index table takes them."""
    wanted = report.where(F.col("status") != "current").select("doc_id", "partition", "offset")
    rows = of_topic(log, topic).select("partition", "offset", F.unix_millis("timestamp").alias("ts_ms"), "value")
    return wanted.join(rows, ["partition", "offset"]).dropDuplicates(["partition", "offset"])
