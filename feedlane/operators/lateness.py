"""Tumbling windows on the record timestamp and the strict no-grace lateness rule.

Windows are ``[start, start + size)`` in epoch milliseconds, epoch-aligned, with the start rounded
toward minus infinity. A record's *stream time* is the largest timestamp seen so far in its source
partition, in offset order, itself included. Under the strict rule a record is late when its
window's end is at most its stream time, so an out-of-order record whose window is still open counts.

Stream time is a running maximum per partition, and a partition can hold a large share of the
topic. Rather than sorting a whole partition in one task, offsets are cut into buckets: the maximum
of each bucket is combined into a prefix maximum over earlier buckets (a small table, one row per
bucket), and each bucket then finishes its own running maximum in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEN_SECONDS = 10_000
ONE_MINUTE = 60_000

# Offsets per bucket of the parallel running maximum: about a million narrow rows per task.
DEFAULT_BUCKET = 1 << 20

_LONG_MIN = -(1 << 63)


def window_start(ts_ms: Column, size_ms: int) -> Column:
    """Epoch-aligned start of the tumbling window holding ``ts_ms`` (floor, also for negatives)."""
    return ts_ms - F.pmod(ts_ms, F.lit(size_ms))


def _bucket(offset: str, bucket_size: int) -> Column:
    return F.expr(f"(`{offset}` - pmod(`{offset}`, {bucket_size})) div {bucket_size}")


def with_stream_time(
    records: DataFrame,
    partition: str = "partition",
    offset: str = "offset",
    ts: str = "ts_ms",
    bucket_size: int = DEFAULT_BUCKET,
    seed: DataFrame | None = None,
    maxima_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``stream_time_ms``: the running maximum of ``ts`` per partition in offset order.

    ``records`` must hold one row per (partition, offset). ``seed`` optionally gives a stream time
    already reached per partition (columns ``partition``, ``seed_ms``), as when a stream resumes.
    ``maxima_from`` may supply the same records before copies were removed (copies do not change a
    maximum), so that bucket maxima come from a cheap narrow scan instead of the deduplicated rows.
    """
    keyed = records.withColumn("__bucket", _bucket(offset, bucket_size))
    source = keyed if maxima_from is None else maxima_from.withColumn("__bucket", _bucket(offset, bucket_size))
    maxima = source.groupBy(partition, "__bucket").agg(F.max(ts).alias("__bucket_max"))
    earlier = Window.partitionBy(partition).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = maxima.select(
        partition, "__bucket", F.max("__bucket_max").over(earlier).alias("__prior")
    )
    if seed is not None:
        prior = prior.join(seed, partition, "left").select(
            partition,
            "__bucket",
            F.greatest(F.col("__prior"), F.col("seed_ms")).alias("__prior"),
        )
    running = Window.partitionBy(partition, "__bucket").orderBy(offset).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = keyed.join(prior, [partition, "__bucket"])
    return joined.withColumn(
        "stream_time_ms",
        F.greatest(F.coalesce(F.col("__prior"), F.lit(_LONG_MIN)), F.max(ts).over(running)),
    ).drop("__bucket", "__prior")


def is_late(ts_ms: Column, stream_time_ms: Column, size_ms: int) -> Column:
    """Strict rule: the record's window has closed once stream time reaches its end."""
    return (window_start(ts_ms, size_ms) + F.lit(size_ms)) <= stream_time_ms


def late_flags(
    records: DataFrame, sizes=(TEN_SECONDS, ONE_MINUTE), bucket_size: int = DEFAULT_BUCKET,
    maxima_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``stream_time_ms`` and one ``late_<size>`` flag per window size."""
    out = with_stream_time(records, bucket_size=bucket_size, maxima_from=maxima_from)
    return out.withColumns(
        {f"late_{size}": is_late(F.col("ts_ms"), F.col("stream_time_ms"), size) for size in sizes}
    )


def keep_timely(
    records: DataFrame, size_ms: int, policy: str = "strict", bucket_size: int = DEFAULT_BUCKET,
    maxima_from: DataFrame | None = None,
) -> DataFrame:
    """Records that count for windows of ``size_ms`` under a lateness policy.

    ``strict`` drops late records by the rule above; ``keep`` (backfills) counts everything.
    """
    if policy == "keep":
        return records
    if policy != "strict":
        raise ValueError(f"unknown lateness policy {policy!r}")
    timed = with_stream_time(records, bucket_size=bucket_size, maxima_from=maxima_from)
    return timed.where(~is_late(F.col("ts_ms"), F.col("stream_time_ms"), size_ms)).drop("stream_time_ms")
