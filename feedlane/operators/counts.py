"""Statistics over change events: all-time totals and tumbling-window counts.

Every statistic follows the same shape. The payload is read where the records are scanned, so only
narrow rows (coordinates, record time and the derived keys) move through shuffles. Copies at one
coordinate are reduced to one row, the lateness rule is applied per source partition, and the count
is a partial-then-final aggregate, so a hot site or class is combined on the map side before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.functions import payload
from feedlane.operators import lateness as L
from feedlane.sources.log import DEFAULT_TOPIC, distinct_copies, of_topic, ts_ms


def events(log: DataFrame, topic: str = DEFAULT_TOPIC, keys=("bot_class", "site")) -> DataFrame:
    """Narrow per-record rows: partition, offset, ts_ms and the requested payload keys.

    ``keys`` may name ``bot_class`` and ``site``; with none, the payload is not read at all.
    """
    rows = of_topic(log, topic).select("partition", "offset", ts_ms().alias("ts_ms"), "value")
    keys = tuple(keys)
    if "bot_class" in keys and "site" in keys:
        rows = payload.classify_and_site(rows)
    elif "bot_class" in keys:
        rows = payload.classify(rows)
    elif "site" in keys:
        rows = payload.key_by_site(rows)
    return distinct_copies(rows.drop("value"))


def times(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Coordinates and record time only, copies included: the cheap input for stream-time maxima."""
    return of_topic(log, topic).select("partition", "offset", ts_ms().alias("ts_ms"))


def bot_counts(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """All-time number of records per bot class; nothing is late and nothing expires."""
    return events(log, topic, ("bot_class",)).groupBy("bot_class").agg(F.count(F.lit(1)).alias("count"))


def site_totals(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """All-time number of records per site."""
    return events(log, topic, ("site",)).groupBy("site").agg(F.count(F.lit(1)).alias("count"))


def _windowed(rows: DataFrame, size_ms: int, keys, policy: str, bucket_size: int, raw: DataFrame) -> DataFrame:
    kept = L.keep_timely(rows, size_ms, policy, bucket_size, maxima_from=raw)
    start = L.window_start(F.col("ts_ms"), size_ms).alias("window_start_ms")
    counted = kept.groupBy(*keys, start).agg(F.count(F.lit(1)).alias("count"))
    return counted


def site_counts(
    log: DataFrame, topic: str = DEFAULT_TOPIC, policy: str = "strict", size_ms: int = L.ONE_MINUTE,
    bucket_size: int = L.DEFAULT_BUCKET,
) -> DataFrame:
    """Records per site and 1-minute window, after the lateness policy."""
    counted = _windowed(events(log, topic, ("site",)), size_ms, ["site"], policy, bucket_size, times(log, topic))
    return counted.select(
        "site", "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"), "count"
    )


def event_series(
    log: DataFrame, topic: str = DEFAULT_TOPIC, policy: str = "strict", size_ms: int = L.TEN_SECONDS,
    bucket_size: int = L.DEFAULT_BUCKET,
) -> DataFrame:
    """Records per 10-second window, whatever their payload, after the lateness policy."""
    counted = _windowed(events(log, topic, ()), size_ms, [], policy, bucket_size, times(log, topic))
    return counted.select(
        "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"), "count"
    )


def site_bot_counts(
    log: DataFrame, topic: str = DEFAULT_TOPIC, policy: str = "strict", size_ms: int = L.ONE_MINUTE,
    bucket_size: int = L.DEFAULT_BUCKET,
) -> DataFrame:
    """Records per site, 1-minute window and bot class, both keys read from the same payload."""
    counted = _windowed(events(log, topic), size_ms, ["site", "bot_class"], policy, bucket_size, times(log, topic))
    return counted.select("site", "window_start_ms", "bot_class", "count")


def bot_class_series(
    log: DataFrame, topic: str = DEFAULT_TOPIC, policy: str = "strict", size_ms: int = L.TEN_SECONDS,
    bucket_size: int = L.DEFAULT_BUCKET,
) -> DataFrame:
    """Records per bot class and 10-second window."""
    counted = _windowed(events(log, topic, ("bot_class",)), size_ms, ["bot_class"], policy, bucket_size, times(log, topic))
    return counted.select("window_start_ms", "bot_class", "count")


def tumbling_windows(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each record's 10-second and 1-minute window starts on the record timestamp."""
    rows = events(log, topic, ())
    return rows.select(
        "partition",
        "offset",
        "ts_ms",
        L.window_start(F.col("ts_ms"), L.TEN_SECONDS).alias("start_10s_ms"),
        L.window_start(F.col("ts_ms"), L.ONE_MINUTE).alias("start_60s_ms"),
    )


def late_records(log: DataFrame, topic: str = DEFAULT_TOPIC, bucket_size: int = L.DEFAULT_BUCKET) -> DataFrame:
    """Per record: its stream time and whether it is late for 10-second and 1-minute windows."""
    flagged = L.late_flags(events(log, topic, ()), bucket_size=bucket_size, maxima_from=times(log, topic))
    return flagged.select(
        "partition",
        "offset",
        "ts_ms",
        "stream_time_ms",
        F.col(f"late_{L.TEN_SECONDS}").alias("late_10s"),
        F.col(f"late_{L.ONE_MINUTE}").alias("late_60s"),
    )


def late_drop_report(log: DataFrame, topic: str = DEFAULT_TOPIC, bucket_size: int = L.DEFAULT_BUCKET) -> DataFrame:
    """Per partition and window size: all records, those kept and those dropped as late."""
    flagged = L.late_flags(events(log, topic, ()), bucket_size=bucket_size, maxima_from=times(log, topic))
    per_partition = flagged.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col(f"late_{L.TEN_SECONDS}").cast("long")).alias("late_a"),
        F.sum(F.col(f"late_{L.ONE_MINUTE}").cast("long")).alias("late_b"),
    )
    sizes = F.explode(
        F.array(
            F.struct(F.lit(L.TEN_SECONDS).cast("long").alias("window_ms"), F.col("late_a").alias("late")),
            F.struct(F.lit(L.ONE_MINUTE).cast("long").alias("window_ms"), F.col("late_b").alias("late")),
        )
    ).alias("size")
    return per_partition.select("partition", "records", sizes).select(
        "partition",
        "size.window_ms",
        "records",
        (F.col("records") - F.col("size.late")).alias("kept"),
        F.col("size.late").alias("late"),
    )
