"""Batch jobs over a data folder: each takes (spark, data_dir) and returns its result DataFrame.

The data folder holds the landed change topic (``change_records``), the consumer commit log
(``offset_commits``), the document index (``index_docs``), lookups (``doc_requests``), published
statistics (``stats_changelog``), captured feed files (``feed_captures``) and the producer outbox
(``outbox``). Jobs that must leave a table behind write it under the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane import session
from feedlane.operators import audit, changelog, counts, documents, events, feed, published, ranking, records
from feedlane.plans.tables import load
from feedlane.sources import feed as feed_source
from feedlane.sources import positions, publish
from feedlane.sources.log import DEFAULT_TOPIC, scan_records as scan_topic
from feedlane.streaming.index_table import IndexTable


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "change_records")


# --- statistics -------------------------------------------------------------------------------


def bot_counts(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """All-time records per bot class."""
    return counts.bot_counts(_log(spark, data_dir), topic)


def site_totals(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """All-time records per site."""
    return counts.site_totals(_log(spark, data_dir), topic)


def site_counts(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records per site and 1-minute window, late records dropped by the strict rule."""
    return counts.site_counts(_log(spark, data_dir), topic, "strict")


def site_counts_keep(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records per site and 1-minute window, every record counted (backfill)."""
    return counts.site_counts(_log(spark, data_dir), topic, "keep")


def event_series(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records per 10-second window, late records dropped by the strict rule."""
    return counts.event_series(_log(spark, data_dir), topic, "strict")


def event_series_keep(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records per 10-second window, every record counted (backfill)."""
    return counts.event_series(_log(spark, data_dir), topic, "keep")


def site_bot_counts(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records per site, 1-minute window and bot class under strict lateness."""
    return counts.site_bot_counts(_log(spark, data_dir), topic)


def bot_class_series(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records per bot class and 10-second window under strict lateness."""
    return counts.bot_class_series(_log(spark, data_dir), topic)


def late_drop_report(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Kept and late records per partition and window size."""
    return counts.late_drop_report(_log(spark, data_dir), topic)


def tumbling_windows(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each record's 10-second and 1-minute window starts."""
    return counts.tumbling_windows(_log(spark, data_dir), topic)


def late_records(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each record's stream time and late flags."""
    return counts.late_records(_log(spark, data_dir), topic)


def stats_backfill(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, out_dir: str | None = None) -> DataFrame:
    """Backfill the three statistics with the keep policy and write each output's final values.

    Returns the written records as topic, key_hex and value. ``out_dir`` must not exist yet; by
    default a fresh folder under the work root is used.
    """
    session.prepare(spark)
    out_dir = out_dir or session.fresh_dir(spark, "stats-backfill")
    records = published.backfill_records(_log(spark, data_dir), topic)
    # One write, one folder per output topic: the three statistics share one scan and aggregate.
    records.write.mode("errorifexists").partitionBy("topic").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    return written.select("topic", F.hex("key").alias("key_hex"), "value")


# --- per-record projections -------------------------------------------------------------------


def scan_records(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One row per record of the topic, envelope unchanged."""
    return scan_topic(_log(spark, data_dir), topic)


def classify_bot(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return records.classify_bot(_log(spark, data_dir), topic)


def key_by_site(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return records.key_by_site(_log(spark, data_dir), topic)


def doc_id_payload(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return records.doc_id_payload(_log(spark, data_dir), topic)


def json_fields(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return records.json_fields(_log(spark, data_dir), topic)


def doc_id_coordinates(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return records.doc_id_coordinates(_log(spark, data_dir), topic)


# --- positions --------------------------------------------------------------------------------


def scan_from_position(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, group: str = "doc-indexer",
    reset: str | None = None,
) -> DataFrame:
    """Records of the topic from the group's committed position onward."""
    return positions.from_position(_log(spark, data_dir), load(spark, data_dir, "offset_commits"), topic, group, reset)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed position, end offset and lag per group and topic partition."""
    return positions.consumer_lag(load(spark, data_dir, "offset_commits"), _log(spark, data_dir))


def group_start_offsets(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Starting offsets of every partition of the topic for each consumer group, as a log connector takes them."""
    return positions.group_start_offsets(load(spark, data_dir, "offset_commits"), _log(spark, data_dir), topic)


def log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, missing offsets, copies, empty values and backward times per topic partition."""
    return audit.log_audit(_log(spark, data_dir))


# --- wiki changes -----------------------------------------------------------------------------


def change_events_table(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, out_dir: str | None = None
) -> DataFrame:
    """Write the topic as a typed table of wiki changes, one row per event, and the rejects next to it.

    ``out_dir`` must not exist yet; by default a fresh folder under the work root is used.
    """
    session.prepare(spark)
    out_dir = out_dir or session.fresh_dir(spark, "change-events")
    events.change_events(_log(spark, data_dir), topic).write.mode("errorifexists").parquet(f"{out_dir}/events")
    index_rejects(spark, data_dir, topic, f"{out_dir}/rejects")
    return spark.read.parquet(f"{out_dir}/events")


def editor_activity(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """What each wiki user changed, on how many wikis, and when."""
    return events.editor_activity(events.change_events(_log(spark, data_dir), topic))


def editor_sessions(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each wiki user's changes in sessions parted by pauses of more than half an hour."""
    return events.editor_sessions(events.change_events(_log(spark, data_dir), topic))


def activity_cube(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Changes, bot changes and users by hour, site and event type, with every subtotal."""
    session.prepare(spark)
    return events.activity_cube(events.change_events(_log(spark, data_dir), topic))


# --- documents --------------------------------------------------------------------------------


def index_upsert(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Current document per accepted id."""
    return documents.index_upsert(_log(spark, data_dir), topic)


def index_snapshot_merge(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, out_dir: str | None = None
) -> DataFrame:
    """Merge the topic into the existing index and write the new full snapshot as a table.

    ``out_dir`` must not exist yet; by default a fresh folder under the work root is used.
    """
    out_dir = out_dir or session.fresh_dir(spark, "index-snapshot")
    existing = load(spark, data_dir, "index_docs")
    snapshot = documents.index_snapshot_merge(existing, _log(spark, data_dir), topic)
    snapshot.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def index_rejects(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, out_dir: str | None = None
) -> DataFrame:
    """Quarantine records without a readable document id, with a reason, as a table next to the index.

    ``out_dir`` must not exist yet; by default a fresh folder under the work root is used.
    """
    out_dir = out_dir or session.fresh_dir(spark, "index-rejects")
    documents.index_rejects(_log(spark, data_dir), topic).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def index_reconcile(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, group: str = "doc-indexer") -> DataFrame:
    """Compare the index with what the group committed, and send missing and stale documents again.

    They are written to an index table that begins as a copy of the given index.
    """
    log, index = _log(spark, data_dir), load(spark, data_dir, "index_docs")
    out_dir = session.fresh_dir(spark, "index-reconcile")
    audit.index_reconcile(log, index, load(spark, data_dir, "offset_commits"), topic, group).write.parquet(f"{out_dir}/report")
    report = spark.read.parquet(f"{out_dir}/report")
    table = IndexTable(spark, f"{out_dir}/index")
    table.create(index)
    table.upsert(audit.versions_to_send(report, log, topic), 0)
    return report


def index_bulk_actions(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, index: str = documents.DEFAULT_INDEX
) -> DataFrame:
    """Bulk request lines, one action and source per document."""
    return documents.index_bulk_actions(_log(spark, data_dir), topic, index)


def index_get(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Lookups by id, exactly as sent, in the index merged with the topic."""
    requests = load(spark, data_dir, "doc_requests")
    snapshot = documents.snapshot_for(requests, load(spark, data_dir, "index_docs"), _log(spark, data_dir), topic)
    return documents.index_get(requests, snapshot)


# --- published statistics ---------------------------------------------------------------------


def count_changelog_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value per topic and key of the published statistics."""
    return changelog.fold_changelog(load(spark, data_dir, "stats_changelog"))


def windowed_key_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and window of each windowed statistics record."""
    return changelog.decode_windowed_keys(load(spark, data_dir, "stats_changelog"))


def site_hourly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites ranked by their events in each hour, from the published site statistics."""
    return ranking.site_hourly_ranking(load(spark, data_dir, "stats_changelog"))


def resume_bot_counts(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Earlier published bot totals plus the topic's new counts."""
    new = counts.bot_counts(_log(spark, data_dir), topic)
    return changelog.resume_bot_counts(load(spark, data_dir, "stats_changelog"), new)


# --- captured feed ----------------------------------------------------------------------------


def feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record values of the captured feed files, one per frame with data."""
    return feed_source.feed_frames(load(spark, data_dir, "feed_captures"))


def feed_bot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_bot_counts(load(spark, data_dir, "feed_captures"))


def feed_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_to_index(load(spark, data_dir, "feed_captures"))


# --- producers --------------------------------------------------------------------------------


def keyless_producer_job(
    spark: SparkSession, data_dir: str, partitions: int = publish.DEFAULT_PARTITIONS, target: str | None = None
) -> DataFrame:
    """Publish every outbox value with a null key; receipts msg_seq, topic, partition, offset."""
    target = target or session.fresh_dir(spark, "keyless-topics")
    return publish.publish_job(load(spark, data_dir, "outbox"), target, partitions, keyed=False)


def keyed_producer_job(
    spark: SparkSession, data_dir: str, partitions: int = publish.DEFAULT_PARTITIONS, target: str | None = None
) -> DataFrame:
    """Publish outbox rows with their keys; receipts msg_seq, key, topic, partition, offset."""
    target = target or session.fresh_dir(spark, "keyed-topics")
    return publish.publish_job(load(spark, data_dir, "outbox"), target, partitions, keyed=True)
