"""Per-record projections of the change topic: classes, sites, ids, payload fields and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.functions import payload
from feedlane.sources.log import DEFAULT_TOPIC, distinct_copies, of_topic, once_per_coordinate

# Payloads are read where records are scanned, and copies are removed from the narrow results.


def _payloads(log: DataFrame, topic: str) -> DataFrame:
    return of_topic(log, topic).select("partition", "offset", "value")


def _coordinates(log: DataFrame, topic: str, *extra: str) -> DataFrame:
    return once_per_coordinate(of_topic(log, topic).select("partition", "offset", *extra))


def classify_bot(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One row per record with its bot class."""
    return distinct_copies(payload.classify(_payloads(log, topic)).select("partition", "offset", "bot_class"))


def key_by_site(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One row per record with the site it is counted under."""
    return distinct_copies(payload.key_by_site(_payloads(log, topic)).select("partition", "offset", "site"))


def doc_id_payload(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One row per record with its document id from ``meta.id``, null when rejected."""
    return distinct_copies(payload.with_doc_id(_payloads(log, topic)).select("partition", "offset", "doc_id"))


def json_fields(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Kind and text of ``bot``, ``server_name`` and ``meta.id`` per record."""
    fields = payload.with_payload_fields(_payloads(log, topic))
    columns = ["partition", "offset", "bot_kind", "bot_text", "site_kind", "site_text", "id_kind", "id_text"]
    return distinct_copies(fields.select(*columns))


def doc_id_coordinates(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Documents keyed by ``topic_partition_offset``, the value stored unparsed."""
    rows = _coordinates(log, topic, "topic", "value")
    return rows.select(
        F.concat_ws("_", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")).alias(
            "doc_id"
        ),
        F.col("value").alias("source"),
    )
