"""The change topic as a typed table of wiki changes, and what editors did by it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlane.functions import payload
from feedlane.sources.log import DEFAULT_TOPIC, of_topic, ts_ms

#: Columns of the table that hold a payload field unchanged: path and type.
EVENT_FIELDS = {
    "seconds": ("$.timestamp", "bigint"),
    "event_type": ("$.type", "string"),
    "wiki": ("$.wiki", "string"),
    "namespace": ("$.namespace", "bigint"),
    "title": ("$.title", "string"),
    "user_name": ("$.user", "string"),
    "comment": ("$.comment", "string"),
    "old_length": ("$.length.old", "bigint"),
    "new_length": ("$.length.new", "bigint"),
    "old_revision": ("$.revision.old", "bigint"),
    "new_revision": ("$.revision.new", "bigint"),
}

#: The table's columns in order.
EVENT_COLUMNS = [
    "doc_id", "partition", "offset", "event_time", "event_type", "wiki", "site", "namespace", "title", "user_name", "bot_class",
    "comment", "old_length", "new_length", "old_revision", "new_revision",
]

# Epoch seconds of the years 1 to 9999.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def change_events(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One typed row per document id, read from its winning version.

    The payload is parsed once, where the records are read. Only the typed columns compete for the
    winning version, so no payload is shuffled.
    """
    rows = of_topic(log, topic).select("partition", "offset", ts_ms().alias("ts_ms"), "value")
    read = payload.with_payload_fields(rows, exact=True, typed=EVENT_FIELDS)
    in_range = F.col("seconds").between(_FIRST_SECOND, _LAST_SECOND)
    typed = read.select(
        payload.doc_id(F.col("json_exact"), F.col("json_object"), F.col("id_kind"), F.col("id_text")).alias("doc_id"),
        "partition", "offset", "ts_ms",
        F.when(in_range, F.timestamp_seconds("seconds")).alias("event_time"),
        payload.site_key(F.col("site_kind"), F.col("site_text")).alias("site"),
        payload.bot_class(F.col("bot_kind"), F.col("bot_text")).alias("bot_class"),
        *[c for c in EVENT_FIELDS if c != "seconds"],
    )
    held = [c for c in typed.columns if c not in ("doc_id", "partition", "offset", "ts_ms")]
    accepted = typed.where(F.col("doc_id").isNotNull())
    last = accepted.groupBy("doc_id", "partition").agg(F.max(F.struct("offset", "ts_ms", *held)).alias("v"))
    order = F.struct(F.col("v.ts_ms").alias("ts_ms"), "partition", "v")
    winners = last.groupBy("doc_id").agg(F.max(order).alias("w")).select("doc_id", "w.partition", "w.v.*")
    return winners.select(*EVENT_COLUMNS)


def editor_activity(events: DataFrame) -> DataFrame:
    """Changes, edits, wikis, added text and first and last change of every user.

    Users are summed per wiki first. The second sum has one row per user and wiki, so neither a user
    with a large part of all changes nor the exact number of wikis needs a task of its own.
    """
    is_edit = F.coalesce(F.col("event_type").isin("edit", "new"), F.lit(False))
    added = F.col("new_length").cast("decimal(20,0)") - F.coalesce("old_length", F.lit(0)).cast("decimal(20,0)")
    per_wiki = events.where(F.col("user_name").isNotNull()).groupBy("user_name", "wiki").agg(
        F.count(F.lit(1)).alias("changes"),
        F.sum(is_edit.cast("long")).alias("edits"),
        F.sum((F.col("bot_class") == "bot").cast("long")).alias("bot_changes"),
        F.sum(F.when(is_edit, added)).alias("size_change"),
        F.min("event_time").alias("first_change"),
        F.max("event_time").alias("last_change"),
    )
    return per_wiki.groupBy("user_name").agg(
        *[F.sum(c).alias(c) for c in ("changes", "edits", "bot_changes")],
        F.count("wiki").alias("wikis"),
        F.coalesce(F.sum("size_change"), F.lit(0)).cast("decimal(38,0)").alias("size_change"),
        F.min("first_change").alias("first_change"),
        F.max("last_change").alias("last_change"),
    )


CUBE = ("hour_start_ms", "site", "event_type")


def activity_cube(events: DataFrame) -> DataFrame:
    """Changes, bot changes and different users for every subset of hour, site and event type.

    Every level is first summed per user, which makes the number of different users a plain count.
    """
    hour = F.unix_millis("event_time") - F.pmod(F.unix_millis("event_time"), F.lit(3_600_000))
    rows = events.select(hour.alias("hour_start_ms"), "site", "event_type", "user_name", (F.col("bot_class") == "bot").cast("long").alias("bot"))
    finest = rows.groupBy(*CUBE, "user_name").agg(F.count(F.lit(1)).alias("changes"), F.sum("bot").alias("bots"))
    levels = [[c for i, c in enumerate(CUBE) if bits >> i & 1] for bits in range(8)]
    per_user = finest.groupingSets([[*level, "user_name"] for level in levels], *CUBE, "user_name").agg(
        *[F.grouping(c).alias(f"without_{c}") for c in CUBE], F.sum("changes").alias("changes"), F.sum("bots").alias("bots")
    )
    named = F.concat_ws(",", *[F.when(F.col(f"without_{c}") == 0, F.lit(c)) for c in CUBE])
    level = F.when(named == "", "all").otherwise(named).alias("level")
    return per_user.groupBy(level, *CUBE).agg(
        F.sum("changes").alias("changes"), F.sum("bots").alias("bot_changes"), F.count("user_name").alias("users")
    )


def editor_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each user's changes in working sessions, parted by pauses of more than ``gap_seconds``.

    Changes at one second are one step in time. Pauses are found within a user's day first; days are
    then joined at their edges, so that no task orders all changes of a user.
    """
    dated = events.where(F.col("user_name").isNotNull() & F.col("event_time").isNotNull()).select(
        "user_name", F.unix_seconds("event_time").alias("at"), F.floor(F.unix_seconds("event_time") / 86_400).alias("day"), "wiki", "title"
    )
    steps = dated.select("user_name", "day", "at").distinct()
    days = steps.groupBy("user_name", "day").agg(F.max("at").alias("last"))
    by_day = Window.partitionBy("user_name").orderBy("day")
    days = days.select("user_name", "day", F.lag("last").over(by_day).alias("last_before"))
    in_day = Window.partitionBy("user_name", "day").orderBy("at")
    before = F.coalesce(F.lag("at").over(in_day), "last_before")
    opens = F.when(before.isNull() | (F.col("at") - before > gap_seconds), F.col("at"))
    marked = steps.join(days, ["user_name", "day"]).withColumn("opens", opens)
    started = marked.withColumn("start", F.max("opens").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    # A day that begins within a session takes its start from the last day on which one began.
    carried = marked.groupBy("user_name", "day").agg(F.max("opens").alias("opens"))
    carried = carried.select("user_name", "day", F.max("opens").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    placed = started.join(carried, ["user_name", "day"]).select("user_name", "day", "at", F.coalesce("start", "carried").alias("start"))
    changes = dated.join(placed, ["user_name", "day", "at"])
    has_page = F.col("wiki").isNotNull() & F.col("title").isNotNull()
    pages = changes.groupBy("user_name", "start", "wiki", "title").agg(F.count(F.lit(1)).alias("changes"), F.max("at").alias("last"))
    sessions = pages.groupBy("user_name", "start").agg(
        F.max("last").alias("last"), F.sum("changes").alias("changes"), F.sum(has_page.cast("long")).alias("pages")
    )
    times = [F.timestamp_seconds("start").alias("session_start"), F.timestamp_seconds("last").alias("session_end")]
    return sessions.select("user_name", *times, "changes", "pages")
