"""Sites ranked by their activity, from the published site statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlane.functions import payload
from feedlane.operators.changelog import WEBSITE_TOPIC, latest_per_key, split_windowed_key

HOUR_MS = 3_600_000


def site_hourly_ranking(changelog: DataFrame) -> DataFrame:
    """Events, share of the hour and rank of every site in each hour; equal sites share a rank.

    A rank follows from how many sites have each number of events, so no task orders the sites of an hour.
    """
    latest = latest_per_key(changelog.where(F.col("topic") == WEBSITE_TOPIC))
    counted = payload.with_payload_fields(latest, fields=(), typed={"events": ("$.count", "bigint")})
    site, start = split_windowed_key(F.col("key"))
    windows = counted.where(F.col("events").isNotNull()).select(site.alias("site"), start.alias("start"), "events").where("start IS NOT NULL")
    hour = (F.col("start") - F.pmod("start", F.lit(HOUR_MS))).alias("hour_start_ms")
    sites = windows.groupBy(hour, "site").agg(F.sum("events").alias("events"))
    values = sites.groupBy("hour_start_ms", "events").agg(F.count(F.lit(1)).alias("sites"))
    above = Window.partitionBy("hour_start_ms").orderBy(F.desc("events")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.select(
        "hour_start_ms", "events", (1 + F.coalesce(F.sum("sites").over(above), F.lit(0))).alias("rank"),
        F.sum(F.col("events") * F.col("sites")).over(Window.partitionBy("hour_start_ms")).alias("total"),
    )
    share = F.when(F.col("total") != 0, F.col("events") / F.col("total")).alias("share")
    return sites.join(ranked, ["hour_start_ms", "events"]).select("hour_start_ms", "site", "events", share, "rank")
