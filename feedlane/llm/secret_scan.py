"""Find secrets in every version of every text, scanning each distinct content once per rule version."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, a test of each match, and a version to raise with every change."""

    kind: str
    version: int
    pattern: re.Pattern
    holds: Callable[[re.Match], bool]

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        1,
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        lambda match: len(match[2]) >= 6,
    ),
    Rule("access", 1, re.compile(r"AKIA[A-Z0-9]+"), lambda match: len(match[0]) >= 20),
    # The same matches as for [0-9a-f]+ with a test of the length, found faster.
    Rule("hex", 1, re.compile(r"[0-9a-f]{24,}"), lambda match: True),
    Rule("pem", 1, re.compile(r"-----BEGIN (?:[A-Z]{2,10} ){0,2}PRIVATE KEY-----"), lambda match: True),
)

SPANS = "array<struct<kind:string,start:int,end:int>>"


def scan_text(text: str, rules: tuple[Rule, ...]) -> list[tuple[str, int, int]]:
    """Spans in code points, by start and then in the order of the rules."""
    found = [
        (match.start(), place, match.end())
        for place, rule in enumerate(rules)
        for match in rule.pattern.finditer(text)
        if rule.holds(match)
    ]
    return [(rules[place].kind, start, end) for start, place, end in sorted(found)]


def blob_id(text: str = "text"):
    """The content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """``blob, rule, spans``: what each rule version found in each blob, nothing included."""
    try:
        return spark.read.parquet(ledger)
    except AnalysisException:  # nothing was scanned yet
        return spark.createDataFrame([], f"blob string, rule string, spans {SPANS}")


def scan_new_blobs(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the texts whose content some rule version has not seen, and add the results to the ledger.

    ``versions`` needs a column ``text``; it may hold any number of paths, commits and repeats.
    Returns the whole ledger. A run that dies leaves the ledger as it was, so the next one repeats
    its work and nothing else.
    """
    spark = versions.sparkSession
    by_name = {rule.name: rule for rule in rules}
    blobs = versions.select(blob_id().alias("blob"), "text").dropDuplicates(["blob"])
    seen = (
        read_ledger(spark, ledger).where(F.col("rule").isin(*by_name)).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    )
    wanted = F.array_except(F.array(*map(F.lit, by_name)), F.coalesce("seen", F.array().cast("array<string>")))
    unseen = blobs.join(seen, "blob", "left").select("blob", "text", wanted.alias("rules")).where(F.size("rules") > 0)

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for blob, text, names in zip(frame["blob"], frame["text"], frame["rules"]):
                for name in names:
                    spans = scan_text(text or "", (by_name[name],))
                    rows.append((blob, name, [{"kind": k, "start": s, "end": e} for k, s, e in spans]))
            yield pd.DataFrame(rows, columns=["blob", "rule", "spans"])

    unseen.mapInPandas(scan, f"blob string, rule string, spans {SPANS}").write.mode("append").parquet(ledger)
    return read_ledger(spark, ledger)


def secrets_by_path(
    versions: DataFrame, ledger: str, path: str = "doc_id", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``path, spans`` for every row of ``versions``: the secrets of its text, however often it occurs.

    Spans are ``kind, start, end`` in code points with the end excluded, sorted by start and then in
    the order of the rules. Null and empty texts have none.
    """
    order = F.create_map(*[F.lit(x) for place, rule in enumerate(rules) for x in (rule.kind, place)])
    scanned = scan_new_blobs(versions, ledger, rules).where(F.col("rule").isin(*[rule.name for rule in rules]))
    keyed = F.transform(
        F.flatten(F.collect_list("spans")),
        lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("place"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    ordered = F.transform(
        F.array_sort(F.array_distinct(keyed)),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    found = scanned.where(F.size("spans") > 0).groupBy("blob").agg(ordered.alias("spans"))
    rows = versions.select(F.col(path), blob_id().alias("blob")).join(found, "blob", "left")
    return rows.select(path, F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
