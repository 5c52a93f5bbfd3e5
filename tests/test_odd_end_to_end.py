"""Whole jobs on the odd tables (nulls, copies, repeated keys) against plain-Python versions."""

import collections
import os

from feedlane.functions import payload as P
from feedlane.operators import counts


def _records(spark, data_root):
    log = spark.read.parquet(os.path.join(data_root, "odd", "change_records.parquet"))
    rows = {}
    for r in log.where("topic = 'recentchange'").collect():
        rows[(r.partition, r.offset)] = (int(r.timestamp.timestamp() * 1000), r.value)
    return log, rows


def _classify(value):
    f = P.decode_fields(value)
    kind, text = f[3], f[4]
    if kind == "missing":
        return "parse-error"
    if kind == "boolean":
        return "bot" if text == "true" else "non-bot"
    if kind == "string":
        return "bot" if text.strip("".join(chr(c) for c in range(33))) == "true" else "non-bot"
    if kind == "integer":
        return "non-bot" if text.lstrip("-") == "0" else "bot"
    return "non-bot"


def _site(value):
    f = P.decode_fields(value)
    kind, text = f[5], f[6]
    return {"missing": "parse-error", "null": "null", "object": "", "array": ""}.get(kind, text)


def _doc_id(value):
    f = P.decode_fields(value)
    exact, is_object, kind, text = f[1], f[2], f[7], f[8]
    if exact and is_object and (kind in ("integer", "fraction", "boolean") or (kind == "string" and text != "")):
        return text
    return None


def _stream_times(rows):
    best, out = {}, {}
    for (part, off) in sorted(rows):
        ts = rows[(part, off)][0]
        best[part] = max(best.get(part, ts), ts)
        out[(part, off)] = best[part]
    return out


def test_bot_counts(spark, data_root):
    log, rows = _records(spark, data_root)
    expected = collections.Counter(_classify(v) for _, v in rows.values())
    assert {r.bot_class: r["count"] for r in counts.bot_counts(log).collect()} == dict(expected)


def test_strict_site_counts(spark, data_root):
    log, rows = _records(spark, data_root)
    stream = _stream_times(rows)
    expected = collections.Counter()
    for key, (ts, value) in rows.items():
        start = ts - ts % 60000
        if start + 60000 > stream[key]:
            expected[(_site(value), start)] += 1
    got = {(r.site, r.window_start_ms): r["count"] for r in counts.site_counts(log, bucket_size=97).collect()}
    assert got == dict(expected)
