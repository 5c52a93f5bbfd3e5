"""Typed events, editors, audits and rankings against plain Python over rows made up here and the given tables."""

import datetime as dt
import json
import os
import random

import pytest
from feedlane.operators import audit, events, records
from feedlane.operators.ranking import site_hourly_ranking
from feedlane.plans import batch
from feedlane.plans.tables import load
from tests.conftest import envelope_rows


def _utc(seconds):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def test_numbers_as_sites(spark):
    texts = {"1.50": "1.5", "1e2": "100.0", "0.0001": "1.0E-4", "1e7": "1.0E7", "1e999": "Infinity", "12": "12", "-0": "-0"}
    log = envelope_rows(spark, [(0, i, i, '{"server_name":%s}' % t) for i, t in enumerate(texts)])
    assert [r.site for r in records.key_by_site(log).orderBy("offset").collect()] == list(texts.values())


def test_lone_surrogates_read_alike(spark):
    log = envelope_rows(spark, [(0, 0, 0, r'{"server_name":"a\ud800b"}'), (0, 1, 0, r'{"server_name":"a😀b"}'), (0, 2, 0, r'{"bot":1,"server_name":"a\uD800b"}')])
    assert [r.site_text for r in records.json_fields(log).orderBy("offset").collect()] == ["a�b", "a😀b", "a�b"]


def test_typed_fields_keep_exact_integers(spark):
    big = 2**63
    bodies = [
        {"timestamp": 1_715_000_000, "type": "edit", "wiki": "w", "namespace": -1, "title": " T ", "user": "u", "length": {"old": None, "new": big - 1}},
        {"timestamp": "1", "type": 3, "namespace": big, "revision": {"new": -big}},
        {"timestamp": 10**15, "namespace": True, "length": 7},
    ]
    rows = [json.dumps({"meta": {"id": f"d{i}"}, **b}) for i, b in enumerate(bodies)]
    rows += ['{"meta":{"id":"d3"},"namespace":1.0,"revision":{"old":1e2}}', '{"meta":{"id":"d4"},"namespace":1,"namespace":4,"user":"a","user":"b"}', "{}", None]
    found = {r.doc_id: r for r in events.change_events(envelope_rows(spark, [(0, i, i, v) for i, v in enumerate(rows)])).collect()}
    assert sorted(found) == ["d0", "d1", "d2", "d3", "d4"]
    first = found["d0"]
    assert (first.event_time, first.title, first.namespace, first.old_length, first.new_length) == (_utc(1_715_000_000), " T ", -1, None, big - 1)
    assert (found["d1"].event_time, found["d1"].event_type, found["d1"].namespace, found["d1"].new_revision) == (None, None, None, -big)
    assert (found["d2"].event_time, found["d2"].namespace, found["d2"].new_length) == (None, None, None)
    assert (found["d3"].namespace, found["d3"].old_revision) == (None, None)
    assert (found["d4"].namespace, found["d4"].user_name) == (4, "b")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _session(name, run):
    pages = {(r.wiki, r.title) for r in run if r.wiki is not None and r.title is not None}
    return name, run[0].event_time, run[-1].event_time, len(run), len(pages)


def test_sessions_cross_days(spark):
    times = [86_400 * 3 - 60, 86_400 * 3 + 600, 86_400 * 3 + 2400, 86_400 * 3 + 4201, 86_400 * 9]
    rows = [("u", _utc(t), "w", "t") for t in times] + [("u", _utc(times[0]), None, "t")]
    found = events.editor_sessions(spark.createDataFrame(rows, "user_name string, event_time timestamp, wiki string, title string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("u", _utc(times[0]), _utc(times[2]), 4, 1), ("u", _utc(times[3]), _utc(times[3]), 1, 1), ("u", _utc(times[4]), _utc(times[4]), 1, 1),
    ]


def test_audit_finds_gaps_at_bucket_edges(spark):
    rng = random.Random(1)
    rows = [(p, o, rng.randrange(1000), rng.choice(["", None, "x", " "])) for p in range(2) for o in sorted(rng.sample(range(-5, 90), 50))]
    log = envelope_rows(spark, rows + rows[3:9] + rows[3:4])
    found = {r.partition: tuple(r)[2:] for r in audit.log_audit(log, bucket_size=7).collect()}
    for p in range(2):
        mine = [r for r in rows if r[0] == p]
        offsets = [r[1] for r in mine]
        near = list(zip(mine, mine[1:]))
        missing = offsets[-1] - offsets[0] + 1 - len(offsets)
        gaps, back = sum(b[1] - a[1] > 1 for a, b in near), sum(b[2] < a[2] for a, b in near)
        assert found[p] == (len(mine), 7 * (p == 0), offsets[0], offsets[-1], missing, gaps, sum(not r[3] for r in mine), back)


def test_ranking_shares_ranks(spark):
    def row(offset, site, minute, value):
        key = site.encode() + (minute * 60_000).to_bytes(8, "big", signed=True)
        return bytearray(key), value, "stats.website", 0, offset, _utc(offset)

    rows = [row(0, "a", 0, '{"count":1}'), row(1, "a", 0, '{"count":5}'), row(2, "a", 1, '{"count":2}'), row(3, "b", 59, '{"count":7}'),
            row(4, "c", 3, '{"count":1}'), row(5, "d", 60, '{"count":0}'), row(6, "e", 2, '{"count":1.0}'), row(7, "f", -1, '{"count":3}')]
    schema = "key binary, value string, topic string, partition int, offset bigint, timestamp timestamp"
    found = {(r.hour_start_ms, r.site): (r.events, r.share, r["rank"]) for r in site_hourly_ranking(spark.createDataFrame(rows, schema)).collect()}
    assert found == {(0, "a"): (7, 7 / 15, 1), (0, "b"): (7, 7 / 15, 1), (0, "c"): (1, 1 / 15, 3), (3_600_000, "d"): (0, None, 1), (-3_600_000, "f"): (3, 1.0, 1)}
