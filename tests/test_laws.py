"""Laws that tie the statistics together, checked on the sample tables."""

import collections

import pytest

from feedlane.operators import counts
from feedlane.plans.tables import load


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(request, spark, data_root):
    return load(spark, f"{data_root}/{request.param}", "change_records")


def _records(log):
    return log.where("topic = 'recentchange'").select("partition", "offset").distinct().count()


def test_totals_sum_to_records(log):
    n = _records(log)
    assert sum(r["count"] for r in counts.bot_counts(log).collect()) == n
    assert sum(r["count"] for r in counts.site_totals(log).collect()) == n
    assert sum(r["count"] for r in counts.site_counts(log, policy="keep").collect()) == n
    assert sum(r["count"] for r in counts.event_series(log, policy="keep").collect()) == n


def test_breakdowns_sum_to_their_totals(log):
    series = {r.window_start_ms: r["count"] for r in counts.event_series(log).collect()}
    by_class = collections.Counter()
    for r in counts.bot_class_series(log).collect():
        by_class[r.window_start_ms] += r["count"]
    assert dict(by_class) == series
    sites = {(r.site, r.window_start_ms): r["count"] for r in counts.site_counts(log).collect()}
    by_site_class = collections.Counter()
    for r in counts.site_bot_counts(log).collect():
        by_site_class[(r.site, r.window_start_ms)] += r["count"]
    assert dict(by_site_class) == sites


def test_keep_dominates_strict_and_report_balances(log):
    strict = {(r.site, r.window_start_ms): r["count"] for r in counts.site_counts(log).collect()}
    keep = {(r.site, r.window_start_ms): r["count"] for r in counts.site_counts(log, policy="keep").collect()}
    assert all(keep[k] >= v for k, v in strict.items())
    report = {(r.partition, r.window_ms): r for r in counts.late_drop_report(log).collect()}
    for (part, size), r in report.items():
        assert r.kept + r.late == r.records
        if size == 60000:
            assert r.late <= report[(part, 10000)].late
    kept_60 = sum(r.kept for (p, s), r in report.items() if s == 60000)
    assert kept_60 == sum(strict.values())
