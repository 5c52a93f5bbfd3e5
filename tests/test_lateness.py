import random

from pyspark.sql import functions as F

from feedlane.operators import counts
from feedlane.operators import lateness as L
from tests.conftest import envelope_rows

# One partition, 10-second windows: offsets with their record times in ms.
LATE_CASE = [(0, 1000), (1, 9999), (2, 5000), (3, 10000), (4, 9000), (5, 15000), (6, 12000), (7, 3000),
             (8, 25000), (9, 19999)]


def brute_stream_time(rows):
    out, best = {}, {}
    for part, off, ts in sorted(rows):
        best[part] = max(best.get(part, ts), ts)
        out[(part, off)] = best[part]
    return out


def test_strict_series_case(spark):
    log = envelope_rows(spark, [(0, o, t, "{}") for o, t in LATE_CASE])
    got = {r.window_start_ms: r["count"] for r in counts.event_series(log).collect()}
    assert got == {0: 3, 10000: 3, 20000: 1}
    keep = {r.window_start_ms: r["count"] for r in counts.event_series(log, policy="keep").collect()}
    assert keep == {0: 5, 10000: 4, 20000: 1}


def test_bucketed_running_max_equals_sequential(spark):
    rnd = random.Random(7)
    rows = []
    for part in range(3):
        offsets = sorted(rnd.sample(range(400), 150))
        for off in offsets:
            rows.append((part, off, rnd.randint(-5, 200000)))
    rows.append(rows[10])  # a copy at the same coordinate
    records = envelope_rows(spark, [(p, o, t, None) for p, o, t in rows])
    expected = brute_stream_time([(p, o, t) for p, o, t in rows])
    for bucket in (1, 7, 64, 1 << 20):
        got = counts.late_records(records, bucket_size=bucket).collect()
        assert {(r.partition, r.offset): r.stream_time_ms for r in got} == expected
        for r in got:
            for size, flag in ((10000, r.late_10s), (60000, r.late_60s)):
                assert flag == (r.ts_ms - r.ts_ms % size + size <= r.stream_time_ms)


def test_negative_time_window():
    assert (-1) - ((-1) % 10000) == -10000


def test_window_start_rounds_down(spark):
    df = spark.createDataFrame([(-1,), (0,), (9999,), (10000,)], "t long")
    got = [r[0] for r in df.select(L.window_start(F.col("t"), 10000)).collect()]
    assert got == [-10000, 0, 0, 10000]
