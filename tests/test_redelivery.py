"""Records delivered again in later files, and partitions that a group has not committed yet.

All records and commits here are made up for the tests.
"""

from feedlane import session
from feedlane.streaming import tap
from tests.conftest import envelope_rows

COMMITS = "commit_seq bigint, group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp"


def _land(spark, root, rows):
    envelope_rows(spark, rows).coalesce(1).write.mode("append").parquet(root)


def _document(name):
    return '{"meta":{"id":"%s"}}' % name


def test_tap_prints_a_record_once_whatever_file_repeats_it(spark):
    landing, root = session.fresh_dir(spark, "test-tap-landing"), session.fresh_dir(spark, "test-tap")
    commits = spark.createDataFrame([], COMMITS)
    kw = dict(spark=spark, source=landing, commits=commits, out=f"{root}/out", checkpoint=f"{root}/cp", files_per_batch=1)
    _land(spark, landing, [(0, 5, 1, "a"), (0, 6, 2, "b")])
    _land(spark, landing, [(0, 6, 2, "b"), (0, 3, 3, "c")])
    tap.start_tap(**kw).awaitTermination()
    _land(spark, landing, [(0, 5, 1, "a"), (0, 4, 4, "d")])
    tap.start_tap(**kw).awaitTermination()
    assert sorted(r.offset for r in tap.printed(spark, f"{root}/out").collect()) == [3, 4, 5, 6]
    stored = tap.stored_positions(spark, f"{root}/out")
    assert {r.committed_offset for r in stored.collect()} == {7}
