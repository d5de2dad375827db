import datetime as dt
import os
import tempfile

from tests.oracle import assert_same
from tidemark.plans import word_events
from tidemark.streaming.drops import kept_by_engine


def test_engine_and_audit_drop_different_events(spark):
    start = dt.datetime(2026, 5, 4, 8)
    times = [1000, 14000, 2000, 15000, 3000, 16000, 4000]
    rows = [(i, start + dt.timedelta(minutes=10 * i), "w", ms, dt.datetime.fromtimestamp(ms / 1000)) for i, ms in enumerate(times)]
    events = spark.createDataFrame(rows, "line_id bigint, arrival_ts timestamp, word string, event_ms bigint, event_ts timestamp")
    found = word_events.watermark_drop_audit(events, tempfile.mkdtemp(prefix="run-drops-")).orderBy("batch_start").collect()
    assert [r.engine_dropped for r in found] == [0, 0, 0, 0, 0, 0, 1]
    assert [r.audit_dropped for r in found] == [0, 0, 0, 0, 1, 0, 1]
    assert [r.watermark_ms for r in found] == [0, 0, 0, 9000, 9000, 10000, 10000]
    assert word_events.watermark_drop_audit(events.limit(0), tempfile.mkdtemp(prefix="run-drops-")).count() == 0


def test_state_has_as_many_partitions_as_a_micro_batch_needs(spark):
    # The third micro-batch has no rows, yet the watermark moves on past it.
    rows = [(batch, "w", dt.datetime.fromtimestamp(s)) for batch, s in enumerate([1, 40, None, 2, 41, 3]) if s]
    events = spark.createDataFrame(rows, "batch bigint, word string, event_ts timestamp")
    work, before = tempfile.mkdtemp(prefix="run-drops-"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 20)
    try:
        kept = kept_by_engine(events, "batch", "event_ts", ["word"], "5 seconds", "10 seconds", f"{work}/replay")
        assert {r.batch: r.kept for r in kept.collect()} == {0: 1, 1: 1, 4: 1}
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stored = [name for name in os.listdir(f"{work}/replay/checkpoint/state/0") if name.isdigit()]
    assert len(stored) == max(4, spark.sparkContext.defaultParallelism)


def test_drop_audit_equals_its_rule(spark, sf001):
    assert_same(word_events.native_watermark_drop_audit(spark, sf001), sf001, word_events.NATIVE_WATERMARK_DROP_AUDIT_SQL)
