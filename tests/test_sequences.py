import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidemark.plans import alarms, logins


def _t(ms):
    return dt.datetime(2026, 5, 4, 8) + dt.timedelta(milliseconds=ms)


def test_neighbours_across_buckets(spark):
    from tidemark.operators.sequence import neighbours_within
    rows = [(i, "k", i * 700_000) for i in range(40)]
    df = spark.createDataFrame(rows, "id bigint, k string, t bigint")
    got = neighbours_within(df, ["k"], F.col("t"), ["t", "id"], ["id"], 1_000_000, lags=2, leads=1,
                            bucket_us=1_000_000).collect()
    for r in got:
        assert (r.prev_1.id if r.prev_1 else None) == (r.id - 1 if r.id >= 1 else None)
        assert (r.next_1.id if r.next_1 else None) == (r.id + 1 if r.id < 39 else None)


def test_outages_open_at_once(spark):
    hour = 3_600_000
    spans = [(0, 5000), (4000, 9000), (5000, hour), (6000, None), (hour + 7, hour + 7)]
    df = spark.createDataFrame(spans, "a bigint, b bigint")
    got = sorted(tuple(r) for r in alarms.open_per_hour(df, "a", "b").collect())
    assert got == [(0, 4, 2, 3, 6000), (hour, 1, 2, 1, hour)]
    assert alarms.open_per_hour(df.limit(0), "a", "b").count() == 0


def test_last_reading_before_an_alarm(spark):
    # Alarms and readings made up for the test.
    alarm_rows = [(1, "r", "CRITICAL", 500), (2, "r", "CRITICAL", 2999), (3, "r", "CRITICAL", 3000),
                  (4, "r", "MINOR", 3000), (5, "other", "CRITICAL", 9000)]
    at = dt.datetime.fromtimestamp
    reading_rows = [(1, "r", 85.0, at(1)), (2, "r", 70.0, at(3)), (3, "r", None, at(2)), (4, "r", float("nan"), at(2)),
                    (5, "r", 99.0, at(3) + dt.timedelta(microseconds=1))]
    got = alarms.check_readings(
        spark.createDataFrame(alarm_rows, "alarm_id bigint, resource_id string, severity string, event_time bigint"),
        spark.createDataFrame(reading_rows, "reading_id bigint, resource_id string, reading double, arrival_ts timestamp"))
    assert {r.alarm_id: (r.reading_id, r.confirmed) for r in got.collect()} == {
        1: (None, None), 2: (1, True), 3: (2, False), 5: (None, None)}


def test_break_ins(spark):
    # Login attempts made up for the test.
    rows = [("ann", "fail", 0), ("ann", "fail", 100), ("ann", "fail", 400), ("ann", "fail", 5000), ("ann", "success", 60000),
            ("ann", "success", 60001), ("bo", "fail", 0), ("bo", "fail", 2000), ("bo", "fail", 4000), ("bo", "success", 5000),
            ("cy", "fail", 0), ("cy", "fail", 1), ("cy", "fail", 2), ("cy", None, 3), ("cy", "success", 4)]
    df = spark.createDataFrame([(i, u, "10.0.0.1", t, _t(ms)) for i, (u, t, ms) in enumerate(rows)],
                               "login_id bigint, user_id string, ip string, type string, ts timestamp")
    got = logins.break_ins(df).collect()
    assert [(r.login_id, r.user_id, r.first_login_id, r.failures, r.alerts) for r in got] == [(4, "ann", 0, 4, 1)]
