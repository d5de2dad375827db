import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators import routing, stats
from tidemark.plans import alerts, people, readings
from tests.oracle import assert_same, duck

CASES = [
    (readings, "classify_reading_severity", readings.CLASSIFY_READING_SEVERITY_SQL),
    (readings, "severity_counts_per_window", readings.SEVERITY_COUNTS_PER_WINDOW_SQL),
    (readings, "reading_histogram", readings.READING_HISTOGRAM_SQL),
    (readings, "format_event_times", readings.FORMAT_EVENT_TIMES_SQL),
    (readings, "event_day_bounds", readings.EVENT_DAY_BOUNDS_SQL),
    (readings, "shift_event_days", readings.SHIFT_EVENT_DAYS_SQL),
    (readings, "normalize_time_strings", readings.NORMALIZE_TIME_STRINGS_SQL),
    (alerts, "filter_status_ignore_case", alerts.FILTER_STATUS_IGNORE_CASE_SQL),
    (alerts, "alert_split_select", alerts.ALERT_SPLIT_SELECT_SQL),
    (alerts, "alert_type_tags", alerts.ALERT_TYPE_TAGS_SQL),
    (alerts, "stamp_arrival_time", alerts.STAMP_ARRIVAL_TIME_SQL),
    (people, "grade_salary_window_join", people.GRADE_SALARY_WINDOW_JOIN_SQL),
    (people, "student_table_scan", people.STUDENT_TABLE_SCAN_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES)
def test_matches_sql(spark, sf001, mod, name, sql):
    assert_same(getattr(mod, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("mod,name,sql", CASES)
def test_odd_rows_match_sql(spark, odd, mod, name, sql):
    assert_same(getattr(mod, name)(spark, odd), odd, sql)


def test_severity_fixture(spark):
    df = spark.createDataFrame([(i, "NE1", v, None) for i, v in
                                enumerate([85.0, 75.0, 65.0, 55.0, 45.0, 80.0, 70.0, 60.0, 50.0, None])],
                               "reading_id bigint, resource_id string, reading double, arrival_ts timestamp")
    got = [(r.severity, r.code, r.problem) for r in readings.classify(df).orderBy("reading_id").collect()]
    assert [g[0] for g in got] == ["CRITICAL", "MAJOR", "MINOR", "WARNING", "CLEAR"] + [None] * 5
    assert got[0][2] == "Temperature Reached : 85.0" and got[-1][2] is None


def test_histogram_fixture_and_latest(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 101)], "reading_id bigint, reading double")
    h = stats.exact_histogram(df, "reading").first()
    assert (h.n, h.min, h.max, h.mean, h.p50) == (100, 1.0, 100.0, 50.5, 50.5)
    assert h.p999 == pytest.approx(99.901)
    last = stats.latest(df, ["reading_id"], 10)
    assert sorted(r.reading_id for r in last.collect()) == list(range(91, 101))


def test_approx_quantiles_rank_error(spark, sf001):
    row = readings.reading_quantiles_approx(spark, sf001).first()
    vals = sorted(v[0] for v in duck(sf001).execute(
        "SELECT reading FROM sensor_readings WHERE reading IS NOT NULL").fetchall())
    n = len(vals)
    assert row.n == n and row.min == vals[0] and row.max == vals[-1]
    for name, q in readings.APPROX_QUANTILES:
        v = row[name]
        lo = sum(1 for x in vals if x < v)
        hi = sum(1 for x in vals if x <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, name
    assert row.min <= row.p50 <= row.p75 <= row.p95 <= row.p99 <= row.max


def test_caseless_status(spark):
    # Status texts made up for the test, including look-alike letters.
    vals = ["RECOVERING", "recovering", "RECOVERİNG", "RECOVERıNG", "RECOVERING ", None, "WARNING"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r.m for r in df.select(routing.equals_ignore_case("s", "RECOVERING").alias("m")).collect()]
    assert got == [True, True, True, True, False, False, False]


def test_alert_split_fixture(spark):
    rows = [(i, t, s, None) for i, (t, s) in enumerate(
        (t, s) for t in ["DOCKER", "MIDDLE_WARE", "HEALTH_CHECK"] for s in ["WARNING", "RECOVERING"])]
    df = spark.createDataFrame(rows, "alert_id bigint, type string, status string, arrival_ts timestamp")
    tagged = routing.tag_rows(df, [(t, F.col("type") == t) for t in alerts.ALERT_TYPES])
    kept = tagged.filter((F.col("tag") == "MIDDLE_WARE") & routing.equals_ignore_case("status", "recovering"))
    assert kept.count() == 1


def test_route_alerts_to_topics(spark, sf001):
    got = alerts.route_alerts_to_topics(spark, sf001).collect()
    want = duck(sf001).execute("""
        SELECT 'alerts_' || lower(type), alert_id, type, status, epoch_us(arrival_ts) // 1000
        FROM alerts WHERE type IN ('DOCKER', 'MIDDLE_WARE', 'HEALTH_CHECK')""").fetchall()
    assert all(r.key is None for r in got)

    def norm(topic, doc):
        return (topic, doc["alert_id"], doc.get("type"), doc.get("status"), doc["arrival_ts"])
    assert sorted(norm(r.topic, json.loads(r.value)) for r in got) == sorted(
        (t, i, ty, None if st is None else st, ms) for t, i, ty, st, ms in want)
    assert all("null" not in r.value for r in got)


def test_publish_rows_as_json(spark, sf001):
    got = people.publish_rows_as_json(spark, sf001).collect()
    want = duck(sf001).execute("SELECT id, name, password, age FROM students").fetchall()
    docs = [json.loads(r.value) for r in got]
    assert {r.topic for r in got} == {"student"}
    assert sorted((d["id"], d.get("name"), d.get("password"), d.get("age")) for d in docs) == \
        sorted(want, key=lambda x: x[0])


def test_local_times_do_not_depend_on_session_zone(spark, sf001):
    def run():
        out = {}
        for name in ["format_event_times", "event_day_bounds", "normalize_time_strings", "shift_event_days"]:
            df = getattr(readings, name)(spark, sf001)
            cols = [c for c in df.columns if c not in ("ts", "shifted")]
            out[name] = sorted(tuple(r) for r in df.select(*cols).collect())
        return out
    base = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert run() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
