import pytest
from pyspark.sql import functions as F

from tidemark.operators import ingest
from tidemark.plans import word_events as we
from tests.oracle import assert_same

CASES = [
    ("parse_word_event_lines", we.PARSE_WORD_EVENTS_SQL),
    ("word_line_rejects", we.WORD_LINE_REJECTS_SQL),
    ("tumbling_event_window", we.TUMBLING_EVENT_WINDOW_SQL),
    ("monotonic_event_time", we.MONOTONIC_EVENT_TIME_SQL),
    ("word_event_tumbling_sum", we.WORD_EVENT_TUMBLING_SUM_SQL),
    ("bounded_watermark_audit", we.BOUNDED_WATERMARK_AUDIT_SQL),
    ("periodic_watermark_audit", we.PERIODIC_WATERMARK_AUDIT_SQL),
    ("punctuated_watermark_audit", we.PUNCTUATED_WATERMARK_AUDIT_SQL),
    ("allowed_lateness_window_sum", we.ALLOWED_LATENESS_WINDOW_SUM_SQL),
    ("late_data_side_output", we.LATE_DATA_SIDE_OUTPUT_SQL),
    ("late_rows_per_window", we.LATE_ROWS_PER_WINDOW_SQL),
    ("watermark_delay_plan", we.WATERMARK_DELAY_PLAN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(we, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", [*CASES[:3], CASES[-1]])
def test_odd_rows_match_sql(spark, odd, name, sql):
    assert_same(getattr(we, name)(spark, odd), odd, sql)


def test_parse_edge_cases(spark):
    # Malformed lines made up for the test.
    lines = [(1, "a,1,1000"), (2, "a,1,1000,,"), (3, "a, 1,1000"), (4, "a,3.0,1000"),
             (5, "a;1;1000"), (6, "a,99999999999,1000"), (7, ",2,1000"), (8, ""),
             (9, "a,+2,-5,extra"), (10, "a,1"), (11, "a,1,1000\n")]
    df = spark.createDataFrame(lines, "line_id bigint, value string") \
              .withColumn("arrival_ts", F.current_timestamp())
    good = {r.line_id: (r.word, r["count"], r.event_ms) for r in ingest.word_events(df).collect()}
    assert good == {1: ("a", 1, 1000), 2: ("a", 1, 1000), 7: ("", 2, 1000), 9: ("a", 2, -5)}
    bad = {r.line_id for r in ingest.word_line_rejects(df).collect()}
    assert bad == {3, 4, 5, 6, 8, 10, 11}
