"""Explicit schemas of the input tables; nothing is inferred from data."""

from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _s(*fields):
    return StructType([StructField(name, typ, True) for name, typ in fields])


WORD_LINES = _s(("line_id", LongType()), ("arrival_ts", TimestampType()), ("value", StringType()))
COUNT_LINES = WORD_LINES
CORPUS_LINES = _s(("line_id", LongType()), ("source", StringType()),
                  ("arrival_ts", TimestampType()), ("value", StringType()))
LOGINS = _s(("login_id", LongType()), ("user_id", StringType()), ("ip", StringType()),
            ("type", StringType()), ("ts", TimestampType()))
ORDER_MESSAGES = _s(("msg_id", LongType()), ("arrival_ts", TimestampType()), ("value", StringType()))
ALARM_EVENTS = _s(("alarm_id", LongType()), ("event_number", IntegerType()),
                  ("resource_id", StringType()), ("severity", StringType()),
                  ("probable_cause", IntegerType()), ("specific_problem", StringType()),
                  ("event_time", LongType()))
SENSOR_READINGS = _s(("reading_id", LongType()), ("resource_id", StringType()),
                     ("reading", DoubleType()), ("reported_at", StringType()),
                     ("arrival_ts", TimestampType()))
ALERTS = _s(("alert_id", LongType()), ("type", StringType()), ("status", StringType()),
            ("arrival_ts", TimestampType()))
GRADES = _s(("grade_id", LongType()), ("name", StringType()), ("grade", IntegerType()),
            ("ts", TimestampType()))
SALARIES = _s(("salary_id", LongType()), ("name", StringType()), ("salary", IntegerType()),
              ("ts", TimestampType()))
STUDENTS = _s(("id", LongType()), ("name", StringType()), ("password", StringType()),
              ("age", IntegerType()))
# Columns of a message-topic record as a topic consumer delivers them.
TOPIC_RECORDS = _s(("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()),
                   ("partition", IntegerType()), ("offset", LongType()),
                   ("timestamp", TimestampType()), ("timestampType", IntegerType()))
LIVE_METRIC_RECORDS = TOPIC_RECORDS
GROUP_OFFSETS = _s(("commit_id", LongType()), ("group_id", StringType()), ("topic", StringType()),
                   ("partition", IntegerType()), ("next_offset", LongType()), ("committed_at", TimestampType()))
ORDER_EVENTS = _s(("event_id", LongType()), ("arrival_ts", TimestampType()), ("order_id", LongType()),
                  ("user_id", StringType()), ("action", StringType()), ("event_ts", TimestampType()))
PAGE_FETCHES = _s(("fetch_id", LongType()), ("fetched_at", TimestampType()), ("url", StringType()),
                  ("status", IntegerType()), ("redirect_url", StringType()), ("canonical_url", StringType()))

TABLES = {
    "word_lines": WORD_LINES,
    "count_lines": COUNT_LINES,
    "corpus_lines": CORPUS_LINES,
    "logins": LOGINS,
    "order_messages": ORDER_MESSAGES,
    "alarm_events": ALARM_EVENTS,
    "sensor_readings": SENSOR_READINGS,
    "alerts": ALERTS,
    "grades": GRADES,
    "salaries": SALARIES,
    "students": STUDENTS,
    "topic_records": TOPIC_RECORDS,
    "live_metric_records": LIVE_METRIC_RECORDS,
    "group_offsets": GROUP_OFFSETS,
    "order_events": ORDER_EVENTS,
    "page_fetches": PAGE_FETCHES,
}
