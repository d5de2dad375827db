import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import ingest, windows
from tidemark.plans import count_lines as cl
from tests.oracle import assert_same

CASES = [
    ("parse_count_lines", cl.PARSE_COUNT_LINES_SQL),
    ("arrival_tumbling_sum", cl.ARRIVAL_TUMBLING_SUM_SQL),
    ("sliding_gap_window_sum", cl.SLIDING_GAP_WINDOW_SUM_SQL),
    ("arrival_session_sum", cl.ARRIVAL_SESSION_SUM_SQL),
    ("count_window_tumbling_sum", cl.COUNT_WINDOW_TUMBLING_SUM_SQL),
    ("count_window_sliding_sum", cl.COUNT_WINDOW_SLIDING_SUM_SQL),
    ("global_window_sum_first_word", cl.GLOBAL_WINDOW_SUM_FIRST_WORD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(cl, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES)
def test_odd_rows_match_sql(spark, odd, name, sql):
    assert_same(getattr(cl, name)(spark, odd), odd, sql)


def _at(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def test_count_line_edge_cases(spark):
    # Malformed lines made up for the test.
    lines = ["3 a b", "+3 a", "x a", "3", "3.0 a", "3 ", "3\ta", "3  a", "-2 B",
             "123456789012345678901 a", ""]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id bigint, value string") \
              .withColumn("arrival_ts", F.current_timestamp())
    got = {r.line_id: (r.n, r.word) for r in ingest.count_pairs(df).collect()}
    assert got == {0: (3, "a"), 1: (3, "a"), 7: (3, ""), 8: (-2, "B")}


def test_window_fixtures(spark):
    rows = [(i, _at(ms), 1, "k") for i, ms in enumerate([0, 4999, 5000, 7999, 8000])]
    df = spark.createDataFrame(rows, "line_id bigint, arrival_ts timestamp, n bigint, word string")
    got = {(r.window_start, r.sum) for r in windows.gapped_sliding_sum(
        df, ["word"], "arrival_ts", "n", 5_000_000, 8_000_000).collect()}
    assert got == {(_at(0), 2), (_at(8000), 1)}
    rows = [(i, _at(ms), 1, "k") for i, ms in enumerate([0, 5000, 10001])]
    df = spark.createDataFrame(rows, "line_id bigint, arrival_ts timestamp, n bigint, word string")
    got = {(r.window_start, r.window_end, r.rows) for r in windows.session_sum(
        df, ["word"], "arrival_ts", ["arrival_ts", "line_id"], "n", 5_000_000).collect()}
    assert got == {(_at(0), _at(10000), 2), (_at(10001), _at(15001), 1)}


def test_count_windows_fixture(spark):
    df = spark.createDataFrame([(i, i, "k") for i in range(1, 8)], "line_id bigint, n bigint, word string")
    tumbling = {(r.rn, r.sum) for r in windows.count_window_sum(df, ["word"], ["line_id"], "n", 3, 3).collect()}
    sliding = {(r.rn, r.sum) for r in windows.count_window_sum(df, ["word"], ["line_id"], "n", 4, 3).collect()}
    assert tumbling == {(3, 6), (6, 15)}
    assert sliding == {(3, 6), (6, 18)}


def test_window_suite_outputs_equal_single_jobs(spark, sf001):
    suite = cl.arrival_window_suite(spark, sf001)
    singles = {"tumbling": cl.arrival_tumbling_sum, "sliding": cl.sliding_gap_window_sum,
               "session": cl.arrival_session_sum, "count": cl.count_window_tumbling_sum}
    for name, job in singles.items():
        want = job(spark, sf001)
        got = suite.filter(F.col("output") == name).select(*want.columns)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())), name
