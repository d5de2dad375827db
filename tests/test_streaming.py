import tempfile
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.plans import count_lines, readings, streams, words
from tidemark.sources.tables import scan_table
from tidemark.streaming import jobs
from tests.oracle import rows_of_spark


def _chunked_copy(spark, data_dir, name, order, chunks):
    """Copy a table into a folder of files in arrival order, one file per chunk."""
    out = tempfile.mkdtemp(prefix=f"run-{name}-")
    df = scan_table(spark, data_dir, name)
    n = df.count()
    ranked = df.withColumn("_r", F.row_number().over(Window.orderBy(*order)))
    size = n // chunks + 1
    for i in range(chunks):
        ranked.filter((F.col("_r") > i * size) & (F.col("_r") <= (i + 1) * size)).drop("_r") \
              .coalesce(1).write.mode("append").parquet(f"{out}/src")
        time.sleep(0.05)
    return f"{out}/src", tempfile.mkdtemp(prefix="run-work-")


def _same(a, b):
    cols = b.columns
    assert rows_of_spark(a.select(*cols), cols) == rows_of_spark(b, cols)


def test_streaming_word_count_equals_batch_and_resumes(spark, sf001):
    src, work = _chunked_copy(spark, sf001, "corpus_lines", ["arrival_ts", "line_id"], 4)
    first = jobs.word_totals(spark, sf001, work, trigger={"availableNow": True}, source_path=src, pace=1)
    # A restart on the same checkpoint reads nothing new and keeps every total.
    again = jobs.word_totals(spark, sf001, work, source_path=src, pace=1)
    batch = words.batch_word_count(spark, sf001)
    _same(first, batch)
    _same(again, batch)


def test_streaming_sessions_equal_batch(spark, sf001):
    src, work = _chunked_copy(spark, sf001, "count_lines", ["arrival_ts", "line_id"], 3)
    got = jobs.closed_sessions(spark, sf001, work, source_path=src, pace=1)
    _same(got, count_lines.arrival_session_sum(spark, sf001))


def test_early_window_results_equal_tumbling(spark, sf001):
    from tidemark.plans import word_events
    src, work = _chunked_copy(spark, sf001, "word_lines", ["arrival_ts", "line_id"], 3)
    got = jobs.early_window_sums(spark, sf001, work, source_path=src, pace=1)
    _same(got, word_events.tumbling_event_window(spark, sf001))
    # Windows that were still open at a trigger published a partial sum first; sums of positive counts grow.
    shrinking = word_events.parse_word_event_lines(spark, sf001).filter("count <= 0").select("word")
    published = spark.read.parquet(f"{work}/partials").join(shrinking, "word", "left_anti").groupBy("word", "window_start").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("sum").alias("sums"), F.max("sum").alias("most"), F.max_by("sum", "batch_id").alias("last"))
    assert published.filter("n > 1").count() > 0 and published.filter("n <> sums OR last <> most").count() == 0


def test_watermarked_windows_only_drop_late_rows(spark, sf001):
    from tidemark.plans import word_events
    got = streams.streaming_event_window_with_watermark(spark, sf001)
    # One micro-batch: the watermark never passes a window before its rows arrive.
    _same(got, word_events.late_rows_per_window(spark, sf001).select(
        "word", "window_start", "window_end", (F.col("on_time_sum") + F.col("late_sum")).alias("sum")))


def test_monitoring_and_counter(spark, sf001):
    got = streams.reading_monitoring(spark, sf001).first()
    hist = readings.reading_histogram(spark, sf001).first()
    total = scan_table(spark, sf001, "sensor_readings").count()
    assert got.events == total
    assert got.n == hist.n and abs(got.p99 - hist.p99) < 1e-9
    assert streams.event_counter(spark, sf001).first().events == total


def test_stream_count_windows_equal_table(spark, sf001):
    from tidemark.plans import count_lines as cl
    src, work = _chunked_copy(spark, sf001, "count_lines", ["arrival_ts", "line_id"], 3)
    got = jobs.stream_count_windows(spark, sf001, work, 4, 3, source_path=src, pace=1)
    _same(got, cl.count_window_sliding_sum(spark, sf001))


def test_stream_login_alerts_equal_table(spark, sf001):
    from tidemark.plans import logins
    src, work = _chunked_copy(spark, sf001, "logins", ["ts", "login_id"], 3)
    got = jobs.stream_login_alerts(spark, sf001, work, source_path=src, pace=1)
    _same(got, logins.login_failure_alerts(spark, sf001))


def test_stream_alarm_outcomes_equal_table(spark, sf001):
    from tidemark.plans import alarms
    # In order of arrival, with late alarms; the second run resumes after the first and adds nothing.
    src, work = _chunked_copy(spark, sf001, "alarm_events", ["alarm_id"], 12)
    jobs.stream_alarm_outcomes(spark, sf001, work, source_path=src, pace=1, close=False)
    got = jobs.stream_alarm_outcomes(spark, sf001, work, source_path=src, pace=1)
    _same(got, alarms.alarm_clear_or_timeout(spark, sf001))


def test_windows_of_far_future_events_close(spark):
    src, work = tempfile.mkdtemp(prefix="run-src-"), tempfile.mkdtemp(prefix="run-work-")
    # Made up for the test: an event in the year 2250.
    spark.sql("SELECT 1L AS line_id, timestamp'2026-05-04 08:00:00' AS arrival_ts, 'late,7,8836000000000' AS value") \
        .write.parquet(f"{src}/src")
    got = jobs.watermarked_event_windows(spark, src, work, source_path=f"{src}/src").collect()
    assert [(r.word, r["sum"]) for r in got] == [("late", 7)]


def test_stream_student_lookup_equals_table(spark, sf001):
    from tidemark.plans import logins
    src, work = _chunked_copy(spark, sf001, "logins", ["ts", "login_id"], 2)
    _same(jobs.stream_student_lookup(spark, sf001, work, source_path=src, pace=1),
          logins.student_lookup_enrich(spark, sf001))


def test_monitor_metrics_per_batch(spark, sf001):
    src, work = _chunked_copy(spark, sf001, "sensor_readings", ["arrival_ts", "reading_id"], 3)
    jobs.monitored_readings(spark, sf001, work, source_path=src, max_files_per_trigger=1)
    m = spark.read.parquet(f"{work}/monitor/metrics").collect()
    assert len(m) >= 2 and sum(r.events for r in m) == scan_table(spark, sf001, "sensor_readings").count()
    assert all(r.min <= r.p50 <= r.p99 <= r.max for r in m)


def test_stream_window_join_equals_table(spark, sf001):
    from tidemark.plans import people
    gsrc, work = _chunked_copy(spark, sf001, "grades", ["ts", "grade_id"], 2)
    ssrc, _ = _chunked_copy(spark, sf001, "salaries", ["ts", "salary_id"], 2)
    got = jobs.stream_grade_salary_join(spark, sf001, work, grades_path=gsrc, salaries_path=ssrc,
                                        delay="1 day", pace=1)
    _same(got, people.grade_salary_window_join(spark, sf001))


def test_stream_repaired_sums_and_late_output_equal_table(spark, sf001):
    from tidemark.plans import word_events
    src, work = _chunked_copy(spark, sf001, "word_lines", ["arrival_ts", "line_id"], 3)
    got = jobs.stream_repaired_window_sums(spark, sf001, work, source_path=src, pace=1)
    _same(got, word_events.word_event_tumbling_sum(spark, sf001))
    src2, work2 = _chunked_copy(spark, sf001, "word_lines", ["arrival_ts", "line_id"], 3)
    sums, late = jobs.stream_late_side_output(spark, sf001, work2, source_path=src2, pace=1)
    _same(sums, word_events.late_data_side_output(spark, sf001))
    _same(late, word_events.late_events(spark, sf001))


def test_stream_allowed_lateness_equals_table(spark, sf001):
    from tidemark.plans import word_events
    src, work = _chunked_copy(spark, sf001, "word_lines", ["arrival_ts", "line_id"], 3)
    sums, _ = jobs.stream_late_side_output(spark, sf001, work, source_path=src, pace=1, grace_ms=2)
    _same(sums, word_events.allowed_lateness_window_sum(spark, sf001))


def test_stream_lateness_reconciliation_equals_table(spark, sf001):
    from tidemark.plans import word_events
    src, work = _chunked_copy(spark, sf001, "word_lines", ["arrival_ts", "line_id"], 3)
    got = jobs.stream_lateness_reconciliation(spark, sf001, work, source_path=src, pace=1)
    _same(got, word_events.late_rows_per_window(spark, sf001))
