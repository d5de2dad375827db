"""Streaming jobs over the event tables, each run against a work folder of its own.

Every job takes ``work_dir`` (checkpoints, sinks and control folders live
below it) and a ``trigger``; the default processes all available input and
stops, and a restart with the same ``work_dir`` resumes without reprocessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ingest, stats, text
from tidemark.sources import topics
from tidemark.sources.tables import stream_table
from tidemark.streaming.ordered import InEventOrder, RunningMaximum
from tidemark.streaming.runner import (EOS, ChangelogSink, close_input, open_input, punctuated,
                                       run)
from tidemark.streaming.stateful import CountWindows, Sessions
from tidemark.streaming.totals import BatchTables


def word_totals(spark: SparkSession, data_dir: str, work_dir: str, trigger: dict | None = None,
                source_path: str | None = None, pace: int | None = None) -> DataFrame:
    """Running word totals of the prose stream; each micro-batch publishes the changed totals.

    Returns the final total per word (the last published value).
    """
    lines = stream_table(spark, data_dir, "corpus_lines", pace, path=source_path).select("value")
    counts = text.word_count(text.tokenize(lines, keep=()))
    sink = ChangelogSink(f"{work_dir}/totals")
    run(counts.writeStream.outputMode("update").foreachBatch(sink), f"{work_dir}/checkpoint",
        trigger)
    return sink.latest(spark, ["word"]).select("word", F.col("count").cast("bigint"))


def early_window_sums(spark: SparkSession, data_dir: str, work_dir: str,
                      trigger: dict | None = None, source_path: str | None = None,
                      pace: int | None = None) -> DataFrame:
    """5-second word sums of event time, publishing partial sums of open windows at every trigger.

    No watermark is set, so windows stay open until the stream ends and no
    valid event is dropped. Returns the last value published per window.
    """
    lines = stream_table(spark, data_dir, "word_lines", pace, path=source_path)
    events = ingest.word_events(lines)
    sums = events.groupBy("word", F.window("event_ts", "5 seconds").alias("w")).agg(
        F.sum("count").cast("bigint").alias("sum"))
    sums = sums.select("word", F.col("w.start").alias("window_start"),
                       F.col("w.end").alias("window_end"), "sum")
    sink = ChangelogSink(f"{work_dir}/partials")
    run(sums.writeStream.outputMode("update").foreachBatch(sink), f"{work_dir}/checkpoint",
        trigger or {"availableNow": True})
    return sink.latest(spark, ["word", "window_start"]).select("word", "window_start",
                                                              "window_end", "sum")


def _closing_run(spark: SparkSession, data: DataFrame, build, work_dir: str, time_col: str,
                 trigger: dict | None, close: bool) -> DataFrame:
    control = f"{work_dir}/control"
    open_input(spark, data.schema, control)
    out = build(punctuated(spark, data, control))
    writer = out.writeStream.outputMode("append").format("parquet").option("path", f"{work_dir}/out")
    run(writer, f"{work_dir}/checkpoint", trigger)
    if close:
        close_input(spark, data.schema, control, time_col)
        writer = build(punctuated(spark, data, control)).writeStream.outputMode("append") \
            .format("parquet").option("path", f"{work_dir}/out")
        run(writer, f"{work_dir}/checkpoint", {"availableNow": True})
    return spark.read.parquet(f"{work_dir}/out")


def closed_sessions(spark: SparkSession, data_dir: str, work_dir: str,
                    trigger: dict | None = None, close: bool = True,
                    source_path: str | None = None, pace: int | None = None,
                    delay_s: float = 600) -> DataFrame:
    """Word sessions of arrival time (5 s of silence), each stored once after it closes.

    Sessions wait ``delay_s`` for files that come out of order. Open sessions are kept across
    micro-batches and restarts; ``close`` adds them, as if the input had ended.
    """
    lines = stream_table(spark, data_dir, "count_lines", pace, path=source_path)
    sink = Sessions(f"{work_dir}/sessions", 5_000_000, int(delay_s * 1_000_000))
    run(ingest.count_pairs(lines).writeStream.foreachBatch(sink), f"{work_dir}/checkpoint", trigger)
    return sink.results(spark, close)


def watermarked_event_windows(spark: SparkSession, data_dir: str, work_dir: str,
                              trigger: dict | None = None, close: bool = True,
                              source_path: str | None = None, pace: int | None = None) -> DataFrame:
    """Native streaming 10-second word sums with a 5-second watermark, appended when closed.

    Rows that arrive after their window's state has been dropped are ignored,
    as the streaming engine does; ``close`` flushes the windows still open.
    """
    lines = stream_table(spark, data_dir, "word_lines", pace, path=source_path)
    events = ingest.word_events(lines).select("event_ts", "word", "count")

    def build(df: DataFrame) -> DataFrame:
        grouped = (df.withWatermark("event_ts", "5 seconds")
                     .groupBy(EOS, "word", F.window("event_ts", "10 seconds").alias("w"))
                     .agg(F.sum("count").cast("bigint").alias("sum")))
        return grouped.select(EOS, "word", F.col("w.start").alias("window_start"),
                              F.col("w.end").alias("window_end"), "sum")

    out = _closing_run(spark, events, build, work_dir, "event_ts", trigger, close)
    return out.filter(~F.col(EOS)).drop(EOS)


def consume_topic(spark: SparkSession, archive_path: str, topic: str, work_dir: str,
                  trigger: dict | None = None) -> DataFrame:
    """Consume one topic as UTF-8 strings with positions; positions are saved in the checkpoint.

    The sink is append-only and exactly-once per micro-batch; copies of one
    archived message are collapsed when the result is read.
    """
    records = topics.read_archive_stream(spark, archive_path)
    strings = records.filter(F.col("topic") == topic).select(
        "partition", "offset", "timestamp", topics.utf8_text("value").alias("value"))
    writer = strings.writeStream.outputMode("append").format("parquet").option("path", f"{work_dir}/out")
    run(writer, f"{work_dir}/checkpoint", trigger)
    return spark.read.parquet(f"{work_dir}/out").dropDuplicates(["partition", "offset"])


class MonitoredSink:
    """Pass rows through unchanged to a table while publishing metrics of every micro-batch.

    The row count is observed as the rows flow and visible in the query's progress.
    ``metrics`` holds one row per batch, with count, extremes, mean, deviation and quantiles of a
    column. Its quantile sketch is stored too, and sketches of many batches can be merged; a
    quantile's rank is off by about 0.05 percent of the rows.
    """

    SKETCH = 8_000

    def __init__(self, path: str, value: str):
        self.tables, self.value = BatchTables(path), value

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, v = batch.sparkSession, F.col(self.value)
        self.tables.store(batch.observe(f"monitor_{batch_id}", F.count(F.lit(1)).alias("events")), "rows", batch_id)
        figures = self.tables.of_batch(spark, "rows", batch_id).agg(
            F.count(F.lit(1)).alias("events"), F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"),
            F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"), F.kll_sketch_agg_double(v, self.SKETCH).alias("sketch"))
        self.tables.store(figures.select("*", *sketch_quantiles(F.col("sketch"), F.col("n"))), "metrics", batch_id)

    def between(self, spark: SparkSession, first: int, last: int) -> DataFrame:
        """Approximate quantiles over all batches from ``first`` to ``last``, from their sketches."""
        parts = self.tables.every(spark, "metrics").filter(F.col("batch_id").between(first, last))
        merged = parts.agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", self.SKETCH).alias("sketch"))
        return merged.select("n", *sketch_quantiles(F.col("sketch"), F.col("n")))


def sketch_quantiles(sketch: F.Column, n: F.Column) -> list[F.Column]:
    """The usual histogram quantiles from a sketch of ``n`` values; null without values."""
    return [F.when(n > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(q))).alias(name) for name, q in stats.HISTOGRAM_QUANTILES]


def monitored_readings(spark: SparkSession, data_dir: str, work_dir: str,
                       trigger: dict | None = None, recent: int = 10_000_000,
                       source_path: str | None = None,
                       max_files_per_trigger: int | None = None,
                       pace: int | None = None) -> DataFrame:
    """Stream readings through a monitored pass-through; return the final metrics row.

    ``events`` adds up the per-batch counts; the histogram covers the latest
    ``recent`` non-null readings of the passed-through table.
    """
    readings = stream_table(spark, data_dir, "sensor_readings", max_files_per_trigger or pace,
                            path=source_path)
    sink = MonitoredSink(f"{work_dir}/monitor", "reading")
    run(readings.writeStream.foreachBatch(sink), f"{work_dir}/checkpoint",
        trigger or {"availableNow": True})
    passed = sink.tables.every(spark, "rows").drop("batch_id")
    events = sink.tables.every(spark, "metrics").agg(F.sum("events")).first()[0] or 0
    vals = passed.filter(F.col("reading").isNotNull()).select("reading_id", "arrival_ts", "reading")
    hist = stats.exact_histogram(stats.latest(vals, ["arrival_ts", "reading_id"], recent), "reading")
    return hist.select(F.lit(events).cast("bigint").alias("events"), *hist.columns)


def _appended(spark: SparkSession, out: DataFrame, work_dir: str, trigger: dict | None) -> DataFrame:
    writer = out.writeStream.outputMode("append").format("parquet").option("path", f"{work_dir}/out")
    run(writer, f"{work_dir}/checkpoint", trigger)
    return spark.read.parquet(f"{work_dir}/out")


def stream_count_windows(spark: SparkSession, data_dir: str, work_dir: str, size: int, slide: int,
                         trigger: dict | None = None, source_path: str | None = None,
                         pace: int | None = None) -> DataFrame:
    """Streaming count windows per word of the 'N word' line stream."""
    lines = stream_table(spark, data_dir, "count_lines", pace, path=source_path)
    sink = CountWindows(f"{work_dir}/windows", size, slide)
    run(ingest.count_pairs(lines).writeStream.foreachBatch(sink), f"{work_dir}/checkpoint", trigger)
    return sink.results(spark)


def _in_event_order(spark: SparkSession, rows: DataFrame, judge, time_us: F.Column, judged_us: F.Column,
                    work_dir: str, trigger: dict | None, close: bool, delay_s: float) -> DataFrame:
    sink = InEventOrder(f"{work_dir}/ordered", judge, time_us, judged_us, 3_000_000, int(delay_s * 1_000_000))
    run(rows.writeStream.foreachBatch(sink), f"{work_dir}/checkpoint", trigger)
    return sink.results(spark, close)


def stream_login_alerts(spark: SparkSession, data_dir: str, work_dir: str,
                        trigger: dict | None = None, close: bool = True, source_path: str | None = None,
                        pace: int | None = None, delay_s: float = 600) -> DataFrame:
    """Streaming failed-login alerts: three adjacent failures of one account within 3 s.

    Logins may arrive up to ``delay_s`` late, here and in the two jobs below.
    """
    from tidemark.plans.logins import failure_alerts
    logins = stream_table(spark, data_dir, "logins", pace, path=source_path)
    at = F.unix_micros("ts")
    return _in_event_order(spark, logins, failure_alerts, at, at, work_dir, trigger, close, delay_s)


def stream_order_outcomes(spark: SparkSession, data_dir: str, work_dir: str,
                          trigger: dict | None = None, close: bool = True,
                          source_path: str | None = None, pace: int | None = None,
                          delay_s: float = 600) -> DataFrame:
    """Streaming order-then-pay outcomes; orders wait until their deadline has passed for all sources."""
    from tidemark.plans.orders import order_fields, order_outcomes
    actions = order_fields(stream_table(spark, data_dir, "order_messages", pace, path=source_path))
    out = _in_event_order(spark, actions, order_outcomes, F.unix_micros("arrival_ts"),
                          F.unix_micros("start.arrival_ts"), work_dir, trigger, close, delay_s)
    return out.drop("timeout_ts")


def stream_alarm_outcomes(spark: SparkSession, data_dir: str, work_dir: str,
                          trigger: dict | None = None, close: bool = True,
                          source_path: str | None = None, pace: int | None = None,
                          delay_s: float = 600) -> DataFrame:
    """Streaming alarm monitor: CRITICAL alarms cleared within 3 s, or timed out."""
    from tidemark.plans.alarms import alarm_outcomes
    alarms = stream_table(spark, data_dir, "alarm_events", pace, path=source_path)
    at = F.col("event_time") * 1000
    return _in_event_order(spark, alarms, alarm_outcomes, at, at, work_dir, trigger, close, delay_s)


def stream_student_lookup(spark: SparkSession, data_dir: str, work_dir: str,
                          trigger: dict | None = None, source_path: str | None = None,
                          pace: int | None = None) -> DataFrame:
    """Streaming account lookups: every micro-batch of logins is enriched against a fresh
    read of the student table, so changes to the dimension are seen by the next batch."""
    from tidemark.plans.logins import render_first_student
    logins = stream_table(spark, data_dir, "logins", pace, path=source_path).select("login_id", "user_id")
    out = f"{work_dir}/out"

    def batch(df: DataFrame, batch_id: int) -> None:
        render_first_student(df, spark, data_dir).write.mode("overwrite") \
            .parquet(f"{out}/batch_id={batch_id}")
    run(logins.writeStream.foreachBatch(batch), f"{work_dir}/checkpoint", trigger)
    return spark.read.parquet(out).drop("batch_id")


def stream_grade_salary_join(spark: SparkSession, data_dir: str, work_dir: str,
                             trigger: dict | None = None, grades_path: str | None = None,
                             salaries_path: str | None = None, delay: str = "60 seconds",
                             pace: int | None = None) -> DataFrame:
    """Streaming join of the grade and salary streams inside 2-second windows."""
    from tidemark.operators.joins import stream_window_join
    grades = stream_table(spark, data_dir, "grades", pace, path=grades_path)
    salaries = stream_table(spark, data_dir, "salaries", pace, path=salaries_path)
    pairs = stream_window_join(grades, salaries, "name", "ts", "2 seconds", delay,
                               ["grade_id", "grade"], ["salary_id", "salary"])
    return _appended(spark, pairs, work_dir, trigger).select(
        "grade_id", "salary_id", "name", "window_start", "window_end", "grade", "salary")


def _repaired_events(spark: SparkSession, data_dir: str, source_path: str | None, pace: int | None,
                     work_dir: str, trigger: dict | None) -> DataFrame:
    """Stream the word events to a table that has each event's running maximum time; returns the table."""
    lines = stream_table(spark, data_dir, "word_lines", pace, path=source_path)
    events = ingest.word_events(lines).select(
        "line_id", F.unix_micros("arrival_ts").alias("arrival_us"), "word", "count", "event_ms")
    sink = RunningMaximum(f"{work_dir}/events", ["arrival_us", "line_id"], "event_ms")
    run(events.writeStream.foreachBatch(sink), f"{work_dir}/checkpoint", trigger)
    return sink.rows(spark)


def stream_repaired_window_sums(spark: SparkSession, data_dir: str, work_dir: str,
                                trigger: dict | None = None, source_path: str | None = None,
                                pace: int | None = None) -> DataFrame:
    """5-second word sums of streamed events on replace-by-maximum event time."""
    events = _repaired_events(spark, data_dir, source_path, pace, work_dir, trigger)
    sums = events.groupBy("word", F.window(F.timestamp_millis("seen_ms"), "5 seconds").alias("w")).agg(
        F.sum("count").cast("bigint").alias("sum"))
    return sums.select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sum")


def stream_late_side_output(spark: SparkSession, data_dir: str, work_dir: str,
                            trigger: dict | None = None, source_path: str | None = None,
                            delay_ms: int = 5_000, size_ms: int = 10_000,
                            pace: int | None = None, grace_ms: int = 0) -> tuple[DataFrame, DataFrame]:
    """Split streamed events by lateness: each is judged against the watermark in force when it
    arrived, and events of windows still open (or within ``grace_ms`` of closing) are summed
    per word and window. Returns (sums, late events).
    """
    judged = _judged_events(spark, data_dir, work_dir, trigger, source_path, delay_ms, size_ms, pace, grace_ms)
    sums = judged.filter(F.col("lateness") != "late").groupBy("word", "window_start", "window_end") \
        .agg(F.sum("count").cast("bigint").alias("sum"))
    late = judged.filter(F.col("lateness") == "late").select("line_id", "word", "count", "event_ms",
                                                             "watermark_ms")
    return sums, late


def _judged_events(spark: SparkSession, data_dir: str, work_dir: str, trigger: dict | None,
                   source_path: str | None, delay_ms: int, size_ms: int, pace: int | None,
                   grace_ms: int) -> DataFrame:
    from tidemark.operators.lateness import classify_lateness
    events = _repaired_events(spark, data_dir, source_path, pace, work_dir, trigger)
    return classify_lateness(events.withColumn("watermark_ms", F.col("seen_before_ms") - F.lit(delay_ms)),
                             "event_ms", size_ms, grace_ms)


def stream_lateness_reconciliation(spark: SparkSession, data_dir: str, work_dir: str,
                                   trigger: dict | None = None, source_path: str | None = None,
                                   pace: int | None = None) -> DataFrame:
    """Per word and 10-second window of the streamed events: rows and counts on time versus
    late, judged as in ``stream_late_side_output``."""
    stored = _judged_events(spark, data_dir, work_dir, trigger, source_path, 5_000, 10_000, pace, 0)
    on_time = F.col("lateness") == "on_time"
    return stored.groupBy("word", "window_start", "window_end").agg(
        F.count_if(on_time).cast("bigint").alias("on_time_rows"),
        F.count_if(~on_time).cast("bigint").alias("late_rows"),
        F.coalesce(F.sum(F.when(on_time, F.col("count"))), F.lit(0)).cast("bigint").alias("on_time_sum"),
        F.coalesce(F.sum(F.when(~on_time, F.col("count"))), F.lit(0)).cast("bigint").alias("late_sum"))
