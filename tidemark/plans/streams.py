"""Streaming jobs run to completion over the event tables, returning their final results.

Each run gets a fresh work folder below the session's shared folder
(``spark.checkpoint.dir``), holding its checkpoint and sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_dir
from tidemark.sources.tables import scan_table, table_path
from tidemark.streaming import jobs, live


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running totals per word of the prose stream."""
    return jobs.word_totals(spark, data_dir, fresh_dir(spark, "streaming_word_count"))


def early_window_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last published sum of every 5-second word window of the word-event stream."""
    return jobs.early_window_sums(spark, data_dir, fresh_dir(spark, "early_window_results"))


def streaming_session_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-time word sessions, each appended once after it closed."""
    return jobs.closed_sessions(spark, data_dir, fresh_dir(spark, "streaming_session_sum"))


def streaming_event_window_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Native watermarked 10-second word sums of the word-event stream."""
    return jobs.watermarked_event_windows(spark, data_dir,
                                          fresh_dir(spark, "streaming_event_window"))


def topic_string_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message of the raw-logs topic as a UTF-8 string with its position."""
    path = table_path(data_dir, "topic_records")
    return jobs.consume_topic(spark, path[:-1] + "[" + path[-1] + "]", "raw-logs",
                              fresh_dir(spark, "topic_string_consumer"))


def reading_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final counter and recent-value histogram of the monitored reading stream."""
    return jobs.monitored_readings(spark, data_dir, fresh_dir(spark, "reading_monitoring"))


def count_events(df: DataFrame, name: str = "events") -> tuple[DataFrame, Observation]:
    """Pass ``df`` through unchanged while counting its rows as the metric ``name``.

    The count is collected by Spark as the rows flow to whatever output the
    caller writes; read it from the returned observation afterwards.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias(name)), obs


def event_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass every reading through (to the no-op sink) and return the row count metric."""
    passed, obs = count_events(scan_table(spark, data_dir, "sensor_readings"))
    passed.write.format("noop").mode("overwrite").save()
    return spark.createDataFrame([(int(obs.get["events"]),)], "events bigint")


def count_window_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming count windows (last 4 on every 3rd arrival per word) with state across batches."""
    return jobs.stream_count_windows(spark, data_dir, fresh_dir(spark, "count_window_stream"), 4, 3)


def login_failure_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming failed-login alerts keeping the last attempts per account in state."""
    return jobs.stream_login_alerts(spark, data_dir, fresh_dir(spark, "login_alerts_stream"))


def order_sequence_outcomes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming order outcomes with event-time timeouts of open attempts."""
    return jobs.stream_order_outcomes(spark, data_dir, fresh_dir(spark, "order_outcomes_stream"))


def alarm_clear_or_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming alarm monitor keeping open CRITICAL alarms in state with timeouts."""
    return jobs.stream_alarm_outcomes(spark, data_dir, fresh_dir(spark, "alarm_outcomes_stream"))


def grade_salary_window_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-stream join of grades and salaries by name inside 2-second windows."""
    return jobs.stream_grade_salary_join(spark, data_dir, fresh_dir(spark, "grade_salary_stream"),
                                         delay="1 day")


def word_event_tumbling_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming 5-second word sums on event times repaired to the source's running maximum."""
    return jobs.stream_repaired_window_sums(spark, data_dir, fresh_dir(spark, "repaired_sums_stream"))


def late_data_side_output_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming on-time 10-second word sums; late events are stored as a side table."""
    sums, _late = jobs.stream_late_side_output(spark, data_dir, fresh_dir(spark, "late_output_stream"))
    return sums


def allowed_lateness_window_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming 10-second word sums whose closed windows still take events for 2 ms."""
    sums, _late = jobs.stream_late_side_output(spark, data_dir, fresh_dir(spark, "allowed_lateness_stream"),
                                               grace_ms=2)
    return sums


def late_rows_per_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming reconciliation: per word window, events and counts on time versus late."""
    return jobs.stream_lateness_reconciliation(spark, data_dir, fresh_dir(spark, "late_rows_stream"))


def metric_usage_per_host_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory use per host and minute of the live metrics topic, late metrics in the current minute."""
    return live.host_usage(spark, data_dir, fresh_dir(spark, "host_usage"))


def live_hourly_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every total per word and hour that the ten-minute refreshes of the word-event stream published."""
    return live.hourly_refreshes(spark, data_dir, fresh_dir(spark, "hourly_refreshes"))


def order_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of every order of the order-event stream, by the times of its actions."""
    return live.order_board(spark, data_dir, fresh_dir(spark, "order_board"))
