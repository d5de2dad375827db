"""Jobs over 'word,count,epoch_ms' lines: parsing, event-time windows and lateness audits.

Arrival order is ``(arrival_ts, line_id)``; the whole table is one source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.times import floor_to
from tidemark.operators import ingest, lateness, windows
from tidemark.operators.components import saved
from tidemark.session import fresh_dir
from tidemark.sources.tables import scan_table
from tidemark.streaming.drops import kept_by_engine

ARRIVAL = ["arrival_ts", "line_id"]

# Reference SQL (DuckDB): valid word events. Shared by the other references below.
_VALID_EVENTS = """
WITH parsed AS (
  SELECT line_id, arrival_ts, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM word_lines),
checked AS (
  SELECT *, len(f) >= 3
            AND regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS INTEGER) IS NOT NULL
            AND regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL
            AS valid
  FROM parsed),
events AS (
  SELECT line_id, arrival_ts, f[1] AS word, CAST(f[2] AS INTEGER) AS count,
         CAST(f[3] AS BIGINT) AS event_ms, epoch_ms(CAST(f[3] AS BIGINT)) AS event_ts
  FROM checked WHERE coalesce(valid, false))
"""

PARSE_WORD_EVENTS_SQL = _VALID_EVENTS + "SELECT * FROM events"

WORD_LINE_REJECTS_SQL = _VALID_EVENTS + """
SELECT line_id, arrival_ts, value FROM checked WHERE NOT coalesce(valid, false)
"""

TUMBLING_EVENT_WINDOW_SQL = _VALID_EVENTS + """
SELECT word, epoch_ms(event_ms - ((event_ms % 5000) + 5000) % 5000) AS window_start,
       epoch_ms(event_ms - ((event_ms % 5000) + 5000) % 5000 + 5000) AS window_end,
       sum(count)::BIGINT AS sum
FROM events GROUP BY ALL
"""

MONOTONIC_EVENT_TIME_SQL = _VALID_EVENTS + """
SELECT line_id, word, count, event_ts,
       max(event_ts) OVER (ORDER BY arrival_ts, line_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts_fixed
FROM events
"""

WORD_EVENT_TUMBLING_SUM_SQL = _VALID_EVENTS + """
, fixed AS (
  SELECT word, count, epoch_us(max(event_ts) OVER (ORDER BY arrival_ts, line_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS us
  FROM events)
SELECT word, make_timestamp(us - ((us % 5000000) + 5000000) % 5000000) AS window_start,
       make_timestamp(us - ((us % 5000000) + 5000000) % 5000000 + 5000000) AS window_end,
       sum(count)::BIGINT AS sum
FROM fixed GROUP BY ALL
"""

BOUNDED_WATERMARK_AUDIT_SQL = _VALID_EVENTS + """
, marks AS (
  SELECT line_id, word, event_ms,
         max(event_ms) OVER (ORDER BY arrival_ts, line_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS watermark_ms
  FROM events)
SELECT *, coalesce(event_ms <= watermark_ms, false) AS is_late FROM marks
"""

PUNCTUATED_WATERMARK_AUDIT_SQL = _VALID_EVENTS + """
, marks AS (
  SELECT line_id, word, event_ms, ((event_ms % 3) + 3) % 3 = 0 AS is_marker,
         max(CASE WHEN ((event_ms % 3) + 3) % 3 = 0 THEN event_ms END)
           OVER (ORDER BY arrival_ts, line_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
  FROM events)
SELECT *, coalesce(event_ms <= watermark_ms, false) AS is_late FROM marks
"""

PERIODIC_WATERMARK_AUDIT_SQL = _VALID_EVENTS + """
, ticked AS (
  SELECT *, floor(epoch_us(arrival_ts) / 5000000)::BIGINT AS tick FROM events),
last_per_tick AS (
  SELECT tick, arg_max(event_ms, (arrival_ts, line_id)) - 5000 AS cand FROM ticked GROUP BY tick),
marks AS (
  SELECT tick, max(cand) OVER (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS watermark_ms
  FROM last_per_tick)
SELECT line_id, word, event_ms, watermark_ms, coalesce(event_ms <= watermark_ms, false) AS is_late
FROM ticked JOIN marks USING (tick)
"""

_LATENESS = _VALID_EVENTS + """
, marks AS (
  SELECT *, max(event_ms) OVER (ORDER BY arrival_ts, line_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm,
         event_ms - ((event_ms % 10000) + 10000) % 10000 AS ws
  FROM events),
classified AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < ws + 10000 - 1 THEN 'on_time'
                 WHEN wm < ws + 10000 - 1 + 2 THEN 'allowed' ELSE 'late' END AS state_grace,
            CASE WHEN wm IS NULL OR wm < ws + 10000 - 1 THEN 'on_time' ELSE 'late' END AS state
  FROM marks)
"""

ALLOWED_LATENESS_WINDOW_SUM_SQL = _LATENESS + """
SELECT word, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       sum(count)::BIGINT AS sum
FROM classified WHERE state_grace <> 'late' GROUP BY ALL
"""

LATE_DATA_SIDE_OUTPUT_SQL = _LATENESS + """
SELECT word, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       sum(count)::BIGINT AS sum
FROM classified WHERE state = 'on_time' GROUP BY ALL
"""

LATE_ROWS_PER_WINDOW_SQL = _LATENESS + """
SELECT word, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       count(*) FILTER (WHERE state = 'on_time')::BIGINT AS on_time_rows,
       count(*) FILTER (WHERE state = 'late')::BIGINT AS late_rows,
       coalesce(sum(count) FILTER (WHERE state = 'on_time'), 0)::BIGINT AS on_time_sum,
       coalesce(sum(count) FILTER (WHERE state = 'late'), 0)::BIGINT AS late_sum
FROM classified GROUP BY ALL
"""

LIVE_HOURLY_WORD_TOTALS_SQL = _VALID_EVENTS + """
, gains AS (
  SELECT word, date_trunc('hour', event_ts) AS window_start,
         make_timestamp((epoch_us(arrival_ts) // 600000000 + 1) * 600000000) AS refresh_ts,
         count(*) AS events, sum(count) AS sum
  FROM events GROUP BY ALL)
SELECT word, window_start, refresh_ts, (sum(events) OVER so_far)::BIGINT AS events, (sum(sum) OVER so_far)::BIGINT AS sum
FROM gains WINDOW so_far AS (PARTITION BY word, window_start ORDER BY refresh_ts)
"""

# Line breaks within a value end a line, as in a text file.
TRENDING_WORDS_SQL = _VALID_EVENTS.replace(
    "FROM word_lines)", """FROM (SELECT line_id, arrival_ts,
              unnest(string_split_regex(value, '\\r\\n|\\r|\\n')) AS value FROM word_lines))""") + """
, totals AS (SELECT date_trunc('hour', event_ts) AS hour_start, word, sum(count)::BIGINT AS sum FROM events GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY sum DESC, word) AS rank FROM totals)
SELECT hour_start, rank::INT AS rank, word, sum FROM ranked WHERE rank <= 10
"""

# The engine judges a batch by the greatest event time of all batches but the one right before it.
NATIVE_WATERMARK_DROP_AUDIT_SQL = _LATENESS + """
, batched AS (
  SELECT *, make_timestamp(epoch_us(arrival_ts) // 600000000 * 600000000) AS batch_start FROM classified),
batches AS (
  SELECT batch_start, count(*) AS events, max(event_ms) AS latest FROM batched GROUP BY batch_start),
batch_marks AS (
  SELECT *, greatest(coalesce(max(latest) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 5000,
                              0), 0)::BIGINT AS watermark_ms
  FROM batches)
SELECT batch_start, any_value(m.events)::BIGINT AS events, watermark_ms,
       (count(*) FILTER (ws + 10000 <= watermark_ms))::BIGINT AS engine_dropped,
       (count(*) FILTER (state = 'late'))::BIGINT AS audit_dropped
FROM batched JOIN batch_marks m USING (batch_start) GROUP BY batch_start, watermark_ms
"""

# An event is late with a delay of d if it lies at least d behind the latest one before it.
WATERMARK_DELAY_PLAN_SQL = _VALID_EVENTS + """
, lags AS (
  SELECT greatest(coalesce(max(event_ms) OVER (ORDER BY arrival_ts, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)::HUGEINT
                           - event_ms::HUGEINT, -1), -1) AS lag
  FROM events),
counts AS (SELECT lag, count(*) AS n FROM lags GROUP BY lag),
tails AS (SELECT lag + 1 AS delay, sum(n) OVER () AS events, sum(n) OVER () - sum(n) OVER (ORDER BY lag) AS late FROM counts)
SELECT target::INT AS max_late_percent, min(delay)::DECIMAL(20, 0) AS delay_ms, arg_min(late, delay)::BIGINT AS late_events,
       any_value(events)::BIGINT AS events
FROM tails, (VALUES (1), (2), (5), (10)) AS t(target) WHERE 100 * late <= target * events GROUP BY target
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "word_lines")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.word_events(_lines(spark, data_dir))


def parse_word_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, timed word events of every line that parses."""
    return _events(spark, data_dir)


def word_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: every line that does not parse, as received."""
    return ingest.word_line_rejects(_lines(spark, data_dir))


def tumbling_event_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of counts per word and 5-second event-time window."""
    return windows.tumbling_sum(_events(spark, data_dir), ["word"], "event_ts", "count",
                                "5 seconds")


def monotonic_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's time replaced by the running maximum along arrival order."""
    ev = _events(spark, data_dir).select("line_id", "arrival_ts", "word", "count", "event_ts")
    out = lateness.running_max_time(ev, "event_ts", ARRIVAL, "ts_fixed")
    return out.select("line_id", "word", "count", "event_ts", "ts_fixed")


def word_event_tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-second word sums after moving stragglers forward to the running maximum time."""
    fixed = monotonic_event_time(spark, data_dir)
    return windows.tumbling_sum(fixed, ["word"], "ts_fixed", "count", "5 seconds")


def _audit_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir).select("line_id", "arrival_ts", "word", "event_ms")


def bounded_watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the 10-second bounded watermark in force on arrival, and its lateness."""
    out = lateness.bounded_watermark(_audit_input(spark, data_dir), "event_ms", ARRIVAL, 10_000)
    return out.select("line_id", "word", "event_ms", "watermark_ms", "is_late")


def periodic_watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the watermark proposed every 5 s of arrival time (last event - 5 s)."""
    out = lateness.periodic_watermark(_audit_input(spark, data_dir), "event_ms", "arrival_ts",
                                      ARRIVAL, tick_us=5_000_000, lag_ms=5_000)
    return out.select("line_id", "word", "event_ms", "watermark_ms", "is_late")


def punctuated_watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the watermark advanced only by events whose time is a multiple of 3 ms."""
    ev = _audit_input(spark, data_dir)
    out = lateness.marker_watermark(ev, "event_ms", ARRIVAL,
                                    F.pmod(F.col("event_ms"), F.lit(3)) == 0)
    return out.select("line_id", "word", "event_ms", "is_marker", "watermark_ms", "is_late")


def _classified(spark: SparkSession, data_dir: str, grace_ms: int) -> DataFrame:
    ev = _events(spark, data_dir).select("line_id", "arrival_ts", "word", "count", "event_ms")
    marked = lateness.bounded_watermark(ev, "event_ms", ARRIVAL, 5_000)
    return lateness.classify_lateness(marked, "event_ms", 10_000, grace_ms)


def _window_sums(df: DataFrame) -> DataFrame:
    return (df.groupBy("word", "window_start", "window_end")
              .agg(F.sum("count").cast("bigint").alias("sum")))


def allowed_lateness_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-second word sums where closed windows still take events during a 2 ms grace period."""
    rows = _classified(spark, data_dir, grace_ms=2)
    return _window_sums(rows.filter(F.col("lateness") != "late"))


def late_data_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-second word sums of on-time events; see ``late_events`` for the side output."""
    rows = _classified(spark, data_dir, grace_ms=0)
    return _window_sums(rows.filter(F.col("lateness") == "on_time"))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late-data side output: events whose 10-second window had closed on arrival."""
    rows = _classified(spark, data_dir, grace_ms=0)
    return rows.filter(F.col("lateness") == "late").select(
        "line_id", "word", "count", "event_ms", "watermark_ms")


def late_rows_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word and 10-second window, events and counts on time versus late."""
    rows = _classified(spark, data_dir, grace_ms=0)
    on_time = F.col("lateness") == "on_time"
    return rows.groupBy("word", "window_start", "window_end").agg(
        F.count_if(on_time).cast("bigint").alias("on_time_rows"),
        F.count_if(~on_time).cast("bigint").alias("late_rows"),
        F.coalesce(F.sum(F.when(on_time, F.col("count"))), F.lit(0)).cast("bigint").alias("on_time_sum"),
        F.coalesce(F.sum(F.when(~on_time, F.col("count"))), F.lit(0)).cast("bigint").alias("late_sum"))


def watermark_drop_audit(events: DataFrame, work_dir: str, delay_ms: int = 5_000, size_ms: int = 10_000,
                         batch_us: int = 600_000_000) -> DataFrame:
    """Per interval of arrival time, events that a streaming window drops and those the per-row audit calls late.

    The stream runs for real, with one micro-batch for each interval that has events.
    Its watermark lags: it moves between micro-batches only, and judges the next but one.
    """
    marked = lateness.classify_lateness(lateness.bounded_watermark(events, "event_ms", ARRIVAL, delay_ms), "event_ms", size_ms)
    rows = saved(marked.select("word", "event_ms", "event_ts", "lateness", floor_to("arrival_ts", batch_us).alias("batch_start")), "audit")
    # One row per interval.
    order = Window.orderBy("batch_start")
    batches = rows.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("events"), F.count("event_ts").alias("judged"), F.max("event_ms").alias("latest"),
        F.count_if(F.col("lateness") == "late").alias("audit_dropped")).withColumn(
        "batch", F.row_number().over(order).cast("bigint") - 1).withColumn(
        "seen", F.max("latest").over(order.rowsBetween(Window.unboundedPreceding, -2)))
    batches = saved(batches, "audit")
    numbered = rows.filter("event_ts IS NOT NULL").join(F.broadcast(batches.select("batch_start", "batch")), "batch_start")
    kept = kept_by_engine(numbered, "batch", "event_ts", ["word"], f"{delay_ms} milliseconds", f"{size_ms} milliseconds", work_dir)
    return batches.join(kept, "batch", "left").select(
        "batch_start", "events", F.greatest(F.coalesce(F.col("seen") - delay_ms, F.lit(0)), F.lit(0)).alias("watermark_ms"),
        (F.col("judged") - F.coalesce("kept", F.lit(0))).alias("engine_dropped"), "audit_dropped")


def native_watermark_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word events that ten-minute micro-batches drop, against those late by the watermark in force on arrival."""
    return watermark_drop_audit(_events(spark, data_dir), fresh_dir(spark, "drop_audit"))


def watermark_delay_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest watermark delays that leave at most 1, 2, 5 and 10 percent of all word events late."""
    events = _events(spark, data_dir).select("arrival_ts", "line_id", "event_ms")
    return lateness.delay_plan(events, "event_ms", ARRIVAL, [1, 2, 5, 10])


def write_parsed_with_rejects(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write valid events and the quarantine in one pass over the lines, as the folders
    ``output=events`` and ``output=rejects``."""
    tagged = ingest.tag_word_events(_lines(spark, data_dir))
    labelled = tagged.withColumn("output", F.when(F.col("valid"), F.lit("events"))
                                 .otherwise(F.lit("rejects"))).drop("valid")
    labelled.write.mode("overwrite").partitionBy("output").parquet(out_dir)


def write_lateness_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the on-time window sums and the late-data side output as two tables."""
    late_data_side_output(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/sums")
    late_events(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/late")
