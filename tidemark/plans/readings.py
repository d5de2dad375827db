"""Jobs over temperature readings: severity bands, distributions, time rendering and parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import times
from tidemark.operators import stats
from tidemark.sources.tables import scan_table

ZONE = "Asia/Shanghai"
RECENT = 10_000_000
APPROX_QUANTILES = [("p50", 0.5), ("p75", 0.75), ("p95", 0.95), ("p99", 0.99)]

# Severity bands: (name, code, lower bound, upper bound), all bounds strict.
SEVERITY_BANDS = [
    ("CRITICAL", 1, 80.0, None),
    ("MAJOR", 2, 70.0, 80.0),
    ("MINOR", 3, 60.0, 70.0),
    ("WARNING", 4, 50.0, 60.0),
    ("CLEAR", 5, None, 50.0),
]

CLASSIFY_READING_SEVERITY_SQL = """
SELECT reading_id, resource_id, reading,
       CASE WHEN reading > 80 THEN 'CRITICAL' WHEN reading > 70 AND reading < 80 THEN 'MAJOR'
            WHEN reading > 60 AND reading < 70 THEN 'MINOR' WHEN reading > 50 AND reading < 60 THEN 'WARNING'
            WHEN reading < 50 THEN 'CLEAR' END AS severity,
       CASE WHEN reading > 80 THEN 1 WHEN reading > 70 AND reading < 80 THEN 2
            WHEN reading > 60 AND reading < 70 THEN 3 WHEN reading > 50 AND reading < 60 THEN 4
            WHEN reading < 50 THEN 5 END AS code,
       'Temperature Reached : ' || CAST(reading AS VARCHAR) AS problem
FROM sensor_readings
"""

SEVERITY_COUNTS_PER_WINDOW_SQL = """
WITH c AS (""" + CLASSIFY_READING_SEVERITY_SQL + """), r AS (
  SELECT c.*, date_trunc('minute', s.arrival_ts) AS window_start
  FROM c JOIN sensor_readings s USING (reading_id))
SELECT resource_id, window_start, severity, count(*)::BIGINT AS readings, max(reading) AS max_reading
FROM r GROUP BY ALL
"""

READING_HISTOGRAM_SQL = """
WITH recent AS (
  SELECT reading FROM sensor_readings WHERE reading IS NOT NULL
  ORDER BY arrival_ts DESC, reading_id DESC LIMIT 10000000)
SELECT count(*)::BIGINT AS n, min(reading) AS min, max(reading) AS max, avg(reading) AS mean,
       stddev_samp(reading) AS stddev,
       quantile_cont(reading, 0.5) AS p50, quantile_cont(reading, 0.75) AS p75,
       quantile_cont(reading, 0.95) AS p95, quantile_cont(reading, 0.98) AS p98,
       quantile_cont(reading, 0.99) AS p99, quantile_cont(reading, 0.999) AS p999
FROM recent
"""

FORMAT_EVENT_TIMES_SQL = """
WITH l AS (SELECT reading_id, arrival_ts AT TIME ZONE 'Asia/Shanghai' AS t FROM sensor_readings)
SELECT reading_id, strftime(t, '%Y-%m-%d') AS d, strftime(t, '%Y%m%d') AS d_compact,
       strftime(t, '%Y%m%d%H%M%S') AS dt_compact, strftime(t, '%Y-%m-%d %H:%M:%S') AS dt,
       strftime(t, '%Y-%m-%d %H:%M:%S') || '.0' AS dt_0, strftime(t, '%Y-%m-%d %H:%M') AS dt_minute,
       strftime(t, '%Y/%m/%d %H:%M:%S') AS dt_slash
FROM l
"""

EVENT_DAY_BOUNDS_SQL = """
SELECT reading_id, strftime(arrival_ts AT TIME ZONE 'Asia/Shanghai', '%Y-%m-%d') || ' 00:00:00' AS day_start,
       strftime(arrival_ts AT TIME ZONE 'Asia/Shanghai', '%Y-%m-%d') || ' 23:59:59' AS day_end
FROM sensor_readings
"""

SHIFT_EVENT_DAYS_SQL = """
WITH s AS (
  SELECT reading_id,
         date_trunc('second', timezone('Asia/Shanghai',
             (arrival_ts AT TIME ZONE 'Asia/Shanghai') - INTERVAL 1 DAY)) AS shifted
  FROM sensor_readings)
SELECT reading_id, shifted, epoch_ms(shifted) AS shifted_ms FROM s
"""

NORMALIZE_TIME_STRINGS_SQL = """
WITH p AS (
  SELECT reading_id, reported_at, coalesce(
    CASE WHEN regexp_full_match(reported_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(reported_at, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(reported_at, '[0-9]{8}') THEN try_strptime(reported_at, '%Y%m%d') END,
    CASE WHEN regexp_full_match(reported_at, '[0-9]{14}') THEN try_strptime(reported_at, '%Y%m%d%H%M%S') END,
    CASE WHEN regexp_full_match(reported_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(reported_at, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(reported_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.0') THEN try_strptime(reported_at, '%Y-%m-%d %H:%M:%S.0') END,
    CASE WHEN regexp_full_match(reported_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(reported_at, '%Y-%m-%d %H:%M') END,
    CASE WHEN regexp_full_match(reported_at, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(reported_at, '%Y/%m/%d %H:%M:%S') END
  ) AS local_ts
  FROM sensor_readings)
SELECT reading_id, reported_at, timezone('Asia/Shanghai', local_ts) AS ts,
       epoch_ms(timezone('Asia/Shanghai', local_ts)) AS epoch_ms, local_ts IS NOT NULL AS is_valid
FROM p
"""


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "sensor_readings")


def severity_band(reading: str = "reading"):
    """Severity name and code of a reading by ``SEVERITY_BANDS``; null on a bound or null."""
    r = F.col(reading)
    name, code = None, None
    for label, c, lo, hi in SEVERITY_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (r > F.lit(lo))
        if hi is not None:
            cond = cond & (r < F.lit(hi))
        name = F.when(cond, F.lit(label)) if name is None else name.when(cond, F.lit(label))
        code = F.when(cond, F.lit(c)) if code is None else code.when(cond, F.lit(c))
    return name, code


def classify(readings: DataFrame) -> DataFrame:
    name, code = severity_band()
    problem = F.concat(F.lit("Temperature Reached : "), F.col("reading").cast("string"))
    return readings.select("reading_id", "resource_id", "reading", name.alias("severity"),
                           code.cast("int").alias("code"), problem.alias("problem"),
                           "arrival_ts")


def classify_reading_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading banded into an alarm severity with its code and a message."""
    return classify(_readings(spark, data_dir)).drop("arrival_ts")


def severity_counts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per resource, one-minute arrival window and severity, with the peak reading."""
    banded = classify(_readings(spark, data_dir))
    return banded.groupBy("resource_id", times.floor_to("arrival_ts", 60_000_000).alias("window_start"),
                          "severity").agg(F.count(F.lit(1)).alias("readings"),
                                          F.max("reading").alias("max_reading"))


def reading_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, extremes, mean, deviation and quantiles of the latest ten million readings."""
    vals = _readings(spark, data_dir).filter(F.col("reading").isNotNull()) \
        .select("reading_id", "arrival_ts", "reading")
    recent = stats.latest(vals, ["arrival_ts", "reading_id"], RECENT)
    return stats.exact_histogram(recent, "reading")


def reading_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and extremes with approximate quantiles of all readings."""
    vals = _readings(spark, data_dir).filter(F.col("reading").isNotNull())
    return stats.approx_quantiles(vals, "reading", APPROX_QUANTILES)


def format_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's arrival time rendered in Asia/Shanghai in the seven standard patterns."""
    local = times.local_wall_clock("arrival_ts", ZONE)
    return _readings(spark, data_dir).select(
        "reading_id", *[F.date_format(local, p).alias(name) for name, p in times.RENDER_PATTERNS])


def normalize_time_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device local time strings parsed to instants, with invalid rows flagged, not dropped."""
    ts = times.parse_local_time("reported_at", ZONE)
    return _readings(spark, data_dir).select(
        "reading_id", "reported_at", ts.alias("ts")).select(
        "reading_id", "reported_at", "ts", F.unix_millis("ts").alias("epoch_ms"),
        F.col("ts").isNotNull().alias("is_valid"))


def event_day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last second of each reading's local calendar day in Asia/Shanghai."""
    start, end = day_bounds("arrival_ts", ZONE)
    return _readings(spark, data_dir).select("reading_id", start.alias("day_start"),
                                             end.alias("day_end"))


def day_bounds(ts: str | None, zone: str):
    """First and last second ('yyyy-MM-dd HH:mm:ss') of the local day of ``ts``, or of today."""
    instant = F.current_timestamp() if ts is None else F.col(ts)
    day = F.date_format(times.local_wall_clock(instant, zone), "yyyy-MM-dd")
    return F.concat(day, F.lit(" 00:00:00")), F.concat(day, F.lit(" 23:59:59"))


def shift_days(ts: str, days: int, zone: str):
    """Move ``ts`` by calendar ``days`` in local time of ``zone``, truncated to seconds;
    a null time means now."""
    local = times.local_wall_clock(F.coalesce(F.col(ts), F.current_timestamp()), zone)
    moved = F.timestamp_add("DAY", F.lit(days), local)
    return F.date_trunc("second", times.local_to_instant(moved, zone))


def shift_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's arrival time moved back one local calendar day, truncated to seconds."""
    shifted = shift_days("arrival_ts", -1, ZONE)
    return _readings(spark, data_dir).select("reading_id", shifted.alias("shifted")) \
        .withColumn("shifted_ms", F.unix_millis("shifted"))
