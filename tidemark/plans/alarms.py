"""Device alarm monitoring: CRITICAL alarms cleared in time or timing out, and the alarm watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import joins, lateness, patterns
from tidemark.operators.sequence import prefix_aggregate
from tidemark.sources.tables import scan_table

WITHIN_US = 3_000_000

# Reference SQL (DuckDB): outcome of every CRITICAL alarm against the resource's next alarm.
ALARM_CLEAR_OR_TIMEOUT_SQL = """
WITH n AS (
  SELECT *, lead(severity) OVER w AS n_sev, lead(event_time) OVER w AS n_time,
         lead(alarm_id) OVER w AS n_id
  FROM alarm_events WINDOW w AS (PARTITION BY resource_id ORDER BY event_time, alarm_id)),
c AS (
  SELECT *, n_id IS NOT NULL AND n_time - event_time < 3000 AS in_time FROM n
  WHERE severity = 'CRITICAL')
SELECT alarm_id, resource_id, event_time,
       CASE WHEN NOT in_time THEN 'timeout' ELSE 'cleared' END AS outcome,
       CASE WHEN in_time THEN n_id END AS clear_alarm_id
FROM c WHERE NOT in_time OR n_sev = 'CLEAR'
"""

# Reference SQL (DuckDB): every alarm is a marker; the watermark is the greatest earlier time.
ALARM_WATERMARK_AUDIT_SQL = """
WITH m AS (
  SELECT alarm_id, resource_id, event_time,
         max(event_time) OVER (ORDER BY alarm_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS watermark_ms
  FROM alarm_events)
SELECT *, coalesce(event_time <= watermark_ms, false) AS is_late FROM m
"""

# Reference SQL (DuckDB): alarms between two CLEARs of a resource belong together.
ALARM_OUTAGES_SQL = """
WITH k AS (
  SELECT *, coalesce(count(*) FILTER (WHERE severity = 'CLEAR') OVER (
    PARTITION BY resource_id ORDER BY event_time, alarm_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS clears FROM alarm_events),
g AS (
  SELECT resource_id, clears,
         min({'t': event_time, 'id': alarm_id}) FILTER (WHERE severity = 'CRITICAL') AS o,
         min({'t': event_time, 'id': alarm_id}) FILTER (WHERE severity = 'CLEAR') AS c,
         count(*) FILTER (WHERE severity = 'CRITICAL') AS n,
  FROM k GROUP BY ALL)
SELECT o.id AS alarm_id, resource_id, o.t AS started_ms,
       CASE WHEN c IS NOT NULL THEN c.id END AS clear_alarm_id, CASE WHEN c IS NOT NULL THEN c.t END AS cleared_ms,
       CASE WHEN c IS NOT NULL THEN c.t - o.t END AS duration_ms, n::BIGINT AS critical_alarms
FROM g WHERE n > 0
"""

# Reference SQL (DuckDB): open outages after every moment at which one starts or ends, and at the start of its hour.
OUTAGE_LOAD_PER_HOUR_SQL = "WITH outages AS (" + ALARM_OUTAGES_SQL + """),
d AS (
  SELECT started_ms AS ms, 1 AS up, 0 AS down FROM outages
  UNION ALL SELECT cleared_ms, 0, 1 FROM outages WHERE cleared_ms IS NOT NULL),
m AS (
  SELECT ms, sum(up) AS up, sum(down) AS down
  FROM (FROM d UNION ALL SELECT ms // 3600000 * 3600000, 0, 0 FROM d) GROUP BY ms),
o AS (SELECT *, ms // 3600000 * 3600000 AS hour_ms, sum(up - down) OVER (ORDER BY ms) AS open FROM m)
SELECT hour_ms, sum(up)::BIGINT AS started, sum(down)::BIGINT AS ended, max(open)::BIGINT AS peak,
       arg_max(ms, {'o': open, 'm': -ms}) AS peak_ms
FROM o GROUP BY hour_ms
"""

# Reference SQL (DuckDB): the last usable reading at or before each CRITICAL alarm.
ALARM_READING_CHECK_SQL = """
WITH r AS (
  SELECT resource_id, reading_id, reading, arrival_ts FROM sensor_readings WHERE reading IS NOT NULL AND NOT isnan(reading)),
p AS (
  SELECT a.alarm_id, arg_max(r, {'t': r.arrival_ts, 'i': r.reading_id}) AS last
  FROM alarm_events a JOIN r ON r.resource_id = a.resource_id AND epoch_us(r.arrival_ts) <= a.event_time * 1000
  WHERE a.severity = 'CRITICAL' GROUP BY a.alarm_id)
SELECT alarm_id, resource_id, event_time, last.reading_id AS reading_id, last.reading AS reading,
       last.arrival_ts AS reading_ts, last.reading > 80 AS confirmed
FROM alarm_events LEFT JOIN p USING (alarm_id) WHERE severity = 'CRITICAL'
"""

HOUR_MS = 3_600_000
#: Readings above this are in the CRITICAL band.
CRITICAL_READING = 80


def _alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "alarm_events")


def alarm_clear_or_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resource, each CRITICAL alarm 'cleared' by a CLEAR within 3 s, or 'timeout'."""
    return alarm_outcomes(_alarms(spark, data_dir))


def alarm_outcomes(alarms: DataFrame) -> DataFrame:
    """Outcome of the CRITICAL alarms among ``alarms``."""
    alarms = alarms.select("alarm_id", "resource_id", "severity", "event_time")
    res = patterns.followed_by(alarms, ["resource_id"], F.col("event_time") * F.lit(1000),
                               ["event_time", "alarm_id"], F.col("severity") == "CRITICAL",
                               F.col("severity") == "CLEAR", WITHIN_US, ["alarm_id"])
    res = res.filter(F.col("outcome") != "discard")
    return res.select("alarm_id", "resource_id", "event_time",
                      F.when(F.col("outcome") == "match", F.lit("cleared"))
                       .otherwise(F.lit("timeout")).alias("outcome"),
                      F.col("next.alarm_id").alias("clear_alarm_id"))


def alarm_watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alarm with the watermark in force on arrival, where every alarm is a marker."""
    alarms = _alarms(spark, data_dir).select("alarm_id", "resource_id", "event_time")
    out = lateness.marker_watermark(alarms, "event_time", ["alarm_id"], F.lit(True))
    return out.select("alarm_id", "resource_id", "event_time", "watermark_ms", "is_late")


def alarm_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resource, every outage from its first CRITICAL alarm to the next CLEAR, with its duration.

    The number of earlier CLEARs of the resource tells outages apart, so a resource
    with very many alarms is spread over tasks. Outages still open have no end.
    """
    alarms = _alarms(spark, data_dir).select("alarm_id", "resource_id", "event_time",
                                             (F.col("severity") == "CRITICAL").alias("critical"),
                                             (F.col("severity") == "CLEAR").alias("clear"))
    order = ["event_time", "alarm_id"]
    counted = prefix_aggregate(alarms, ["resource_id"], order, F.col("clear").cast("bigint"), "sum", "clears",
                               inclusive=False)
    at = F.struct(*order)
    outages = counted.groupBy("resource_id", F.coalesce("clears", F.lit(0))).agg(
        F.min(F.when(F.col("critical"), at)).alias("opening"), F.min(F.when(F.col("clear"), at)).alias("ending"),
        F.count_if("critical").alias("critical_alarms")).filter("critical_alarms > 0")
    return outages.select(
        F.col("opening.alarm_id").alias("alarm_id"), "resource_id", F.col("opening.event_time").alias("started_ms"),
        F.col("ending.alarm_id").alias("clear_alarm_id"), F.col("ending.event_time").alias("cleared_ms"),
        (F.col("ending.event_time") - F.col("opening.event_time")).alias("duration_ms"), "critical_alarms")


def outage_load_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, critical outages that began and ended, and the most resources down at once."""
    return open_per_hour(alarm_outages(spark, data_dir), "started_ms", "cleared_ms")


def open_per_hour(spans: DataFrame, start_ms: str, end_ms: str) -> DataFrame:
    """Per hour with a start or an end: ``started``, ``ended``, and the ``peak`` of spans open at once.

    A span is open from its start up to, but not including, its end; without an end
    it stays open. Starts and ends are counted per millisecond and summed up over time.
    Each hour also has a row for its first moment, which holds the spans of earlier hours.
    """
    start, end = F.col(start_ms), F.col(end_ms)

    def moment(ms, up: int, down: int):
        return F.when(ms.isNotNull(), F.struct(ms.alias("ms"), F.lit(up).alias("up"), F.lit(down).alias("down")))

    moments = spans.select(F.inline(F.array_compact(F.array(
        moment(start, 1, 0), moment(end, 0, 1),
        moment(start - F.pmod(start, F.lit(HOUR_MS)), 0, 0), moment(end - F.pmod(end, F.lit(HOUR_MS)), 0, 0)))))
    moments = moments.groupBy("ms").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    counted = prefix_aggregate(moments, [], ["ms"], F.col("up") - F.col("down"), "sum", "open")
    return counted.groupBy((F.col("ms") - F.pmod("ms", F.lit(HOUR_MS))).alias("hour_ms")).agg(
        F.sum("up").alias("started"), F.sum("down").alias("ended"), F.max("open").alias("peak"),
        F.max_by("ms", F.struct("open", -F.col("ms"))).alias("peak_ms"))


def alarm_reading_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CRITICAL alarm with the last temperature its resource had reported by then."""
    return check_readings(_alarms(spark, data_dir), scan_table(spark, data_dir, "sensor_readings"))


def check_readings(alarms: DataFrame, readings: DataFrame) -> DataFrame:
    """CRITICAL alarms, ``confirmed`` if the last reading by then was in the CRITICAL band.

    The last reading counts however old it is; missing readings and NaN are passed over.
    """
    critical = alarms.filter("severity = 'CRITICAL'").select("alarm_id", "resource_id", "event_time")
    usable = readings.filter("reading IS NOT NULL AND NOT isnan(reading)").select(
        "resource_id", "reading_id", "reading", "arrival_ts")
    found = joins.last_before(critical, usable, "resource_id", F.col("event_time") * 1000, F.unix_micros("arrival_ts"),
                              "alarm_id", "reading_id", ["reading", "arrival_ts"], "last")
    return found.select("alarm_id", "resource_id", "event_time", "last.reading_id", "last.reading",
                        F.col("last.arrival_ts").alias("reading_ts"),
                        (F.col("last.reading") > CRITICAL_READING).alias("confirmed"))
