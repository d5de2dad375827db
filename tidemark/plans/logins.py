"""Login monitoring: repeated failures of one account, and account lookups in the student table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import lookups, patterns
from tidemark.operators.sequence import prefix_aggregate
from tidemark.sources.tables import scan_table

# Reference SQL (DuckDB): three adjacent failures of one user within 3 s.
LOGIN_FAILURE_ALERTS_SQL = """
WITH w AS (
  SELECT *, lag(type, 1) OVER w1 AS t1, lag(type, 2) OVER w1 AS t2, lag(ts, 2) OVER w1 AS ts2,
         lag(login_id, 2) OVER w1 AS id2
  FROM logins WINDOW w1 AS (PARTITION BY user_id ORDER BY ts, login_id))
SELECT login_id, user_id, ip, type, ts, id2 AS first_login_id FROM w
WHERE type = 'fail' AND t1 = 'fail' AND t2 = 'fail' AND epoch_us(ts) - epoch_us(ts2) < 3000000
"""

# Reference SQL (DuckDB): each login with the first student record of its name.
STUDENT_LOOKUP_ENRICH_SQL = """
WITH s AS (
  SELECT trim(name) AS k, arg_min(struct_pack(name := trim(name), password := password), id) AS r
  FROM students WHERE name IS NOT NULL GROUP BY 1)
SELECT login_id, user_id,
       CASE WHEN s.k IS NULL THEN NULL
            ELSE '[' || r.name || ', ' || coalesce(r.password, 'null') || ']' END AS result
FROM logins LEFT JOIN s ON s.k = logins.user_id
"""

LOGIN_ALERT_ENRICHMENT_SQL = """
WITH w AS (
  SELECT *, lag(type, 1) OVER w1 AS t1, lag(type, 2) OVER w1 AS t2, lag(ts, 2) OVER w1 AS ts2
  FROM logins WINDOW w1 AS (PARTITION BY user_id ORDER BY ts, login_id)),
alerts AS (
  SELECT login_id, user_id, ts FROM w
  WHERE type = 'fail' AND t1 = 'fail' AND t2 = 'fail' AND epoch_us(ts) - epoch_us(ts2) < 3000000),
s AS (
  SELECT trim(name) AS k, min(id) AS student_id, arg_min(age, id) AS age
  FROM students WHERE name IS NOT NULL GROUP BY 1)
SELECT login_id, user_id, ts, student_id, age FROM alerts LEFT JOIN s ON s.k = alerts.user_id
"""

# Reference SQL (DuckDB): attempts other than failures end a run and number the next one.
LOGIN_BREAK_INS_SQL = """
WITH w AS (
  SELECT *, coalesce(type = 'fail', false) AS failed, lag(type, 1) OVER w1 AS t1, lag(type, 2) OVER w1 AS t2,
         lag(ts, 2) OVER w1 AS ts2
  FROM logins WINDOW w1 AS (PARTITION BY user_id ORDER BY ts, login_id)),
r AS (
  SELECT *, failed AND t1 = 'fail' AND t2 = 'fail' AND epoch_us(ts) - epoch_us(ts2) < 3000000 AS alert,
         coalesce(count(*) FILTER (NOT failed) OVER (PARTITION BY user_id ORDER BY ts, login_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM w),
runs AS (
  SELECT user_id, run, arg_min(login_id, {'t': ts, 'i': login_id}) AS first_login_id, count(*) AS failures,
         count(*) FILTER (alert) AS alerts
  FROM r WHERE failed GROUP BY ALL)
SELECT login_id, user_id, ip, ts, first_login_id, failures, alerts
FROM r JOIN runs USING (user_id, run) WHERE type = 'success' AND alerts > 0
"""

FAILURES_IN_A_ROW = 3
WITHIN_US = 3_000_000


def _logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "logins")


def login_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts on the third of three adjacent failed logins of one account within 3 seconds."""
    return failure_alerts(_logins(spark, data_dir))


def failure_alerts(logins: DataFrame) -> DataFrame:
    """Alerts among the given logins."""
    hits = patterns.consecutive_matches(
        logins, ["user_id"], F.unix_micros("ts"), ["ts", "login_id"],
        F.col("type") == "fail", FAILURES_IN_A_ROW, WITHIN_US, carry=["login_id"])
    return hits.select("login_id", "user_id", "ip", "type", "ts",
                       F.col("first_login_id").cast("bigint"))


def login_break_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logins right after a series of failures that raised an alert."""
    return break_ins(_logins(spark, data_dir))


def break_ins(logins: DataFrame) -> DataFrame:
    """Break-ins among the given logins, with the failures and alerts of the series before each.

    Attempts that are no failures end a series. Their number so far tells the series of a user
    apart, so each one is a group with the attempt that ended it, however many failures it has.
    """
    order, failed = ["ts", "login_id"], F.coalesce(F.col("type") == "fail", F.lit(False))
    marked = patterns.mark_consecutive(logins, ["user_id"], F.unix_micros("ts"), order, failed,
                                       FAILURES_IN_A_ROW, WITHIN_US, [], "alert")
    series = prefix_aggregate(marked, ["user_id"], order, (~failed).cast("bigint"), "sum", "ended", inclusive=False)
    series = series.groupBy("user_id", F.coalesce("ended", F.lit(0))).agg(
        F.max(F.when(~failed, F.struct("login_id", "type", "ip", "ts"))).alias("ending"),
        F.min(F.when(failed, F.struct(*order))).alias("first"),
        F.count_if(failed).alias("failures"), F.count_if("alert").alias("alerts"))
    return series.filter("ending.type = 'success' AND alerts > 0").select(
        "ending.login_id", "user_id", "ending.ip", "ending.ts", F.col("first.login_id").alias("first_login_id"),
        "failures", "alerts")


def _students_by_name(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    students = scan_table(spark, data_dir, "students")
    return lookups.first_per_key(students, F.trim("name"), "id", cols)


def login_alert_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed-login alerts with the matching student account, kept for unknown accounts."""
    alerts = login_failure_alerts(spark, data_dir).select("login_id", "user_id", "ts")
    dim = _students_by_name(spark, data_dir, ["id", "age"]).withColumnRenamed("id", "student_id")
    return lookups.enrich(alerts, "user_id", dim).select("login_id", "user_id", "ts",
                                                         "student_id", "age")


def student_lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every login with its account's first student record rendered as '[name, password]'."""
    return render_first_student(_logins(spark, data_dir).select("login_id", "user_id"), spark, data_dir)


def render_first_student(logins: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """``login_id, user_id, result`` for the given logins, reading the student table now."""
    dim = _students_by_name(spark, data_dir, ["name", "password"])
    joined = lookups.enrich(logins, "user_id", dim)
    rendered = F.concat(F.lit("["), F.trim("name"), F.lit(", "),
                        F.coalesce(F.col("password"), F.lit("null")), F.lit("]"))
    return joined.select("login_id", "user_id",
                         F.when(F.col("name").isNotNull(), rendered).alias("result"))
