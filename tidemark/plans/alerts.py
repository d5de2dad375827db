"""Alert routing: ingestion stamps, case-insensitive status filters, type tags and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import routing
from tidemark.sources.tables import scan_table

# Alert types that have a routing stream; each type is its own tag.
ALERT_TYPES = ["DOCKER", "MIDDLE_WARE", "HEALTH_CHECK"]
SELECTED_TYPE = "MIDDLE_WARE"
SELECTED_STATUS = "RECOVERING"

_CASELESS_RECOVERING = "[Rr][Ee][Cc][Oo][Vv][Ee][Rr][IiİıI][Nn][Gg]"

FILTER_STATUS_IGNORE_CASE_SQL = f"""
SELECT alert_id, type, status, arrival_ts FROM alerts
WHERE regexp_full_match(status, '{_CASELESS_RECOVERING}')
"""

ALERT_SPLIT_SELECT_SQL = FILTER_STATUS_IGNORE_CASE_SQL + " AND type = 'MIDDLE_WARE'"

ALERT_TYPE_TAGS_SQL = """
SELECT alert_id, type AS tag, type, status, arrival_ts FROM alerts
WHERE type IN ('DOCKER', 'MIDDLE_WARE', 'HEALTH_CHECK')
"""

STAMP_ARRIVAL_TIME_SQL = "SELECT alert_id, type, status, arrival_ts AS ingest_ts FROM alerts"


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "alerts")


def stamp_ingest_time(df: DataFrame, clock=None) -> DataFrame:
    """Add ``ingest_ts``, the time a record entered the job, stamped once at the source.

    ``clock`` is a column holding the recorded source clock; on a live stream the
    default is the micro-batch time, ``current_timestamp()``.
    """
    return df.withColumn("ingest_ts", clock if clock is not None else F.current_timestamp())


def stamp_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert with its ingestion time (the recorded arrival clock)."""
    alerts = _alerts(spark, data_dir)
    return stamp_ingest_time(alerts, F.col("arrival_ts")).select("alert_id", "type", "status",
                                                                  "ingest_ts")


def filter_status_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts whose status is RECOVERING in any case."""
    alerts = _alerts(spark, data_dir)
    return alerts.filter(routing.equals_ignore_case("status", SELECTED_STATUS))


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    alerts = _alerts(spark, data_dir)
    return routing.tag_rows(alerts, [(t, F.col("type") == t) for t in ALERT_TYPES])


def alert_type_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert with the routing streams (tags) it belongs to; unknown types are dropped."""
    return _tagged(spark, data_dir).select("alert_id", "tag", "type", "status", "arrival_ts")


def alert_split_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The middleware stream of the split, keeping alerts whose status is RECOVERING in any case."""
    tagged = _tagged(spark, data_dir)
    chosen = tagged.filter((F.col("tag") == SELECTED_TYPE)
                           & routing.equals_ignore_case("status", SELECTED_STATUS))
    return chosen.select("alert_id", "type", "status", "arrival_ts")


def route_alerts_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON message per alert and tag, to topic 'alerts_<tag in lower case>'."""
    tagged = _tagged(spark, data_dir)
    topic = F.concat(F.lit("alerts_"), F.lower("tag"))
    return routing.topic_messages(tagged, topic, [
        F.col("alert_id"), F.col("type"), F.col("status"),
        F.unix_millis("arrival_ts").alias("arrival_ts")])
