"""tidemark: event-stream analytics as Spark DataFrame jobs.

The library turns raw event feeds (text lines, word events, logins, orders,
alarms, sensor readings, alerts, message-topic archives) into analytic
results: word counts, time and count windows, watermark and lateness audits,
event-sequence detection, routing, joins, JSON and time normalisation, stream
metrics and reliable delivery to topics, databases and search indexes.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune, push down and plan it, and every job in
``tidemark.plans`` reads whole tables and runs on any cluster size.
"""

__version__ = "0.1.0"
