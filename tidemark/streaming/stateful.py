"""Sinks that carry sessions and count windows over from one micro-batch to the next.

Between batches only a summary is kept: open sessions with their sums, or how many
rows a key has had and the last few of them. Rows are worked on by the table operators, so
a key that holds a large part of a batch is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import micros
from tidemark.operators.windows import arrival_numbers, merged_sessions, numbered_window_sum, session_sum
from tidemark.streaming.totals import BatchTables


class Sessions:
    """Sums of ``n`` per word and session; each session is stored once, when it has closed.

    A session closes when it ended ``delay_us`` before the latest arrival. Rows that come later
    than that are stored below ``late`` instead.
    """

    def __init__(self, path: str, gap_us: int, delay_us: int):
        self.tables, self.gap_us, self.delay_us = BatchTables(path), gap_us, delay_us

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, closed_to = batch.sparkSession, None
        at = micros("arrival_ts")
        if batch_id:
            closed_to = self.tables.of_batch(spark, "clock", batch_id - 1).first()["closed_to"]
        if closed_to is not None:
            self.tables.store(batch.filter(at < closed_to), "late", batch_id)
            batch = batch.filter(at >= closed_to)
        sessions = session_sum(batch, ["word"], "arrival_ts", ["arrival_ts", "line_id"], "n", self.gap_us)
        self.tables.store(sessions, "new", batch_id)
        sessions, latest = self.tables.of_batch(spark, "new", batch_id), batch.agg(F.max(at)).first()[0]
        if batch_id:
            sessions = merged_sessions(sessions.unionByName(self.tables.of_batch(spark, "open", batch_id - 1)), ["word"])
        if latest is not None:
            closed_to = max(latest - self.delay_us, closed_to if closed_to is not None else -2**62)
        over = F.lit(False) if closed_to is None else micros("window_end") < closed_to
        self.tables.store(sessions.filter(over), "closed", batch_id)
        self.tables.store(sessions.filter(~over), "open", batch_id)
        self.tables.store(spark.createDataFrame([(closed_to,)], "closed_to bigint"), "clock", batch_id)

    def results(self, spark: SparkSession, close: bool) -> DataFrame:
        """All closed sessions; ``close`` adds the open ones, as if the input had ended."""
        closed = self.tables.every(spark, "closed").drop("batch_id")
        if not close:
            return closed
        return closed.unionByName(self.tables.of_batch(spark, "open", self.tables.last_batch(spark, "clock")))


class CountWindows:
    """At every ``slide``-th row of a word, the sum of ``n`` over its last ``size`` rows.

    Batches come in arrival order, and every row has a word. What stays of a word is its last
    ``size`` rows with their numbers.
    """

    def __init__(self, path: str, size: int, slide: int):
        self.tables, self.size, self.slide = BatchTables(path), size, slide

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = arrival_numbers(batch, ["word"], ["arrival_ts", "line_id"]).select("word", "rn", "n")
        if batch_id:
            before = self.tables.of_batch(spark, "last", batch_id - 1)
            counts = before.groupBy("word").agg(F.max("rn").alias("had"))
            rows = rows.join(counts, "word", "left").select("word", (F.col("rn") + F.coalesce("had", F.lit(0))).alias("rn"), "n")
            rows = rows.withColumn("new", F.lit(True)).unionByName(before.withColumn("new", F.lit(False)))
        else:
            rows = rows.withColumn("new", F.lit(True))
        self.tables.store(rows, "rows", batch_id)
        rows = self.tables.of_batch(spark, "rows", batch_id)
        counts = rows.groupBy("word").agg(F.max("rn").alias("has"), F.max(F.when(~F.col("new"), F.col("rn"))).alias("had"))
        sums = numbered_window_sum(rows, ["word"], "n", self.size, self.slide).join(counts, "word")
        # Windows that ended in an earlier batch are out already.
        self.tables.store(sums.filter("had IS NULL OR rn > had").select("word", "rn", "sum"), "sums", batch_id)
        last = rows.join(counts, "word").filter(F.col("rn") > F.col("has") - self.size)
        self.tables.store(last.select("word", "rn", "n"), "last", batch_id)

    def results(self, spark: SparkSession) -> DataFrame:
        return self.tables.every(spark, "sums").drop("batch_id")
