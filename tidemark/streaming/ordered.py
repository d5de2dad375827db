"""Sinks that apply the table operators to micro-batches in order.

What a later micro-batch needs from earlier ones is written under its batch id, so a
replayed batch reads the same and overwrites its own results. No row passes through
Python, and a hot key is split as in the table jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.sequence import prefix_aggregate


class InEventOrder:
    """Judges rows against their neighbours once no earlier neighbour can arrive.

    ``judge`` is a table operator whose result for a row depends on rows less than
    ``within_us`` before and after it; ``time_us`` is the time of an input row and
    ``judged_us`` that of a result. Rows wait until the greatest time seen is
    ``delay_us`` past them and their neighbours. Rows that come later than that are
    stored below ``late`` instead.
    """

    def __init__(self, path: str, judge: Callable[[DataFrame], DataFrame], time_us: Column, judged_us: Column,
                 within_us: int, delay_us: int):
        self.path, self.judge = path.rstrip("/"), judge
        self.time_us, self.judged_us = time_us, judged_us
        self.within_us, self.delay_us = within_us, delay_us

    def _store(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{name}/batch_id={batch_id}")

    def _held(self, spark: SparkSession, batch_id: int) -> tuple[DataFrame, int]:
        """Rows that wait after a batch, and the time up to which results are out."""
        judged = spark.read.parquet(f"{self.path}/progress/batch_id={batch_id}").first()["judged_to"]
        return spark.read.parquet(f"{self.path}/held/batch_id={batch_id}"), judged

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, rows, before = batch.sparkSession, batch, None
        if batch_id:
            held, before = self._held(spark, batch_id - 1)
            if before is not None:
                self._store(batch.filter(self.time_us <= before), "late", batch_id)
                rows = batch.filter(self.time_us > before)
            rows = held.unionByName(rows)
        latest = rows.agg(F.max(self.time_us)).first()[0]
        judged_to = before if latest is None else max(latest - self.delay_us - self.within_us, before or -2**62)
        results = self.judge(rows)
        if judged_to is None:
            results = results.limit(0)
        else:
            results = results.filter(self.judged_us <= judged_to)
            rows = rows.filter(self.time_us > judged_to - self.within_us)
        self._store(results if before is None else results.filter(self.judged_us > before), "out", batch_id)
        self._store(rows, "held", batch_id)
        self._store(spark.createDataFrame([(judged_to,)], "judged_to bigint"), "progress", batch_id)

    def results(self, spark: SparkSession, close: bool) -> DataFrame:
        """All results so far; ``close`` adds those of the waiting rows, as if the input had ended."""
        out = spark.read.parquet(f"{self.path}/out").drop("batch_id")
        if not close:
            return out
        last = spark.read.parquet(f"{self.path}/progress").agg(F.max("batch_id")).first()[0]
        held, judged_to = self._held(spark, last)
        rest = self.judge(held)
        return out.unionByName(rest if judged_to is None else rest.filter(self.judged_us > judged_to))


class RunningMaximum:
    """Stores rows with the greatest ``value`` before each (``seen_before_ms``) and up to it (``seen_ms``).

    Rows are taken in ``order``, micro-batch after micro-batch; the maximum of all
    earlier batches is carried over.
    """

    def __init__(self, path: str, order: list[str], value: str):
        self.path, self.order, self.value = path.rstrip("/"), order, value

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, carried = batch.sparkSession, None
        if batch_id:
            carried = spark.read.parquet(f"{self.path}/seen/batch_id={batch_id - 1}").first()["seen"]
        rows = prefix_aggregate(batch, [], self.order, self.value, "max", "seen_before_ms", inclusive=False)
        rows = rows.withColumn("seen_before_ms", F.greatest("seen_before_ms", F.lit(carried).cast("bigint")))
        rows = rows.withColumn("seen_ms", F.greatest("seen_before_ms", self.value))
        rows.write.mode("overwrite").parquet(f"{self.path}/rows/batch_id={batch_id}")
        seen = batch.agg(F.greatest(F.max(self.value), F.lit(carried).cast("bigint")).alias("seen"))
        seen.write.mode("overwrite").parquet(f"{self.path}/seen/batch_id={batch_id}")

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/rows").drop("batch_id")
