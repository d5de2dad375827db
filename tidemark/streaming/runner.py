"""Running streaming queries to completion and idempotent per-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

EOS = "_end_of_input"
# Time of the end-of-input row in microseconds, close to the last that a timestamp can
# hold (the year 293,505): windows of any earlier event close when it arrives.
END_OF_INPUT_US = 9_200_000_000_000_000_000


def run(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
        timeout_s: float | None = None) -> StreamingQuery:
    """Start a streaming write with a checkpoint and wait for it.

    The default trigger processes everything available and stops
    (``availableNow``); pass e.g. ``{"processingTime": "5 seconds"}`` to keep
    running on a live source. A restarted query with the same checkpoint
    resumes after the last committed micro-batch.
    """
    trig = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trig).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


class ChangelogSink:
    """A ``foreachBatch`` sink that stores each micro-batch under its batch id.

    A replayed batch (after a failure) overwrites its own folder, so every
    batch is stored exactly once. ``latest`` gives the last value per key,
    which is what an update-mode query means once the stream has ended.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def changes(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def latest(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        changes = self.changes(spark)
        values = [c for c in changes.columns if c not in (*keys, "batch_id")]
        picked = changes.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def punctuated(spark: SparkSession, data: DataFrame, control_dir: str) -> DataFrame:
    """``data`` plus an end-of-input control stream, with a boolean ``_end_of_input`` column.

    A file dropped into ``control_dir`` by ``close_input`` carries one row whose
    time lies far in the future; it moves the watermark past every open window,
    so append-mode windows and sessions that are still open are emitted. Filter
    rows with ``_end_of_input`` out of the results.
    """
    schema = StructType([*data.schema.fields, StructField(EOS, BooleanType(), True)])
    control = spark.readStream.schema(schema).parquet(control_dir)
    return data.withColumn(EOS, F.lit(False)).unionByName(control)


def close_input(spark: SparkSession, data_schema: StructType, control_dir: str, time_col: str) -> None:
    """Write the end-of-input row for a ``punctuated`` stream."""
    row = spark.range(1).select(
        *[(F.timestamp_micros(F.lit(END_OF_INPUT_US)) if f.name == time_col else F.lit(None))
          .cast(f.dataType).alias(f.name) for f in data_schema.fields],
        F.lit(True).alias(EOS))
    row.coalesce(1).write.mode("append").parquet(control_dir)


def open_input(spark: SparkSession, data_schema: StructType, control_dir: str) -> None:
    """Create the (empty) control folder of a ``punctuated`` stream."""
    schema = StructType([*data_schema.fields, StructField(EOS, BooleanType(), True)])
    spark.createDataFrame([], schema).write.mode("append").parquet(control_dir)


def result_sink(df: DataFrame, target: str = "table", path: str | None = None,
                output_mode: str = "append"):
    """Where a job's results go: a Parquet ``table`` at ``path``, the ``console``, or ``noop``
    (run the job and discard its rows).

    For a table this writes at once; for a stream it returns the configured
    ``DataStreamWriter`` to start with ``run``. Update-mode streams go to a table
    through ``ChangelogSink`` instead, since files are append-only.
    """
    if target not in ("table", "console", "noop"):
        raise ValueError(f"unknown target {target!r}")
    if df.isStreaming:
        if target == "table" and output_mode != "append":
            raise ValueError("update-mode results go to a table through ChangelogSink")
        writer = df.writeStream.outputMode(output_mode).format("parquet" if target == "table" else target)
        return writer.option("path", path) if target == "table" else writer
    if target == "table":
        df.write.mode("overwrite" if output_mode == "complete" else "append").parquet(path)
    elif target == "console":
        df.show(truncate=False)
    else:
        df.write.format("noop").mode("overwrite").save()
    return None
