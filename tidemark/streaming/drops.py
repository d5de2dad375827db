"""Replays a stream in given micro-batches to see which rows the engine's watermark drops."""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.streaming.runner import ChangelogSink

PARTITIONS = "spark.sql.shuffle.partitions"


def kept_by_engine(events: DataFrame, batch_col: str, time_col: str, keys: list[str], delay: str, size: str,
                   work_dir: str, timeout_s: float = 3_600) -> DataFrame:
    """How many rows of each batch a watermarked streaming window aggregate takes in.

    ``batch_col`` numbers the micro-batches from 0, without gaps. The rows are first laid out by number.
    The stream watches a folder, and gets the rows of a number there while it ends the micro-batch
    before, when it does not look for new files. So a micro-batch holds just the rows meant for
    it, reads no others, and is read in parallel on any number of executors. The
    windows are grouped by batch as well, so the counts of a batch are those of the rows it adds.

    Every micro-batch opens and stores each partition of the state, so there are only as many as the largest
    micro-batch needs at the session's number of shuffle partitions for the whole table, or one for each core.
    """
    spark = events.sparkSession
    rows = events.select(time_col, *keys, batch_col)
    rows.write.partitionBy(batch_col).parquet(f"{work_dir}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{work_dir}/rows")
    last, largest, total = rows.groupBy(batch_col).count().agg(F.max(batch_col), F.max("count"), F.sum("count")).first()
    if last is None:
        return rows.groupBy(batch_col).agg(F.count(F.lit(1)).alias("kept"))
    sink, arrived = ChangelogSink(f"{work_dir}/kept"), f"{work_dir}/arrived"

    def arrive(number: int) -> None:
        # A number without rows leaves an empty file, which makes an empty micro-batch.
        rows.filter(F.col(batch_col) == number).write.mode("append").parquet(arrived)

    def store(batch: DataFrame, batch_id: int) -> None:
        sink(batch.groupBy(batch_col).agg(F.sum("kept").alias("kept")), batch_id)
        if batch_id < last:
            arrive(batch_id + 1)

    arrive(0)
    windows = (spark.readStream.schema(rows.schema).parquet(arrived).withWatermark(time_col, delay)
               .groupBy(batch_col, *keys, F.window(time_col, size)).agg(F.count(F.lit(1)).alias("kept")))
    writer = windows.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{work_dir}/checkpoint")
    partitions = int(spark.conf.get(PARTITIONS))
    needed = max(math.ceil(partitions * largest / total), spark.sparkContext.defaultParallelism)
    try:
        # A stream keeps the settings that it starts with.
        spark.conf.set(PARTITIONS, min(partitions, needed))
        query = writer.start()
    finally:
        spark.conf.set(PARTITIONS, partitions)
    until = time.monotonic() + timeout_s
    try:
        while not query.lastProgress or query.lastProgress["batchId"] < last:
            if query.exception() is not None:
                raise query.exception()
            if time.monotonic() > until:
                raise TimeoutError(f"the replay took more than {timeout_s} s")
            time.sleep(0.1)
    finally:
        query.stop()
    return sink.changes(spark).groupBy(batch_col).agg(F.sum("kept").alias("kept"))
