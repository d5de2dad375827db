"""Joins of two timed streams: inside shared windows, or with the last row before a moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import micros
from tidemark.operators.sequence import prefix_aggregate


def _windowed(df: DataFrame, ts: str, size_us: int) -> DataFrame:
    us = micros(ts)
    return df.withColumn("_w", us - F.pmod(us, F.lit(size_us)))


def window_join(left: DataFrame, right: DataFrame, key: str, ts: str, size_us: int,
                left_cols: list[str], right_cols: list[str]) -> DataFrame:
    """Inner equi-join of two timed inputs within epoch-aligned tumbling windows of ``size_us``.

    Rows join when their keys are equal and they fall in the same window, giving
    every pair. Both sides are partitioned by ``(key, window)``, so one busy key
    is spread over its windows, and adaptive execution splits skewed partitions.
    On streams, add watermarks to both inputs and use ``F.window`` columns.
    """
    lw = _windowed(left.select(key, ts, *left_cols), ts, size_us).drop(ts)
    rw = _windowed(right.select(key, ts, *right_cols), ts, size_us).drop(ts)
    out = lw.join(rw, [key, "_w"], "inner")
    return (out.withColumn("window_start", F.timestamp_micros("_w"))
               .withColumn("window_end", F.timestamp_micros(F.col("_w") + F.lit(size_us)))
               .drop("_w"))


def stream_window_join(left: DataFrame, right: DataFrame, key: str, ts: str, size: str,
                       delay: str, left_cols: list[str], right_cols: list[str]) -> DataFrame:
    """Stream-stream form of ``window_join``: both inputs watermarked by ``delay`` and
    joined on key and equal ``window(ts, size)``; state of a window is dropped once both
    watermarks have passed it."""
    lw = left.withWatermark(ts, delay).select(key, F.window(ts, size).alias("_win"), *left_cols)
    rw = right.withWatermark(ts, delay).select(F.col(key).alias("_rkey"),
                                               F.window(ts, size).alias("_rwin"), *right_cols)
    out = lw.join(rw, (lw[key] == rw["_rkey"]) & (lw["_win"] == rw["_rwin"]), "inner")
    return out.select(key, F.col("_win.start").alias("window_start"),
                      F.col("_win.end").alias("window_end"), *left_cols, *right_cols)


def last_before(left: DataFrame, right: DataFrame, key: str, left_us: Column, right_us: Column,
                left_id: str, right_id: str, right_cols: list[str], out: str) -> DataFrame:
    """As-of join: every row of ``left`` with the last row of ``right`` at or before its time.

    ``out`` is a struct of ``right_id`` and ``right_cols``, null where the key had no row
    by then; ties in time go to the greatest ``right_id``. Both inputs become one
    sequence per key, in which the last row of ``right`` is a running maximum, so a busy
    key is spread over tasks and no pairs are formed. Rows of ``left`` without a time find nothing.
    """
    seen = right.select(F.col(key), right_us.alias("_us"), F.lit(0).alias("_side"), F.col(right_id).alias("_id"),
                        F.struct(right_us.alias("_us"), right_id, *right_cols).alias("_row")).filter("_us IS NOT NULL")
    asked = left.select(key, left_us.alias("_us"), F.lit(1).alias("_side"), F.col(left_id).alias("_id"),
                        F.struct(*left.columns).alias("_left"))
    rows = asked.unionByName(seen, allowMissingColumns=True)
    found = prefix_aggregate(rows, [key], ["_us", "_side", "_id"], "_row", "max", "_last").filter("_side = 1")
    return found.select("_left.*", F.when(F.col("_last").isNotNull(), F.struct(
        *[F.col(f"_last.{c}").alias(c) for c in (right_id, *right_cols)])).alias(out))
