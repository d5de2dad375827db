"""Time windows (tumbling, sliding with gaps, sessions) and count windows over keyed events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import micros, plus_us
from tidemark.operators.sequence import prefix_aggregate


def _window_cols(df: DataFrame, window: str = "window") -> DataFrame:
    return (df.withColumn("window_start", F.col(f"{window}.start"))
              .withColumn("window_end", F.col(f"{window}.end")).drop(window))


def tumbling_sum(df: DataFrame, keys: list[str], ts: str, value: str, size: str) -> DataFrame:
    """Sum of ``value`` per key and epoch-aligned ``[start, end)`` window of ``size``.

    Partial sums are combined before the shuffle, so a hot key or window costs
    one row per task. Works on streams too (add a watermark upstream).
    """
    grouped = df.groupBy(*keys, F.window(ts, size).alias("window"))
    out = grouped.agg(F.sum(value).cast("bigint").alias("sum"))
    return _window_cols(out).select(*keys, "window_start", "window_end", "sum")


def gapped_sliding_sum(df: DataFrame, keys: list[str], ts: str, value: str,
                       size_us: int, slide_us: int) -> DataFrame:
    """Sum over windows ``[k * slide, k * slide + size)`` when ``slide`` may exceed ``size``.

    With a slide longer than the size, windows leave gaps and a row in a gap
    belongs to no window; with slide <= size a row may belong to several windows.
    """
    if slide_us <= size_us:
        out = df.groupBy(*keys, F.window(ts, f"{size_us} microseconds",
                                         f"{slide_us} microseconds").alias("window"))
        out = _window_cols(out.agg(F.sum(value).cast("bigint").alias("sum")))
        return out.select(*keys, "window_start", "window_end", "sum")
    us = micros(ts)
    phase = F.pmod(us, F.lit(slide_us))
    inside = df.filter(phase < F.lit(size_us)).withColumn(
        "window_start", F.timestamp_micros(us - phase))
    out = inside.groupBy(*keys, "window_start").agg(F.sum(value).cast("bigint").alias("sum"))
    return out.select(*keys, "window_start", plus_us("window_start", size_us).alias("window_end"),
                      "sum")


def session_sum(df: DataFrame, keys: list[str], ts: str, order: list[str], value: str,
                gap_us: int, blocks: int | None = None) -> DataFrame:
    """Sessions per key: each row opens ``[ts, ts + gap)``; touching or overlapping ones merge.

    Returns ``keys, window_start`` (first row), ``window_end`` (last row + gap),
    ``rows`` and ``sum``. A new session starts where the previous row of the key
    is more than ``gap`` earlier. Both the previous time and the session start
    are running maxima over ordered blocks, so one long, busy session of a hot
    key is spread over many tasks and its sum is combined partially.
    """
    t = micros(ts)
    # ``order`` starts with ``ts``, so the running maximum of earlier times is the previous time.
    with_prev = prefix_aggregate(df.withColumn("_t", t), keys, order, "_t", "max", "_prev",
                                 inclusive=False, blocks=blocks, keep_blocks=True)
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > F.lit(gap_us)),
                         F.col("_t")))
    sessions = prefix_aggregate(starts, keys, order, "_start", "max", "_session", inclusive=True)
    out = sessions.groupBy(*keys, "_session").agg(
        F.max("_t").alias("_last"), F.count(F.lit(1)).alias("rows"),
        F.sum(value).cast("bigint").alias("sum"))
    return out.select(*keys, F.timestamp_micros("_session").alias("window_start"),
                      F.timestamp_micros(F.col("_last") + F.lit(gap_us)).alias("window_end"),
                      "rows", "sum")


def merged_sessions(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Join parts of sessions (columns as ``session_sum`` gives them) that touch or overlap."""
    ends = parts.withColumn("_s", micros("window_start")).withColumn("_e", micros("window_end"))
    seen = prefix_aggregate(ends, keys, ["_s", "_e"], "_e", "max", "_until", inclusive=False, keep_blocks=True)
    starts = seen.withColumn("_start", F.when(F.col("_until").isNull() | (F.col("_s") > F.col("_until")), F.col("_s")))
    joined = prefix_aggregate(starts, keys, ["_s", "_e"], "_start", "max", "_session")
    return joined.groupBy(*keys, "_session").agg(
        F.max("window_end").alias("window_end"), F.sum("rows").alias("rows"), F.sum("sum").alias("sum")).select(
        *keys, F.timestamp_micros("_session").alias("window_start"), "window_end", "rows", "sum")


def arrival_numbers(df: DataFrame, keys: list[str], order: list[str],
                    blocks: int | None = None) -> DataFrame:
    """Number the rows of each key 1, 2, 3, ... along ``order`` as ``rn``."""
    return prefix_aggregate(df.withColumn("_one", F.lit(1).cast("bigint")), keys, order,
                            "_one", "sum", "rn", inclusive=True, blocks=blocks).drop("_one")


def count_window_sum(df: DataFrame, keys: list[str], order: list[str], value: str,
                     size: int, slide: int, blocks: int | None = None) -> DataFrame:
    """Count windows: at every ``slide``-th row of a key, the sum of its last ``size`` rows.

    The first windows cover fewer rows when ``size > slide``; with ``size == slide``
    it is a tumbling count window whose incomplete tail is never emitted. Each row
    contributes to the (few) windows that contain it, and windows are grouped by
    ``(key, window number)``, so no key is processed by a single task.
    """
    if slide > size:
        raise ValueError("count windows need slide <= size")
    return numbered_window_sum(arrival_numbers(df, keys, order, blocks), keys, value, size, slide)


def numbered_window_sum(numbered: DataFrame, keys: list[str], value: str, size: int, slide: int) -> DataFrame:
    """Count windows over rows that bear their number ``rn`` within the key already.

    Windows whose last row is missing are left out.
    """
    rn = F.col("rn")
    # Window k ends at row k * slide and covers rows k * slide - size + 1 .. k * slide.
    first = F.floor((rn + F.lit(slide - 1)) / F.lit(slide))
    last = F.floor((rn + F.lit(size - 1)) / F.lit(slide))
    spread = numbered.withColumn("_k", F.explode(F.sequence(first, last)))
    out = spread.groupBy(*keys, "_k").agg(F.sum(value).cast("bigint").alias("sum"),
                                          F.max("rn").alias("_maxrn"))
    return (out.filter(F.col("_maxrn") == F.col("_k") * F.lit(slide))
               .select(*keys, (F.col("_k") * F.lit(slide)).cast("bigint").alias("rn"), "sum"))


def global_window_first(df: DataFrame, ts: str, order: list[str], value: str, carry: str,
                        size: str) -> DataFrame:
    """Un-keyed windows: the total of ``value`` and ``carry`` taken from the window's first row.

    The first row is found with ``min_by`` over ``order``, which combines
    partially per task like the sum, so the single logical group never becomes
    a single task over all rows.
    """
    grouped = df.groupBy(F.window(ts, size).alias("window")).agg(
        F.sum(value).cast("bigint").alias("sum"),
        F.min_by(carry, F.struct(*order)).alias(carry))
    return _window_cols(grouped).select("window_start", "window_end", "sum", carry)
