"""Ordered, keyed sequences at scale: running aggregates and neighbour lookups.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of one key into
one task, and an un-keyed ``Window.orderBy(...)`` puts the whole table there.
These helpers give the same answers while spreading a hot key (or the whole
table) over many tasks:

* ``prefix_aggregate`` cuts the order into blocks at quantiles of its leading
  column, computes the running aggregate per ``(keys, block)``, and adds the
  carry of all earlier blocks of the same key, taken from a small per-block
  summary.
* ``neighbours_within`` looks up the previous / next rows of a key when only
  neighbours closer than a time bound matter (sequence patterns with a
  deadline). Rows are grouped by ``(keys, time bucket)`` and each bucket also
  sees the rows of the adjacent bucket that lie within the bound of its edge.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import block_count

BLOCK = "_blk"
_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def _as_double(df: DataFrame, name: str) -> Column:
    typ = df.schema[name].dataType.simpleString()
    if typ.startswith("timestamp"):
        return F.unix_micros(F.col(name).cast("timestamp")).cast("double")
    if typ == "date":
        return F.unix_date(F.col(name)).cast("double")
    return F.col(name).cast("double")


def block_bounds(df: DataFrame, lead: str, blocks: int) -> list[float]:
    """Approximate ``1/blocks``-quantiles of the leading order column (one aggregate pass)."""
    if blocks <= 1:
        return []
    probs = [i / blocks for i in range(1, blocks)]
    quantiles = df.select(F.percentile_approx(_as_double(df, lead), probs,
                                              max(10_000, 20 * blocks)).alias("q")).first()["q"]
    return sorted({float(v) for v in quantiles or [] if v is not None})


def ordered_blocks(df: DataFrame, keys: list[str], order: list[str],
                   blocks: int | None = None) -> DataFrame:
    """Add ``_blk``: the quantile range of the leading order column that holds each row.

    Block bounds are approximate quantiles of ``order[0]`` over the whole input,
    so blocks hold about the same number of rows, and a hot key is spread over
    all blocks its rows fall in. The block of a row is a pure function of its
    value (a binary search over the bounds), so every branch of a plan and every
    re-executed task assigns the same block. Rows of one block with the same key
    are then ordered by the full ``order`` within the block. The
    default number of blocks follows the number of shuffle partitions.
    """
    if BLOCK in df.columns:
        return df
    n = blocks or block_count(df.sparkSession)
    return in_blocks(df, order[0], block_bounds(df, order[0], n))


def in_blocks(df: DataFrame, lead: str, bounds: list[float]) -> DataFrame:
    """Add ``_blk``, the number of the range between ``bounds`` that holds ``lead``; nulls come first, NaN last."""
    splits = [float("-inf"), *bounds, float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    x = F.coalesce(_as_double(df, lead), F.lit(float("-inf")))
    bucketizer = Bucketizer(splits=splits, inputCol="_blk_x", outputCol="_blk_d",
                            handleInvalid="keep")
    out = bucketizer.transform(df.withColumn("_blk_x", x))
    return out.withColumn(BLOCK, F.col("_blk_d").cast("int")).drop("_blk_x", "_blk_d")


def _plain_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Two non-null columns for each key that are equal exactly when the keys are equal or both null.

    A window and a join on these columns share one partitioning, which a null-safe
    comparison of the keys would not.
    """
    for i, k in enumerate(keys):
        df = df.withColumn(f"_k{i}", F.coalesce(F.col(k).cast("string"), F.lit(""))).withColumn(f"_n{i}", F.col(k).isNull())
    return df, [c for i in range(len(keys)) for c in (f"_k{i}", f"_n{i}")]


def prefix_aggregate(df: DataFrame, keys: list[str], order: list[str], value: str | Column,
                     how: str, out: str, inclusive: bool = True,
                     blocks: int | None = None, keep_blocks: bool = False) -> DataFrame:
    """Running ``how`` (max, min or sum) of ``value`` per key along ``order``.

    ``inclusive`` counts the current row; otherwise only strictly earlier rows,
    giving null for the first row of a key. ``order`` must be a total order
    within a key (end it with a unique id). Null keys form their own group.
    """
    agg = _AGGS[how]
    val = F.col(value) if isinstance(value, str) else value
    blocked, plain = _plain_keys(ordered_blocks(df, keys, order, blocks), keys)
    part = [*plain, BLOCK]
    frame = Window.partitionBy(*part).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    inner = blocked.withColumn("_in", agg(val).over(frame))

    totals = blocked.groupBy(*part).agg(agg(val).alias("_tot"))
    earlier = Window.partitionBy(*(plain or [F.lit(0)])).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, agg("_tot").over(earlier).alias("_carry"))
    if not keys:
        # One row per block: the number of blocks bounds this side.
        carry = F.broadcast(carry)
    joined = inner.join(carry, part, "left")
    if how == "sum":
        combined = F.when(F.col("_in").isNull() & F.col("_carry").isNull(), F.lit(None)) \
                    .otherwise(F.coalesce("_carry", F.lit(0)) + F.coalesce("_in", F.lit(0)))
    elif how == "max":
        combined = F.greatest("_carry", "_in")
    else:
        combined = F.least("_carry", "_in")
    result = joined.withColumn(out, combined).drop("_in", "_carry", *plain)
    return result if keep_blocks else result.drop(BLOCK)


def neighbours_within(df: DataFrame, keys: list[str], time_us: Column, order: list[str],
                      payload: list[str], within_us: int, lags: int = 0, leads: int = 0,
                      bucket_us: int | None = None) -> DataFrame:
    """Attach ``prev_1..prev_<lags>`` and ``next_1..next_<leads>`` structs of ``payload``.

    A neighbour is the adjacent row of the same key along ``order`` (which must
    start with the time and end with a unique id). Neighbours nearer than
    ``within_us`` microseconds are always exact; a neighbour farther away may be
    reported as null, which callers treat as "no neighbour in time".

    Rows are grouped by ``(keys, floor(time / bucket))``; a bucket additionally
    sees copies of the rows within ``within_us`` of its edges from the adjacent
    buckets. ``bucket_us`` (default 20 x ``within_us``, at least one second)
    bounds the rows one task handles for a hot key, and the copies cost about
    ``within / bucket`` extra rows.
    """
    bucket_us = bucket_us or max(20 * within_us, 1_000_000)
    if bucket_us < within_us:
        raise ValueError("bucket_us must be at least within_us")
    b = F.lit(bucket_us)
    base = df.withColumn("_t", time_us).withColumn("_home", F.floor(F.col("_t") / b))
    home = F.col("_home")
    copies = [F.struct(home.alias("bkt"), F.lit(False).alias("halo"))]
    if lags:
        # Rows close to the end of their bucket are predecessors of the next bucket.
        copies.append(F.when(F.col("_t") >= (home + 1) * b - F.lit(within_us),
                             F.struct((home + 1).alias("bkt"), F.lit(True).alias("halo"))))
    if leads:
        # Rows close to the start of their bucket are successors of the previous bucket.
        copies.append(F.when(F.col("_t") < home * b + F.lit(within_us),
                             F.struct((home - 1).alias("bkt"), F.lit(True).alias("halo"))))
    # One pass over the input: each row is emitted in its bucket and, near an edge, once more.
    rows = (base.withColumn("_copy", F.explode(F.array_compact(F.array(*copies))))
                .withColumn("_bkt", F.col("_copy.bkt")).withColumn("_halo", F.col("_copy.halo"))
                .drop("_copy", "_home"))
    w = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    p = F.struct(*payload)
    for i in range(1, lags + 1):
        rows = rows.withColumn(f"prev_{i}", F.lag(p, i).over(w))
    for j in range(1, leads + 1):
        rows = rows.withColumn(f"next_{j}", F.lead(p, j).over(w))
    return rows.filter(~F.col("_halo")).drop("_t", "_bkt", "_halo")
