"""Distributions of a numeric column: exact histograms over the latest values, and cheap approximations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sequence import BLOCK, block_bounds, in_blocks
from tidemark.session import block_count

HISTOGRAM_QUANTILES = [("p50", 0.5), ("p75", 0.75), ("p95", 0.95), ("p98", 0.98), ("p99", 0.99),
                       ("p999", 0.999)]


def _held_ranks(counts: list[tuple[int, int]], ranks: list[int]) -> dict[int, list[tuple[int, int]]]:
    """Which blocks hold the wanted ranks (from 1): for each, pairs of a rank and its place in the block."""
    held, before = {}, 0
    for block, count in sorted(counts):
        inside = [(r, r - before) for r in ranks if before < r <= before + count]
        if inside:
            held[block] = inside
        before += count
    return held


def values_at(df: DataFrame, value: str, bounds: list[float], ranks: list[int]) -> dict[int, float]:
    """The values at some ranks (from 1) of a column in rising order, without sorting the column.

    Values are counted per block between ``bounds``. Only blocks that hold a wanted rank are looked
    at further, and there each distinct value counts once, however many rows share it.
    """
    blocked = in_blocks(df.select(value), value, bounds)
    held = _held_ranks([tuple(r) for r in blocked.groupBy(BLOCK).count().collect()], ranks)
    if not held:
        return {}
    up_to = Window.partitionBy(BLOCK).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    counted = (blocked.filter(F.col(BLOCK).isin(*held)).groupBy(BLOCK, value).count()
               .withColumn("last", F.sum("count").over(up_to)))
    wanted = F.create_map(*[F.lit(x) for block, pairs in held.items() for x in (block, F.array(*[
        F.struct(F.lit(r).cast("bigint").alias("rank"), F.lit(p).cast("bigint").alias("place")) for r, p in pairs]))])
    here = F.filter(wanted[F.col(BLOCK)], lambda w: (w["place"] > F.col("last") - F.col("count")) & (w["place"] <= F.col("last")))
    # At most one row for each wanted rank.
    return {r["rank"]: r[value] for r in counted.select(value, F.inline(here)).collect()}


def latest(df: DataFrame, order: list[str], keep: int) -> DataFrame:
    """The last ``keep`` rows along ``order`` (numeric or timestamp columns, unique overall).

    Rows are counted per block of the leading column; only the block in which the limit
    falls is sorted.
    """
    lead = order[0]
    first = df.agg(F.count(F.lit(1)).alias("n")).first()
    if first["n"] <= keep:
        return df
    if keep <= 0:
        return df.limit(0)
    bounds = block_bounds(df, lead, block_count(df.sparkSession))
    blocked = in_blocks(df, lead, bounds)
    held = _held_ranks([tuple(r) for r in blocked.groupBy(BLOCK).count().collect()], [first["n"] - keep + 1])
    (block, [(_, place)]), = held.items()
    start = blocked.filter(F.col(BLOCK) == block).select(*order).orderBy(*order).offset(place - 1).limit(1)
    limit = start.select(F.struct(*order).alias("_from"))
    return (blocked.filter(F.col(BLOCK) >= block).join(F.broadcast(limit), F.struct(*order) >= F.col("_from"))
            .drop(BLOCK, "_from"))


def exact_histogram(df: DataFrame, value: str,
                    quantiles: list[tuple[str, float]] = HISTOGRAM_QUANTILES) -> DataFrame:
    """One row: ``n, min, max, mean, stddev`` and interpolated quantiles of ``value``.

    The q-quantile interpolates linearly between the values at ranks
    ``floor((n-1)q)`` and ``ceil((n-1)q)`` (from 0). Approximate quantiles, found in the same
    pass as the other figures, cut the values into blocks; see ``values_at``. Without rows ``n`` is 0
    and the rest is null.
    """
    blocks = block_count(df.sparkSession)
    probs = [i / blocks for i in range(1, blocks)] or [0.5]
    summary = df.agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("min"), F.max(value).alias("max"), F.avg(value).alias("mean"),
                     F.stddev_samp(value).alias("stddev"), F.percentile_approx(value, probs, max(10_000, 20 * blocks)).alias("cuts")).first()
    places = [(name, (summary["n"] - 1) * q) for name, q in quantiles]
    ranks = sorted({int(r) + 1 for _, p in places for r in (math.floor(p), math.ceil(p))})
    bounds = sorted({float(c) for c in summary["cuts"] or [] if not math.isnan(c)})
    found = values_at(df, value, bounds, ranks) if summary["n"] else {}
    row = [summary[c] for c in ("n", "min", "max", "mean", "stddev")]
    for _, place in places:
        low, high = found.get(math.floor(place) + 1), found.get(math.ceil(place) + 1)
        row.append(None if low is None else low + (high - low) * (place - math.floor(place)))
    names = ["min", "max", "mean", "stddev", *[name for name, _ in quantiles]]
    return df.sparkSession.createDataFrame([tuple(row)], "n bigint, " + ", ".join(f"{c} double" for c in names))


def approx_quantiles(df: DataFrame, value: str, quantiles: list[tuple[str, float]],
                     accuracy: int = 10_000) -> DataFrame:
    """One row: exact ``n, min, max`` and approximate quantiles (rank error about 1/accuracy).

    A single partial aggregate of mergeable sketches; cheap enough per micro-batch.
    """
    probs = [q for _, q in quantiles]
    out = df.agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("min"), F.max(value).alias("max"),
                 F.percentile_approx(value, probs, accuracy).alias("_q"))
    return out.select("n", "min", "max",
                      *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(quantiles)])
