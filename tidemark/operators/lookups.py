"""Enrichment from a dimension table: one chosen record per key, joined to a stream or table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(dim: DataFrame, key: Column, tie_break: str, cols: list[str]) -> DataFrame:
    """One row per ``key`` value: the record with the smallest ``tie_break``.

    Returns ``_key`` plus ``cols``. ``min_by`` combines partially per task, so
    a key shared by many records is not gathered into one task.
    """
    rec = F.struct(*[F.col(c) for c in cols])
    picked = dim.withColumn("_key", key).filter(F.col("_key").isNotNull()) \
                .groupBy("_key").agg(F.min_by(rec, F.col(tie_break)).alias("_rec"))
    return picked.select("_key", *[F.col(f"_rec.{c}").alias(c) for c in cols])


def enrich(facts: DataFrame, fact_key: str, dim_first: DataFrame) -> DataFrame:
    """Left join of facts to one dimension record per key; misses keep their row with nulls.

    The join strategy is left to adaptive execution: the dimension side is
    broadcast only when its measured size is under the broadcast threshold,
    otherwise both sides are shuffled by key.
    """
    return facts.join(dim_first, facts[fact_key] == dim_first["_key"], "left").drop("_key")
