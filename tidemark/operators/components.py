"""Connected components of a table of links, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import fresh_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    This cuts the lineage: a lost executor costs only the running step, and
    later steps see the same rows however often they are executed again.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_join(rows: DataFrame, found: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to the one row of ``found`` for their ``key``.

    ``found`` is written first. Both sides then come straight from a shuffle, so adaptive execution
    can split a key that holds a large part of all rows, and copies the row found for that key alone.
    """
    return rows.join(saved(found, "found"), key, how)


def _attached_to_least(edges: DataFrame, small: bool) -> DataFrame:
    """Link the neighbours of every node to the least node among them and itself.

    ``edges`` has u > v. The large form moves greater neighbours, the small form
    the node and its smaller neighbours. Both keep what is connected connected.
    """
    if small:
        both = edges
    else:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = saved(both.groupBy("u").agg(F.min("v").alias("w")).select("u", F.least("u", "w").alias("w")), "components")
    moved = both.join(least, "u")
    if small:
        kept = moved.filter("v != w").select(F.col("v").alias("u"), F.col("w").alias("v"))
        return saved(kept.unionByName(least.select("u", F.col("w").alias("v"))).distinct(), "components")
    return saved(moved.filter("v > u").select(F.col("v").alias("u"), F.col("w").alias("v")), "components")


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Give every node of an edge table the least node it is connected with.

    ``edges`` has two columns of one orderable type, whatever their names. Nulls
    and self-links are ignored, repeated links count once, and an empty table
    gives an empty table. Returns ``node`` and ``component``; the least node of a
    component is included with itself. Rows move several times, so long nodes such as
    URLs are better replaced by numbers or digests first.

    Alternating star contraction: each round links the neighbours of every node
    to the least of them, until every component is a star around its least node.
    The number of rounds grows with the logarithm of the longest path, no step
    gathers the neighbours of a node, and only a count and a checksum of the
    edges reach the driver.
    """
    a, b = edges.columns[:2]
    links = (edges.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    links = saved(links, "components")
    before = None
    for _ in range(max_rounds):
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            leaves = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            hubs = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return leaves.unionByName(hubs)
        before = state
        links = _attached_to_least(_attached_to_least(links, small=False), small=True)
    raise RuntimeError(f"components are not complete after {max_rounds} rounds")
