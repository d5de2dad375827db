"""How far consumers are behind in a message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]


def saved_positions(commits: DataFrame) -> DataFrame:
    """``next_offset`` of every group's latest commit in each partition; of commits at one time, the last id."""
    return commits.groupBy("group_id", *PARTITION).agg(
        F.max_by("next_offset", F.struct("committed_at", "commit_id")).alias("next_offset"))


def group_backlog(records: DataFrame, commits: DataFrame, block: int = 10_000) -> DataFrame:
    """Per group and partition: where the group would resume, and what it has yet to read.

    A group reads all partitions of every topic it has a commit in. It resumes at its saved
    position, or at the end if there is none or the log doesn't reach it. ``backlog``
    counts distinct offsets from there on and ``oldest_unread`` is their earliest time.

    The log is summed up once in blocks of ``block`` offsets, with running figures from each
    block to the end. A position then needs the blocks behind its own, which is one row, and
    the offsets of its own block only, whatever its distance from the end.
    """
    log = records.select(*PARTITION, "offset", "timestamp", F.floor(F.col("offset") / block).alias("block")).dropDuplicates(
        [*PARTITION, "offset"])
    blocks = log.groupBy(*PARTITION, "block").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("oldest"), F.min("offset").alias("first"), F.max("offset").alias("last"))
    behind = Window.partitionBy(*PARTITION).orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    index = blocks.select(*PARTITION, "block", F.coalesce(F.sum("messages").over(behind), F.lit(0)).alias("later"),
                          F.min("oldest").over(behind).alias("later_oldest"))
    ends = blocks.groupBy(*PARTITION).agg(F.min("first").alias("first"), (F.max("last") + 1).alias("end_offset"))

    reads = commits.select("group_id", "topic").distinct().join(ends, "topic")
    known = reads.join(saved_positions(commits), ["group_id", *PARTITION], "left")
    start = F.when(F.col("next_offset").between(F.col("first"), F.col("end_offset")), F.col("next_offset")).otherwise(F.col("end_offset"))
    placed = known.select("group_id", *PARTITION, start.alias("start_offset"), "end_offset")
    # Groups often share positions: each is looked up once. A gap in the log can hold the
    # position's whole block, so the next block that exists counts.
    wanted = placed.filter("start_offset < end_offset").select(*PARTITION, "start_offset").distinct()
    marks = wanted.withColumn("block", F.floor(F.col("start_offset") / block)).unionByName(
        index.withColumn("start_offset", F.lit(None).cast("bigint")), allowMissingColumns=True)
    following = Window.partitionBy(*PARTITION).orderBy("block", F.col("start_offset").asc_nulls_last()).rowsBetween(
        0, Window.unboundedFollowing)
    next_block = F.first(F.when(F.col("later").isNotNull(), F.struct("block", "later", "later_oldest")), ignorenulls=True).over(following)
    found = marks.withColumn("held", next_block).filter("start_offset IS NOT NULL").select(
        *PARTITION, "start_offset", F.inline(F.array("held")))
    unread = log.join(found, [*PARTITION, "block"]).filter("offset >= start_offset")
    figures = unread.groupBy(*PARTITION, "start_offset").agg(
        (F.count(F.lit(1)) + F.first("later")).alias("own"), F.least(F.min("timestamp"), F.first("later_oldest")).alias("own_oldest"))
    # Positions behind the last message of their block have no row there.
    rest = found.join(figures, [*PARTITION, "start_offset"], "left").select(
        *PARTITION, "start_offset", F.coalesce("own", "later").alias("backlog"), F.coalesce("own_oldest", "later_oldest").alias("oldest_unread"))
    return placed.join(rest, [*PARTITION, "start_offset"], "left").select(
        "group_id", *PARTITION, "start_offset", "end_offset", F.coalesce("backlog", F.lit(0)).alias("backlog"), "oldest_unread")
