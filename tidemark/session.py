"""Session defaults and the shared work folder for written intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tidemark", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on.

    Event times are compared as UTC instants, so the session zone is pinned to UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below this folder, which
    every executor can reach. On a cluster it is an error to run such a job without
    the setting; a session in a single local process gets a temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="tidemark-shared-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tidemark/{purpose}/{uuid.uuid4().hex}"


BLOCKS_PER_PARTITION = 2


def block_count(spark: SparkSession) -> int:
    """Number of ordered blocks used by the sequence operators.

    A few blocks per shuffle partition keep each block well under one task's
    worth of rows and even out how block ids hash onto partitions.
    """
    return max(1, BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
