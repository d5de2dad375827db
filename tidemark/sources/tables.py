"""Bounded and unbounded scans of the event tables (Parquet folders or files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one event table as a batch DataFrame with its explicit schema.

    Column pruning and filters reach the Parquet scan, so callers select only
    what they need.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None, path: str | None = None) -> DataFrame:
    """Read one event table as a stream: every Parquet file of the table is new input.

    The table may be one file or a folder of files; files added later are
    picked up by later micro-batches, and ``max_files_per_trigger`` paces how
    much each batch takes. ``path`` overrides the table location.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = path or table_path(data_dir, name)
    if not path:
        # A glob matches the table whether it is stored as one file or as a folder.
        location = location[:-1] + "[" + location[-1] + "]"
    return reader.parquet(location)


def line_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One row (``value``) per text line of the files arriving in a folder, read in parallel."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(location)
