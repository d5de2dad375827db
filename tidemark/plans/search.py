"""Indexing jobs: raw topic messages and decoded metrics into search indexes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import metrics
from tidemark.session import fresh_dir
from tidemark.sources import topics
from tidemark.sources.tables import table_path
from tidemark.streaming.runner import run
from tidemark.streaming.search import TableIndex, position_doc_id

RAW_INDEX = "raw_messages"
METRICS_PREFIX = "metrics"


def raw_documents(records: DataFrame, index: str = RAW_INDEX) -> DataFrame:
    """Each raw message as a document ``{"data": text}`` for one fixed index."""
    text = topics.utf8_text("value")
    return records.select(F.lit(index).alias("index"), "partition", "offset",
                          position_doc_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("doc_id"),
                          F.to_json(F.struct(text.alias("data")), {"ignoreNullFields": "false"})
                          .alias("document"))


def metric_documents(records: DataFrame, prefix: str = METRICS_PREFIX) -> DataFrame:
    """Each decodable, named metric as a JSON document for index ``<prefix>_<name>``."""
    dec = metrics.decode_metrics(records.select("topic", "partition", "offset",
                                                topics.utf8_text("value").alias("text")),
                                 "text", keep=("topic", "partition", "offset"))
    named = dec.filter(F.col("decoded") & F.col("name").isNotNull())
    return named.select(F.concat_ws("_", F.lit(prefix), F.col("name")).alias("index"),
                        "partition", "offset",
                        position_doc_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("doc_id"),
                        metrics.metric_document(F.col("name"), F.col("ts"), F.col("fields"),
                                                F.col("tags")).alias("document"))


def index_topic(spark: SparkSession, archive_path: str, topic: str, to_documents: Callable[[DataFrame], DataFrame],
                sink: Callable[[DataFrame, int], None], work_dir: str, trigger: dict | None = None,
                max_files_per_trigger: int | None = None, start_offsets: dict[int, int] | None = None) -> None:
    """Stream one topic of an archived log into a search index.

    ``sink`` takes the documents of a micro-batch: an ``IndexSink`` for a search
    cluster, or a ``TableIndex``. ``start_offsets`` gives the first offset to read of
    some partitions; the others are read from their start.
    """
    records = topics.read_archive_stream(spark, archive_path, max_files_per_trigger) \
        .filter(F.col("topic") == topic)
    for partition, offset in (start_offsets or {}).items():
        records = records.filter((F.col("partition") != partition) | (F.col("offset") >= offset))

    def batch(df: DataFrame, batch_id: int) -> None:
        sink(to_documents(topics.distinct_positions(df)), batch_id)
    run(records.writeStream.foreachBatch(batch), f"{work_dir}/checkpoint", trigger)


def _archive(data_dir: str) -> str:
    path = table_path(data_dir, "topic_records")
    return path[:-1] + "[" + path[-1] + "]"


def _indexed(spark: SparkSession, data_dir: str, topic: str, to_documents, purpose: str) -> DataFrame:
    work = fresh_dir(spark, purpose)
    index = TableIndex(f"{work}/index")
    index_topic(spark, _archive(data_dir), topic, to_documents, index, work)
    return index.documents(spark).select("index", "partition", "offset", "doc_id", "document")


def raw_messages_to_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw-logs message indexed once as a document holding its text; returns the index."""
    return _indexed(spark, data_dir, "raw-logs", raw_documents, "raw_to_index")


def metrics_to_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named metric indexed as a JSON document into 'metrics_<name>'; returns the indexes."""
    return _indexed(spark, data_dir, "metrics", metric_documents, "metrics_to_index")
