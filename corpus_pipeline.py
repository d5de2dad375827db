"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns those that stay, with
the columns of ``documents``; the last returns packed sequences. ``run`` writes the
result of every stage to the shared work folder, so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import find_leaks
from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import judge_quality
from tidemark.operators.components import saved
from tidemark.sources.tables import table_path


def _of(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Documents whose id is (or, with ``left_anti``, is not) among ``ids``; no id counts as an id."""
    ids = ids.select(ids["doc_id"].alias("_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_id"]), how)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject. Rows that share an id stay if one of them passes."""
    return _of(docs, judge_quality(docs).filter("kept"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that a document with a smaller id holds too; ``n_chars`` follows the text."""
    cleaned = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.selectExpr(*[
            "IF(n_dropped > 0, CAST(length(text) AS BIGINT), n_chars) AS n_chars" if c == "n_chars" else f"`{c}`"
            for c in docs.columns])
    return cleaned.select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of documents that are at least 80 percent alike."""
    return _of(docs, near_duplicates(docs, min_percent=80).filter("kept"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark."""
    return _of(docs, find_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))), "left_anti")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1,024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    result = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        result = saved(stage(spark, result, sf_dir), name.replace(" ", "-"))
    return result
