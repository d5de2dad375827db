"""Text aggregation: tokens, word counts, running counts and length routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import BETWEEN_WORDS, length_tag, word_array
from tidemark.operators.sequence import prefix_aggregate


def tokenize(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ("line_id",),
             between: str = BETWEEN_WORDS) -> DataFrame:
    """One row per word of every line: ``keep`` columns, ``pos`` (1-based) and ``word``.

    Lines without a word give no row; repeated lines give their words again.
    """
    exploded = lines.select(*keep, F.posexplode(word_array(text, between)).alias("pos0", "word"))
    return exploded.select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "word")


def word_count(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Distinct words with their number of occurrences.

    A hash aggregate with a map-side partial count: a very frequent word costs
    one partial row per task before the shuffle, so hot words do not skew it.
    """
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("count"))


def running_word_count(tokens: DataFrame, order: list[str], word: str = "word",
                       blocks: int | None = None) -> DataFrame:
    """For every token, the number of equal words at or before it in ``order``.

    This is what an un-windowed streaming count emits: one updated total per
    token. The running count is a keyed prefix sum computed over ordered blocks,
    so a word that holds a large share of all tokens is spread over many tasks.
    """
    return prefix_aggregate(tokens.withColumn("_one", F.lit(1).cast("bigint")),
                            keys=[word], order=order, value="_one", how="sum",
                            out="count", inclusive=True, blocks=blocks).drop("_one")


def route_by_length(tokens: DataFrame, word: str = "word", pivot: int = 5) -> DataFrame:
    """Tag every token 'long', 'five' or 'short' (the main output) by its length."""
    return tokens.withColumn("tag", length_tag(word, pivot))
