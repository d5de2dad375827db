"""Word jobs over the prose table: tokens, counts, running counts, length routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import text
from tidemark.sources.tables import scan_table

# Reference SQL (DuckDB) for the word count: lower-case, cut at runs of
# characters other than ASCII letters, digits and underscore, count words.
WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word FROM corpus_lines)
GROUP BY word
"""

# Reference SQL (DuckDB) for the ordered tokens of each line.
WORD_TOKENS_SQL = """
SELECT line_id, CAST(pos AS INTEGER) AS pos, toks[pos] AS word
FROM (SELECT line_id, regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS toks FROM corpus_lines) t,
     LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS pos) r
"""

# Reference SQL (DuckDB) for the running count of each word in arrival order.
RUNNING_WORD_COUNT_SQL = """
WITH toks AS (
  SELECT line_id, arrival_ts, CAST(pos AS INTEGER) AS pos, toks[pos] AS word
  FROM (SELECT line_id, arrival_ts, regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS toks
        FROM corpus_lines) t,
       LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS pos) r)
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY arrival_ts, line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM toks
"""

# Reference SQL (DuckDB) for routing tokens by length.
WORD_LENGTH_TAGS_SQL = """
SELECT line_id, CAST(pos AS INTEGER) AS pos, toks[pos] AS word,
       CASE WHEN length(toks[pos]) > 5 THEN 'long' WHEN length(toks[pos]) = 5 THEN 'five'
            ELSE 'short' END AS tag
FROM (SELECT line_id, regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS toks FROM corpus_lines) t,
     LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS pos) r
"""

# Reference SQL (DuckDB) for the count of short words.
SHORT_WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word FROM corpus_lines)
WHERE length(word) < 5
GROUP BY word
"""


def _lines(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return scan_table(spark, data_dir, "corpus_lines").select(*cols)


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prose line cut into its ordered, lower-cased words."""
    return text.tokenize(_lines(spark, data_dir, "line_id", "value"))


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct word of the prose table with its number of occurrences."""
    tokens = text.tokenize(_lines(spark, data_dir, "value"), keep=())
    return text.word_count(tokens)


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token in arrival order, the word's total so far."""
    tokens = text.tokenize(_lines(spark, data_dir, "line_id", "arrival_ts", "value"),
                           keep=("line_id", "arrival_ts"))
    counted = text.running_word_count(tokens, order=["arrival_ts", "line_id", "pos"])
    return counted.select("line_id", "pos", "word", F.col("count").cast("bigint"))


def word_length_side_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token tagged with its output: 'long', 'five' or 'short'."""
    return text.route_by_length(word_tokens(spark, data_dir))


def short_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the words on the short (main) output of the length split."""
    tokens = text.route_by_length(text.tokenize(_lines(spark, data_dir, "value"), keep=()))
    return text.word_count(tokens.filter(F.col("tag") == "short").select("word"))


def write_length_outputs(tokens: DataFrame, out_dir: str) -> None:
    """Write the three length outputs in one pass, one folder per tag."""
    tokens.write.mode("overwrite").partitionBy("tag").parquet(out_dir)
