"""Processing-time jobs over 'N word' lines, with the recorded arrival time as the clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ingest, windows
from tidemark.session import fresh_dir
from tidemark.sources.tables import scan_table

ARRIVAL = ["arrival_ts", "line_id"]

# Reference SQL (DuckDB): the kept (n, word) pairs. Shared by the references below.
_PAIRS = """
WITH parsed AS (
  SELECT line_id, arrival_ts, string_split(regexp_replace(value, ' +$', ''), ' ') AS f
  FROM count_lines),
pairs AS (
  SELECT line_id, arrival_ts, CAST(f[1] AS BIGINT) AS n, f[2] AS word, epoch_us(arrival_ts) AS us
  FROM parsed
  WHERE len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+')
    AND try_cast(f[1] AS BIGINT) IS NOT NULL)
"""

PARSE_COUNT_LINES_SQL = _PAIRS + "SELECT line_id, arrival_ts, n, word FROM pairs"

ARRIVAL_TUMBLING_SUM_SQL = _PAIRS + """
SELECT word, make_timestamp(us - us % 5000000) AS window_start,
       make_timestamp(us - us % 5000000 + 5000000) AS window_end, sum(n)::BIGINT AS sum
FROM pairs GROUP BY ALL
"""

SLIDING_GAP_WINDOW_SUM_SQL = _PAIRS + """
SELECT word, make_timestamp(us - us % 8000000) AS window_start,
       make_timestamp(us - us % 8000000 + 5000000) AS window_end, sum(n)::BIGINT AS sum
FROM pairs WHERE us % 8000000 < 5000000 GROUP BY ALL
"""

ARRIVAL_SESSION_SUM_SQL = _PAIRS + """
, marked AS (
  SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w > 5000000 THEN 1 ELSE 0 END AS s
  FROM pairs WINDOW w AS (PARTITION BY word ORDER BY arrival_ts, line_id)),
numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY word ORDER BY arrival_ts, line_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked)
SELECT word, make_timestamp(min(us)) AS window_start, make_timestamp(max(us) + 5000000) AS window_end,
       count(*)::BIGINT AS rows, sum(n)::BIGINT AS sum
FROM numbered GROUP BY word, sid
"""

_NUMBERED = _PAIRS + """
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY arrival_ts, line_id) AS rn FROM pairs)
"""

COUNT_WINDOW_TUMBLING_SUM_SQL = _NUMBERED + """
SELECT word, rn, sum(n) OVER (PARTITION BY word ORDER BY rn ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::BIGINT AS sum
FROM numbered QUALIFY rn % 3 = 0
"""

COUNT_WINDOW_SLIDING_SUM_SQL = _NUMBERED + """
SELECT word, rn, sum(n) OVER (PARTITION BY word ORDER BY rn ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)::BIGINT AS sum
FROM numbered QUALIFY rn % 3 = 0
"""

GLOBAL_WINDOW_SUM_FIRST_WORD_SQL = _PAIRS + """
SELECT make_timestamp(us - us % 10000000) AS window_start,
       make_timestamp(us - us % 10000000 + 10000000) AS window_end,
       sum(n)::BIGINT AS sum, arg_min(word, (arrival_ts, line_id)) AS word
FROM pairs GROUP BY 1, 2
"""


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.count_pairs(scan_table(spark, data_dir, "count_lines"))


def parse_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n, word) pairs of every line that fits; other lines are skipped silently."""
    return _pairs(spark, data_dir)


def arrival_tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of numbers per word and 5-second window of arrival time."""
    return windows.tumbling_sum(_pairs(spark, data_dir), ["word"], "arrival_ts", "n", "5 seconds")


def sliding_gap_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per word over 5-second windows starting every 8 seconds; gaps belong to no window."""
    return windows.gapped_sliding_sum(_pairs(spark, data_dir), ["word"], "arrival_ts", "n",
                                      size_us=5_000_000, slide_us=8_000_000)


def arrival_session_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-word sessions of arrival time closed by 5 seconds of silence."""
    return windows.session_sum(_pairs(spark, data_dir), ["word"], "arrival_ts", ARRIVAL, "n",
                               gap_us=5_000_000)


def count_window_tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, the sum of every three consecutive arrivals."""
    return windows.count_window_sum(_pairs(spark, data_dir), ["word"], ARRIVAL, "n", 3, 3)


def count_window_sliding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, on every third arrival, the sum of the last four."""
    return windows.count_window_sum(_pairs(spark, data_dir), ["word"], ARRIVAL, "n", 4, 3)


def global_window_sum_first_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Un-keyed 10-second windows: total of numbers and the word of the first line."""
    return windows.global_window_first(_pairs(spark, data_dir), "arrival_ts", ARRIVAL, "n", "word",
                                       "10 seconds")


SUITE_COLUMNS = ["output", "word", "window_start", "window_end", "rn", "rows", "sum"]


def window_suite(pairs: DataFrame) -> dict[str, DataFrame]:
    """The four processing-time window outputs of one (n, word) input."""
    return {
        "tumbling": windows.tumbling_sum(pairs, ["word"], "arrival_ts", "n", "5 seconds"),
        "sliding": windows.gapped_sliding_sum(pairs, ["word"], "arrival_ts", "n",
                                              size_us=5_000_000, slide_us=8_000_000),
        "session": windows.session_sum(pairs, ["word"], "arrival_ts", ARRIVAL, "n",
                                       gap_us=5_000_000),
        "count": windows.count_window_sum(pairs, ["word"], ARRIVAL, "n", 3, 3),
    }


def _suite_rows(name: str, df: DataFrame) -> DataFrame:
    cols = []
    for c, typ in [("word", "string"), ("window_start", "timestamp"), ("window_end", "timestamp"),
                   ("rn", "bigint"), ("rows", "bigint"), ("sum", "bigint")]:
        cols.append((F.col(c) if c in df.columns else F.lit(None)).cast(typ).alias(c))
    return df.select(F.lit(name).alias("output"), *cols)


def arrival_window_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the line source once, then feed all four window outputs from it.

    The parsed pairs are written once to a table in the shared folder, so the
    source is scanned and parsed a single time; each output is also written to
    its own folder there. Returns the outputs together, tagged by ``output``.
    """
    base = fresh_dir(spark, "arrival_window_suite")
    _pairs(spark, data_dir).write.parquet(f"{base}/pairs")
    pairs = spark.read.parquet(f"{base}/pairs")
    parts = []
    for name, out in window_suite(pairs).items():
        out.write.parquet(f"{base}/{name}")
        parts.append(_suite_rows(name, spark.read.parquet(f"{base}/{name}")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select(*SUITE_COLUMNS)
