"""Parsing of delimited text lines into typed fields, with explicit validity flags.

Parsers split each line once, with a field limit, in a projection of its own,
so the split is not repeated for every field that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optional sign and ASCII digits, nothing else (\z: no trailing line break either).
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# Largest magnitude of epoch milliseconds that still fits a microsecond timestamp.
MAX_TIMESTAMP_MS = 9_223_372_036_854_775


def signed_integer(text: Column, type_name: str) -> Column:
    """The integer held by ``text`` when it is an optional sign and ASCII digits that fit."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast(type_name))


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a UTC timestamp; null when out of the timestamp range."""
    return F.when(F.abs(ms) <= F.lit(MAX_TIMESTAMP_MS), F.timestamp_millis(ms))


def with_word_event_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``word, count, event_ms, valid`` parsed from 'word,count,epoch_ms' lines.

    A line is split at commas with trailing empty fields dropped; it is valid
    with at least three fields, a 32-bit count and a 64-bit time, each an
    optional sign and ASCII digits. Fields 2 and 3 must be non-empty, so
    dropping trailing empty fields never changes validity, and splitting into at
    most four pieces (the rest of the line in the fourth) is enough.
    """
    f = lines.withColumn("_f", F.split(F.col(value), ",", 4))
    parsed = f.withColumn("word", F.get(F.col("_f"), 0)) \
              .withColumn("count", signed_integer(F.get(F.col("_f"), 1), "int")) \
              .withColumn("event_ms", signed_integer(F.get(F.col("_f"), 2), "bigint"))
    valid = F.col("count").isNotNull() & F.col("event_ms").isNotNull()
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_f")


def with_count_line_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``n, word, valid`` parsed from 'N word' lines split at single spaces.

    Trailing empty tokens are dropped, so a line keeps at least two tokens when
    token 2 is non-empty or a later token is; token 2 may then be empty (two
    spaces in a row). Tabs are not separators.
    """
    f = lines.withColumn("_f", F.split(F.col(value), " ", 3))
    later = (F.size("_f") == 3) & (F.rtrim(F.get(F.col("_f"), 2)) != "")
    enough = (F.size("_f") >= 2) & ((F.get(F.col("_f"), 1) != "") | later)
    parsed = f.withColumn("n", signed_integer(F.get(F.col("_f"), 0), "bigint")) \
              .withColumn("word", F.get(F.col("_f"), 1))
    valid = enough & F.col("n").isNotNull()
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_f")
