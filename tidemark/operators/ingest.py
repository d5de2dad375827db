"""Turning raw text lines into typed events, with a quarantine for lines that do not parse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.lines import (millis_to_timestamp, with_count_line_fields,
                                      with_word_event_fields)


def tag_word_events(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``word, count, event_ms, event_ts`` and ``valid`` to every 'word,count,epoch_ms' line."""
    return with_word_event_fields(lines, value).withColumn(
        "event_ts", millis_to_timestamp(F.col("event_ms")))


def word_events(lines: DataFrame, fail_on_invalid: bool = False) -> DataFrame:
    """Valid lines as typed events ``line_id, arrival_ts, word, count, event_ms, event_ts``.

    With ``fail_on_invalid`` the job stops at the first line that does not parse
    instead of skipping it.
    """
    tagged = tag_word_events(lines)
    if fail_on_invalid:
        tagged = tagged.withColumn("valid", F.when(
            F.col("valid"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("line does not parse: "), F.col("line_id").cast("string")))))
    return tagged.filter("valid").select("line_id", "arrival_ts", "word", "count", "event_ms",
                                         "event_ts")


def word_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not parse as word events, as received, for inspection and replay."""
    return tag_word_events(lines).filter(~F.col("valid")).select("line_id", "arrival_ts", "value")


def count_pairs(lines: DataFrame, value: str = "value") -> DataFrame:
    """'N word' lines as ``(line_id, arrival_ts, n, word)``; lines that do not fit are skipped."""
    parsed = with_count_line_fields(lines, value)
    return parsed.filter("valid").select("line_id", "arrival_ts", "n", "word")
