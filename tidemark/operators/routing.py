"""Routing: case-insensitive filters, tag-based stream splits and per-tag topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters outside A-Z/a-z that equal an ASCII letter ignoring case under simple
# one-to-one case mappings: dotted capital I (U+0130) and dotless small i (U+0131)
# for I, the Kelvin sign (U+212A) for K, and the long s (U+017F) for S.
CASELESS_EXTRA = {"i": "İı", "k": "K", "s": "ſ"}


def caseless_pattern(word: str) -> str:
    """A whole-string pattern that matches ``word`` ignoring case character by character."""
    parts = []
    for ch in word:
        low = ch.lower()
        if low.isascii() and low.isalpha():
            parts.append("[" + low + low.upper() + CASELESS_EXTRA.get(low, "") + "]")
        else:
            parts.append("\\Q" + ch + "\\E")
    return "^" + "".join(parts) + "\\z"


def equals_ignore_case(col: Column | str, word: str) -> Column:
    """True when ``col`` equals ``word`` ignoring case (same length, each character pair equal
    after simple upper- or lower-casing); false for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(caseless_pattern(word)), F.lit(False))


def tag_rows(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per row and matching rule, with the rule's ``tag``; rows matching no rule vanish."""
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(tag)) for tag, cond in rules]))
    return df.withColumn("tag", F.explode(tags))


def topic_messages(df: DataFrame, topic: Column, members: list[Column]) -> DataFrame:
    """Messages ``topic, key, value``: a null key and a JSON object of ``members``
    (null members are left out)."""
    return df.select(topic.alias("topic"), F.lit(None).cast("binary").alias("key"),
                     F.to_json(F.struct(*members)).alias("value"))
