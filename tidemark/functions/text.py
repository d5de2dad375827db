"""Tokenizing prose into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of ASCII letters, ASCII digits and underscores; everything else
# (punctuation, blanks, accented and non-Latin letters) separates words.
BETWEEN_WORDS = "[^A-Za-z0-9_]+"


def word_array(text: Column | str, between: str = BETWEEN_WORDS) -> Column:
    """Lower-case a line by Unicode default rules, then return its non-empty words in order.

    Lower-casing happens first, so a character whose lower-case form is an ASCII
    letter (such as the Kelvin sign) joins a word.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.lower(col), between), "")


def length_tag(word: Column | str, pivot: int = 5) -> Column:
    """'long' above the pivot length, 'five' (pivot) at it, 'short' below."""
    col = F.col(word) if isinstance(word, str) else word
    n = F.length(col)
    return (F.when(n > pivot, F.lit("long"))
            .when(n == pivot, F.lit("five"))
            .otherwise(F.lit("short")))
