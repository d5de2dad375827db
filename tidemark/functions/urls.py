"""URLs as columns: what makes two of them the same address."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other characters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def comparable_url(url: Column | str) -> Column:
    """An ``http`` or ``https`` URL without its fragment, scheme and host lower-cased; null for anything else."""
    url = F.col(url) if isinstance(url, str) else url
    page = F.substring_index(url, "#", 1)
    site = F.regexp_extract(page, r"(?s)^[^:]*://[^/?]*", 0)
    return F.when(url.rlike("(?i)^https?://"), F.concat(ascii_lower(site), F.substring(page, F.length(site) + 1, F.length(page))))


def url_key(url: Column | str) -> Column:
    """A digest of 16 bytes that stands for a URL in joins."""
    return F.unhex(F.md5(F.col(url).cast("binary") if isinstance(url, str) else url.cast("binary")))
