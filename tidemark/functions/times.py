"""Time arithmetic on columns: epoch conversions, window bounds, zone-local rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000


def to_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    return F.unix_micros(to_col(ts))


def floor_to(ts: Column | str, size_us: int, offset_us: int = 0) -> Column:
    """Start of the epoch-aligned interval of ``size_us`` holding ``ts`` (exact for pre-1970 times)."""
    us = micros(ts) - F.lit(offset_us)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)) + F.lit(offset_us))


def plus_us(ts: Column | str, delta_us: int) -> Column:
    return F.timestamp_micros(micros(ts) + F.lit(delta_us))


def ms_floor(ts: Column | str) -> Column:
    """Epoch milliseconds, rounded down (never to the nearest)."""
    return F.unix_millis(to_col(ts))


# Accepted device time patterns, in Spark datetime syntax, each with the shape its
# text must have (fixed-width, zero-padded fields, no blanks).
TIME_PATTERNS = [
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    ("yyyyMMdd", r"^[0-9]{8}\z"),
    ("yyyyMMddHHmmss", r"^[0-9]{14}\z"),
    ("yyyy-MM-dd HH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
    ("yyyy-MM-dd HH:mm:ss'.0'", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.0\z"),
    ("yyyy-MM-dd HH:mm", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"),
    ("yyyy/MM/dd HH:mm:ss", r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
]

# Output patterns for rendering a local time: (column name, Spark pattern).
RENDER_PATTERNS = [
    ("d", "yyyy-MM-dd"),
    ("d_compact", "yyyyMMdd"),
    ("dt_compact", "yyyyMMddHHmmss"),
    ("dt", "yyyy-MM-dd HH:mm:ss"),
    ("dt_0", "yyyy-MM-dd HH:mm:ss'.0'"),
    ("dt_minute", "yyyy-MM-dd HH:mm"),
    ("dt_slash", "yyyy/MM/dd HH:mm:ss"),
]


def local_wall_clock(ts: Column | str, zone: str) -> Column:
    """The wall-clock time (``timestamp_ntz``) of instant ``ts`` in ``zone``, whatever the
    session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), to_col(ts).cast("timestamp_ntz"))


def local_to_instant(wall: Column, zone: str) -> Column:
    """The instant at which the clocks of ``zone`` show wall-clock time ``wall`` (``timestamp_ntz``)."""
    return F.convert_timezone(F.lit(zone), F.current_timezone(), wall).cast("timestamp")


def parse_local_time(text: Column | str, zone: str) -> Column:
    """Instant of a local time string in one of ``TIME_PATTERNS``; null when none fits
    or the date or time does not exist."""
    t = to_col(text)
    parsed = F.coalesce(*[F.when(t.rlike(shape), F.try_to_timestamp(t, F.lit(pattern)))
                          for pattern, shape in TIME_PATTERNS])
    return local_to_instant(parsed.cast("timestamp_ntz"), zone)
