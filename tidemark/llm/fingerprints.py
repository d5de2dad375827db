"""Fingerprints of documents by winnowing.

Every run of ``GRAM`` characters is hashed, and of each ``WINDOW`` neighbouring runs the
one with the smallest hash is retained, the rightmost among equals. Two texts that share a
passage of ``GRAM + WINDOW - 1`` characters therefore always share a retained run, and
its positions tell where the passage stands. No passage shorter than ``GRAM`` counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tidemark.llm.hashing import span_hashes, utf8

GRAM, WINDOW = 20, 31
#: Characters that are worked on at a time; a longer text takes no more memory.
CHUNK = 1 << 20

FINGERPRINT = StructType([StructField("hashes", ArrayType(LongType())), StructField("positions", ArrayType(LongType()))])


def rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of every window, the rightmost among equals, each once."""
    window = min(window, len(hashes))
    least, at = hashes, np.arange(len(hashes))
    size = 1
    while size < window:
        # Two overlapping parts of ``size`` values make one of up to twice that size.
        step = min(size, window - size)
        left = least[:-step] < least[step:]
        least, at = np.where(left, least[:-step], least[step:]), np.where(left, at[:-step], at[step:])
        size += step
    return at[np.concatenate([[True], at[1:] != at[:-1]])] if len(at) else at


def winnow(text: bytes, gram: int = GRAM, window: int = WINDOW, chunk: int = CHUNK) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the retained runs of a UTF-8 text; positions count characters.

    A text shorter than a run is one run; an empty text has none.
    """
    begins = np.append(np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80), len(text))
    size = len(begins) - 1
    if not size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    gram = min(gram, size)
    hashes, positions = [], []
    # Neighbouring chunks share all but one run of a window, so that no window is cut.
    for first in range(0, max(size - gram + 1 - (window - 1), 1), chunk):
        last = min(first + chunk + window - 1, size - gram + 1)
        start, end = begins[first], begins[last + gram - 1]
        found = span_hashes(text[start:end], begins[first:last] - start, begins[first + gram:last + gram] - start)
        kept = rightmost_minima(found, window)
        if positions and positions[-1][-1] == first + kept[0]:
            kept = kept[1:]
        if len(kept):
            hashes.append(found[kept].view(np.int64))
            positions.append(first + kept)
    return np.concatenate(hashes), np.concatenate(positions)


@F.arrow_udf(FINGERPRINT)
def fingerprint(texts: pa.Array) -> pa.Array:
    """Retained ``hashes`` and their ``positions`` in each text of a column, in order.

    A null text counts as empty. Equal texts have equal fingerprints.
    """
    found = [winnow(text) for text in utf8(texts)]
    offsets = pa.array(np.cumsum([0, *[len(h) for h, _ in found]]), pa.int32())
    parts = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int64), *part])))
             for part in zip(*found)] if found else [pa.array([], pa.list_(pa.int64()))] * 2
    return pa.StructArray.from_arrays(parts, ["hashes", "positions"])


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct retained runs of two fingerprints that both have; two empty ones are alike."""
    common, either = (F.size(f(a["hashes"], b["hashes"])) for f in (F.array_intersect, F.array_union))
    return F.when(either == 0, 1.0).otherwise(common / either)


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as text: position and hexadecimal hash of every retained run."""
    return F.array_join(F.transform(fingerprint["positions"], lambda at, i: F.concat(
        at.cast("string"), F.lit(":"), F.hex(F.get(fingerprint["hashes"], i)))), " ")
