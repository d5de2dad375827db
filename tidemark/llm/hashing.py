"""Words and lines of UTF-8 bytes as arrays of 64-bit hashes, without a Python object per word.

The hash of a byte span is a polynomial over random 64-bit codes of its bytes,
taken from prefix sums, so all spans of a text are hashed by a few array
operations. Equal spans have equal hashes on every machine; different spans
collide with a probability of about 2**-64 per pair.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15
_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)

#: ASCII white space, the separators of words.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and ``BASE ** -i`` modulo 2**64 for i below ``size``."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        column = np.full(size, base, dtype=np.uint64)
        column[0] = 1
        out.append(np.multiply.accumulate(column))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can order or split them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span ``data[start:end]``; empty spans give the hash of no bytes."""
    size = len(data)
    power, inverse = _powers(1 << max(12, int(size).bit_length()))
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_CODES[np.frombuffer(data, np.uint8)] * power[:size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + np.uint64(1))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a text: maximal runs without ASCII white space."""
    edges = np.empty(len(data) + 2, dtype=np.int8)
    edges[0] = edges[-1] = 0
    edges[1:-1] = ~SPACE[np.frombuffer(data, np.uint8)]
    steps = np.diff(edges)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def line_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    r"""Starts and ends of the ``\n``-split lines of a text; an empty text is one empty line."""
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 0x0A)
    return np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(data)]])


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(BASE) + words[k:count + k])
    return out


def utf8(column) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null counts as an empty text."""
    return [x or b"" for x in column.cast("binary").to_pylist()]
