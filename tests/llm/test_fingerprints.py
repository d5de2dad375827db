"""Winnowing against a plain version, and the guarantee for shared passages."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import fingerprints
from tidemark.llm.hashing import span_hashes


def _plain(text, gram, window):
    """Retained positions: the last smallest hash of each window of runs."""
    gram = min(gram, len(text))
    runs = [text[i:i + gram].encode() for i in range(len(text) - gram + 1)] if text else []
    hashes = [int(span_hashes(r, np.array([0]), np.array([len(r)]))[0]) for r in runs]
    window = min(window, len(runs))
    return sorted({max(range(i, i + window), key=lambda j: (-hashes[j], j)) for i in range(len(runs) - window + 1)} if runs else [])


def test_winnowing_equals_a_plain_version():
    pick = random.Random(1)
    for _ in range(300):
        text = "".join(pick.choice("abé\n𝄞") for _ in range(pick.randrange(60))) + "ab" * pick.choice([0, 0, 40])
        gram, window = pick.randrange(1, 8), pick.randrange(1, 12)
        _, positions = fingerprints.winnow(text.encode(), gram, window, chunk=pick.choice([1, 7, 1000]))
        assert positions.tolist() == _plain(text, gram, window), (text, gram, window)


def test_shared_passages_are_always_found():
    pick = random.Random(2)
    letters = "abcdefgh ü"
    for _ in range(200):
        passage, *around = ("".join(pick.choice(letters) for _ in range(n)) for n in (50, *pick.choices(range(200), k=4)))
        (a, at), (b, bt) = (fingerprints.winnow(f"{x}{passage}{y}".encode()) for x, y in (around[:2], around[2:]))
        shift = len(around[0]) - len(around[2])
        assert {(h, p) for h, p in zip(a.tolist(), at.tolist())} & {(h, p + shift) for h, p in zip(b.tolist(), bt.tolist())}


def test_fingerprints_of_columns(spark, docs_of):
    text = "The same text stands in both documents, and it is longer than one window."
    docs = docs_of([(1, text), (2, text), (3, None), (4, ""), (5, "short"), (6, "é" * 1_000_000)])
    rows = {r.doc_id: r for r in docs.select("doc_id", fingerprints.fingerprint("text").alias("f")).select(
        "doc_id", "f", fingerprints.fingerprint_text(F.col("f")).alias("shown")).collect()}
    assert rows[1].f == rows[2].f and rows[1].shown == rows[2].shown and len(rows[1].f.hashes) >= 2
    assert rows[3].shown == rows[4].shown == "" and rows[5].f.positions == [0] and len(rows[5].f.hashes) == 1
    # Equal runs everywhere: the last of every window is retained.
    assert len(rows[6].f.positions) == 1_000_000 - 20 + 1 - 30
    assert docs_of([]).select(fingerprints.fingerprint("text")).count() == 0


def test_likeness(spark):
    rows = spark.createDataFrame([([1, 2, 3, 3], [3, 4]), ([], []), ([1], [])], "a array<bigint>, b array<bigint>")
    a, b = (F.struct(F.col(c).alias("hashes")) for c in "ab")
    assert [r[0] for r in rows.select(fingerprints.likeness(a, b)).collect()] == [0.25, 1.0, 0.0]
