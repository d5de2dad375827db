r"""Dropping lines that other documents hold too.

A line's key is the line without white space at its ends, A-Z lower-cased. Keys
of ten or more characters that occur in several documents stay only in the
document with the smallest id.

Repeated keys are few beside all lines, and only they need a place in memory.
They are dealt into shards, and each shard becomes a minimal perfect hash: one
seed per bucket sends every key of the shard to a slot of its own in compact
arrays of 64-bit fingerprints, line counts and owners, with no text stored and no slot
empty. Documents send their line hashes to the arrays and get back the numbers of
the lines to drop, so lines are never joined with lines. Each shard's arrays are
small enough to stand beside several tasks, which share the probes of a line that
a large part of all documents hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import SPACE, line_spans, mix, span_hashes, utf8
from tidemark.operators.components import saved
from tidemark.sources.tables import table_path

MIN_CHARS = 10
#: Repeated keys that one shard holds on average; its arrays take about 25 bytes for each.
SHARD_KEYS = 500_000
#: Copies of each shard's arrays, which share its probes.
COPIES = 16
BUCKET_KEYS = 4


def line_keys(text: bytes, min_chars: int = MIN_CHARS) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and key hashes of the lines whose key has at least ``min_chars`` characters."""
    lowered = text.lower()
    data = np.frombuffer(lowered, np.uint8)
    starts, ends = line_spans(lowered)
    filled = np.flatnonzero(~SPACE[data])
    if not len(filled):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    first, last = np.searchsorted(filled, starts), np.searchsorted(filled, ends) - 1
    number = np.flatnonzero(last >= first)
    starts, ends = filled[first[number]], filled[last[number]] + 1
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = points[ends] - points[starts] >= min_chars
    return number[long], span_hashes(lowered, starts[long], ends[long])


def _lines(min_chars: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_keys(t, min_chars) for t in utf8(batch.column(1))]
            row = np.repeat(np.arange(len(found)), [len(n) for n, _ in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)),
                 pa.array(np.concatenate([np.empty(0, np.int64), *[n for n, _ in found]]).astype(np.int32)),
                 pa.array(np.concatenate([np.empty(0, np.uint64), *[k for _, k in found]]).view(np.int64))],
                ["id", "line", "key"])
    return of_batches


def _slots(keys: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """Slot of each key, given the seed of its bucket."""
    return (mix(keys ^ mix(seeds.astype(np.uint64) + np.uint64(1))) % np.uint64(size)).astype(np.int64)


def _buckets(keys: np.ndarray, count: int) -> np.ndarray:
    return ((keys >> np.uint64(20)) % np.uint64(count)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """Bucket seeds that send n distinct keys to the slots 0 to n - 1, one each.

    Buckets take turns from the largest to the smallest; each tries seeds until
    all its keys fall on free slots.
    """
    size, count = len(keys), len(keys) // BUCKET_KEYS + 1
    bucket = _buckets(keys, count)
    order = np.argsort(bucket, kind="stable")
    held = np.bincount(bucket, minlength=count)
    begins = np.cumsum(held) - held
    seeds, taken = np.zeros(count, dtype=np.uint32), np.zeros(size, dtype=bool)
    for b in np.argsort(-held, kind="stable")[:int((held > 0).sum())].tolist():
        own = keys[order[begins[b]:begins[b] + held[b]]]
        tries = np.arange(64, dtype=np.uint64)
        while True:
            slots = _slots(own[None, :], tries[:, None], size)
            good = ~taken[slots].any(axis=1)
            if len(own) > 1:
                ranked = np.sort(slots, axis=1)
                good &= (ranked[:, 1:] != ranked[:, :-1]).all(axis=1)
            if good.any():
                break
            tries = np.arange(int(tries[-1]) + 1, int(tries[-1]) + 1 + min(4 * len(tries), 65_536), dtype=np.uint64)
        pick = int(np.flatnonzero(good)[0])
        seeds[b] = tries[pick]
        taken[slots[pick]] = True
    return seeds


def _shard_arrays(shard: pa.Table) -> pa.Table:
    """One row holding a shard's seeds and its arrays in slot order."""
    shard = shard.combine_chunks()
    keys = shard.column("key").to_numpy().view(np.uint64)
    seeds = perfect_hash(keys)
    slots = _slots(keys, seeds[_buckets(keys, len(seeds))], len(keys))
    arrays = {"seeds": seeds}
    for name, values in (("prints", keys),
                         ("owners", shard.column("owner").to_numpy()),
                         ("counts", np.minimum(shard.column("times").to_numpy(), 2**32 - 1).astype(np.uint32))):
        arrays[name] = np.empty_like(values)
        arrays[name][slots] = values
    return pa.table([shard.column("shard").slice(0, 1), *[pa.array([a.tobytes()], pa.binary()) for a in arrays.values()]],
                    ["shard", *arrays])


INDEX = "shard int, seeds binary, prints binary, owners binary, counts binary"


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on the lines whose key another document owns.

    Rows come sorted, so that a shard's arrays precede its lines.
    """
    shard, seeds, prints, owners, counts = None, None, None, None, None
    for batch in batches:
        kinds = batch.column("shard").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(kinds)) + 1).tolist(), len(kinds)]
        for begin, end in zip(edges, edges[1:]):
            if begin == end:
                continue
            part = batch.slice(begin, end - begin)
            if kinds[begin] != shard:
                shard, seeds = kinds[begin], None
            if part.column("seeds")[0].is_valid:
                seeds, prints, owners, counts = (np.frombuffer(part.column(c)[0].as_py(), t) for c, t in (
                    ("seeds", np.uint32), ("prints", np.uint64), ("owners", np.int64), ("counts", np.uint32)))
                part = part.slice(1)
            if seeds is None or not len(part):
                continue
            keys = part.column("key").to_numpy().view(np.uint64)
            slots = _slots(keys, seeds[_buckets(keys, len(seeds))], len(prints))
            drop = ((prints[slots] == keys) & (counts[slots] > 1)
                    & (owners[slots] != part.column("id").to_numpy()))
            yield part.filter(pa.array(drop)).select(["id", "line"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS, shard_keys: int = SHARD_KEYS) -> DataFrame:
    r"""``docs`` with the remaining lines as text, and ``n_lines`` and ``n_dropped`` behind its columns.

    Remaining lines keep their order and are joined by ``\n``. A null text counts as
    one empty line and stays null if nothing is dropped from it, as is always the
    case. A document that repeats a line keeps or loses all its copies. Rows that
    share an id are one document; rows without an id keep all lines and count for
    nobody. Columns named ``n_lines`` or ``n_dropped`` are replaced. An empty table
    gives an empty table.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
    lines = saved(texts.mapInArrow(_lines(min_chars), "id bigint, line int, key bigint"), "lines")
    repeated = saved(lines.groupBy("key").agg(F.min("id").alias("owner"), F.max("id").alias("last"),
                                              F.count(F.lit(1)).alias("times"))
                     .filter("owner < last").drop("last"), "lines")
    shards = repeated.count() // shard_keys + 1
    shard = F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")
    arrays = repeated.withColumn("shard", shard).groupBy("shard").applyInArrow(_shard_arrays, INDEX)

    copies = arrays.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    probes = lines.withColumn("shard", shard).withColumn("copy", F.pmod(F.xxhash64("id"), F.lit(COPIES)).cast("int"))
    both = copies.unionByName(probes, allowMissingColumns=True)
    place = F.col("shard") * COPIES + F.col("copy")
    dropped = (both.withColumn("shard", place).drop("copy").repartition("shard")
               .sortWithinPartitions("shard", F.col("seeds").isNull())
               .mapInArrow(_probe, "id bigint, line int")
               .groupBy(F.col("id").alias("_id")).agg(F.collect_set("line").alias("_drop")))

    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # The input's columns travel in one, so that theirs can have any names.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    text = F.col("row")[text_col]
    joined = rows.join(dropped, F.col("row")[id_col].cast("bigint") == F.col("_id"), "left").withColumn(
        "lines", F.split(F.coalesce(text, F.lit("")), "\n", -1))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("_drop"))
    remaining = F.when(F.col("_drop").isNull(), text).otherwise(
        F.array_join(F.transform(kept, lambda i: F.element_at("lines", i + 1)), "\n"))
    return joined.select(*[(remaining if c == text_col else F.col("row")[c]).alias(c) for c in names],
                         F.size("lines").cast("bigint").alias("n_lines"),
                         F.greatest(F.size("_drop"), F.lit(0)).cast("bigint").alias("n_dropped"))


#: DuckDB statement of what ``corpus_line_dedup`` returns, over a view ``documents``.
LINE_DEDUP_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS nr FROM documents),
keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
owned AS (
  SELECT key, min(doc_id) AS owner FROM keyed WHERE length(key) >= 10
  GROUP BY key HAVING min(doc_id) < max(doc_id)),
judged AS (
  SELECT k.*, o.owner IS NOT NULL AND o.owner <> doc_id AS gone FROM keyed k LEFT JOIN owned o USING (key))
SELECT doc_id, count(*)::BIGINT AS n_lines, (count(*) FILTER (gone))::BIGINT AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY nr) FILTER (NOT gone), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""


def corpus_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, dropped lines and a digest of the remaining text for every document of the corpus."""
    cleaned = drop_repeated_lines(spark.read.parquet(table_path(data_dir, "documents")))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
