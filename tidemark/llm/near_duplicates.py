"""Groups of documents that are the same but for a few words.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least a threshold; documents connected by links form a group. All
shingles are ordered by one hash function, and small bottom-k sketches under that
order find the pairs worth comparing:

1. Documents with equal sets collapse to the one with the smallest id.
2. Hash values are dealt into classes. The few smallest values of a class form one
   retained run (24 runs of six values for a threshold of 0.85), and an inverted
   list holds the documents that retain the same run. Linked documents share at least one run but for a chance of about
   1 in 80,000 at the threshold itself and far less above it; documents that
   merely share a passage rarely do. Lists chain documents to families.
3. Within a family, inverted lists of the 256 smallest values count overlaps,
   the sketch of the union estimates the similarity, and full sets confirm it.
   Only links that join two groups leave the task, never all pairs.

A family too large for one task is dealt into blocks, and every pair of blocks is
compared, so no document is left out however large a family grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import BASE, mix, span_hashes, utf8, windows, word_spans
from tidemark.operators.components import connected_components, saved
from tidemark.sources.tables import table_path

SHINGLE_WORDS = 5
MIN_PERCENT = 85
#: Documents at the threshold share a given run with at most this chance, and no run at all with at most that one.
RUN_CHANCE, MISS_CHANCE = 0.38, 1 / 80_000
SKETCH = 256
#: Standard deviations that the union-sketch estimate may fall below the threshold.
DEVIATIONS = 5.4
#: Shingles that one block of a family may hold; two blocks are compared in a few seconds.
BLOCK_SHINGLES = 250_000


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles, A-Z lower-cased.

    With fewer than five words the whole sequence is the only shingle; without
    words the set is empty.
    """
    lowered = text.lower()
    words = span_hashes(lowered, *word_spans(lowered))
    if not len(words):
        return words
    return np.unique(windows(words, min(SHINGLE_WORDS, len(words))))


@lru_cache
def run_shape(min_percent: int) -> tuple[int, int]:
    """Number and length of the retained runs that find documents of at least this similarity."""
    similarity = min(min_percent, 99) / 100
    length = math.ceil(math.log(RUN_CHANCE) / math.log(similarity))
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - similarity ** length)), length


def retained_runs(shingles: np.ndarray, min_percent: int = MIN_PERCENT) -> np.ndarray:
    """One value for each class of the hash range that holds shingles: its smallest values combined."""
    n_classes, length = run_shape(min_percent)
    classes = (shingles >> np.uint64(32)) % np.uint64(n_classes)
    dealt = shingles[np.argsort(classes, kind="stable")]
    counts = np.bincount(classes.astype(np.int64), minlength=n_classes)
    at = (np.cumsum(counts) - counts)[:, None] + np.arange(length)
    held = np.arange(length) < counts[:, None]
    runs = np.where(held, dealt[np.minimum(at, len(dealt) - 1)], np.uint64(0))
    out = np.arange(n_classes, dtype=np.uint64)
    for k in range(length):
        out = mix(out * np.uint64(BASE) + runs[:, k])
    return out[counts > 0]


def _described(min_percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, runs = [], [], [], []
            for text in utf8(batch.column(1)):
                shingles = shingle_set(text)
                sizes.append(len(shingles))
                first.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
                second.append(int(np.bitwise_xor.reduce(mix(shingles + np.uint64(BASE))).view(np.int64)))
                runs.append(retained_runs(shingles, min_percent).view(np.int64) if len(shingles) else np.empty(0, np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, np.concatenate([*runs, np.empty(0, np.int64)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), lists], ["id", "n_shingles", "set_a", "set_b", "runs"])
    return describe


def joining_links(sets: list[np.ndarray], side: np.ndarray | None = None,
                  min_percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Links (positions in ``sets``) that connect all linked sets, at most one fewer than there are sets.

    With ``side``, only sets of different sides are compared.
    """
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    least_similar = min_percent / 100
    slack = DEVIATIONS * math.sqrt(least_similar * (1 - least_similar) / SKETCH)
    sizes = np.array([len(s) for s in sets])
    kept = np.minimum(sizes, SKETCH)
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), kept)
    values = np.concatenate([s[:SKETCH] for s in sets])
    _, slot, held = np.unique(values, return_inverse=True, return_counts=True)
    by_value = owners[np.argsort(slot, kind="stable")]
    begins = np.cumsum(held) - held
    offsets = np.concatenate([[0], np.cumsum(kept)])
    found = []
    for i in range(len(sets) - 1):
        slots = slot[offsets[i]:offsets[i + 1]]
        slots = slots[held[slots] > 1]
        if not len(slots):
            continue
        lists = [by_value[b:b + n] for b, n in zip(begins[slots].tolist(), held[slots].tolist())]
        overlap = np.bincount(np.concatenate(lists), minlength=len(sets))
        least = np.minimum(kept[i], kept)
        near = np.flatnonzero((overlap >= (least_similar - 2 * slack) * least)
                              & (100 * np.minimum(sizes[i], sizes) >= min_percent * np.maximum(sizes[i], sizes)))
        near = near[near > i]
        if side is not None:
            near = near[side[near] != side[i]]
        for j in near[np.argsort(-overlap[near], kind="stable")].tolist():
            if root(i) == root(j):
                continue
            shared = int(overlap[j])
            if max(sizes[i], sizes[j]) > SKETCH:
                a, b = sets[i][:SKETCH], sets[j][:SKETCH]
                limit = min(a[-1] if sizes[i] > SKETCH else b[-1], b[-1] if sizes[j] > SKETCH else a[-1])
                union = np.searchsorted(a, limit, "right") + np.searchsorted(b, limit, "right")
                both = len(np.intersect1d(a[a <= limit], b[b <= limit], assume_unique=True))
                if both < (least_similar - slack) * (union - both):
                    continue
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= min_percent * (sizes[i] + sizes[j] - shared):
                parent[root(i)] = root(j)
                found.append((i, j))
    return found


def _family_links(min_percent: int):
    def links_of(key: tuple, family: pa.Table) -> pa.Table:
        """Links within one family, or between the two blocks of it that the key names."""
        family = family.combine_chunks()
        sets = [shingle_set(t) for t in utf8(family.column("text"))]
        side = family.column("block").to_numpy() if key[1].as_py() != key[2].as_py() else None
        links = np.array(joining_links(sets, side, min_percent), dtype=np.int64).reshape(-1, 2)
        ids = family.column("id")
        return pa.table([ids.take(pa.array(links[:, 0])), ids.take(pa.array(links[:, 1]))], ["a", "b"])
    return links_of


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    block_shingles: int = BLOCK_SHINGLES, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked from a similarity of ``min_percent`` (1 to 100) on.
    ``component_id`` is the smallest id that links reach, and ``kept`` marks the
    document that bears it. Documents without words (null, empty or blank text)
    are linked with nothing. Rows that share an id are one document and are kept
    or dropped together; rows without an id stand alone and are kept. Other
    columns are ignored, and an empty table gives an empty table.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    described = saved(texts.mapInArrow(
        _described(min_percent), "id bigint, n_shingles bigint, set_a bigint, set_b bigint, runs array<bigint>"), "near")
    copies = (described.filter("n_shingles > 0 AND id IS NOT NULL").groupBy("set_a", "set_b", "n_shingles")
              .agg(F.min(F.struct("id", "runs")).alias("least"), F.count(F.lit(1)).alias("copies")))
    copies = saved(copies.select("set_a", "set_b", "n_shingles", "copies", "least.id", "least.runs"), "near")

    runs = copies.select("id", F.explode("runs").alias("run"))
    lists = runs.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    families = connected_components(runs.join(lists, "run").select("id", "first"))
    members = families.join(copies.select("id", "n_shingles"), families.node == F.col("id"))
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(block_shingles)).cast("int").alias("blocks"))
    members = (members.join(blocks, "component")
               .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
               .select("id", "component", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    links = (texts.join(members, "id")
             .groupBy("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .applyInArrow(_family_links(min_percent), "a bigint, b bigint"))
    # Rows that share an id but not their text belong together too.
    own_set = F.struct("set_a", "set_b", "n_shingles")
    several = (described.filter("n_shingles > 0 AND id IS NOT NULL").groupBy("id")
               .agg(F.min(own_set).alias("low"), F.max(own_set).alias("high")).filter("low <> high")
               .select(F.col("id").alias("a")))
    if not several.isEmpty():
        rows = described.join(several, F.col("a") == described.id).select("a", "set_a", "set_b", "n_shingles")
        links = links.unionByName(rows.join(copies, ["set_a", "set_b", "n_shingles"]).select("a", F.col("id").alias("b")))
    groups = connected_components(links)

    group_of_set = (copies.join(groups, copies.id == groups.node, "left").filter("copies > 1 OR component IS NOT NULL")
                    .select("set_a", "set_b", "n_shingles", F.coalesce("component", "id").alias("component")))
    found = described.join(group_of_set, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the corpus."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), min_percent=85)
