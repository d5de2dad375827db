"""Toxicity by compression distance.

Two zstandard dictionaries are learned from labelled documents. Both begin with the
most common words of ordinary text; then follow strings typical of their own class:
byte strings that more of its documents hold than chance allows, also where only a
small language uses them. Every text is cut into windows of a few words, and each
window is compressed with both dictionaries. The bytes that the toxic dictionary
saves on all windows, relative to their number, are the evidence; a threshold
calibrated on labelled documents held back from the dictionaries turns it into a score.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import utf8
from tidemark.llm.near_duplicates import retained_runs, shingle_set
from tidemark.sources.tables import table_path

#: Labelled documents of each class that the fit looks at, and the longest text among them.
SAMPLE_DOCUMENTS = 3_000
SAMPLE_CHARS = 20_000
WINDOW_BYTES = 40
COMMON_WORDS = 2_000
GRAM = 6
#: A typical string is in at least this many documents of its class, this many times as often as in the
#: other, and has this log-likelihood ratio, which chance reaches less than once in a million strings.
MIN_DOCUMENTS, MIN_RATIO, MIN_LIKELIHOOD = 8, 3, 24
PREDICT_FROM = 0.3
#: The result for texts without words.
NO_EVIDENCE = -100.0


def words(text: bytes) -> set[bytes]:
    return {b" " + w + b" " for w in text.lower().split()}


def most_common(counts: Counter, number: int) -> list[tuple[bytes, int]]:
    """The most frequent strings, ties by the string, so that every process finds the same."""
    return nsmallest(number, counts.items(), key=lambda c: (-c[1], c[0]))


def _grams(word: bytes) -> set[bytes]:
    return {word[i:i + GRAM] for i in range(len(word) - GRAM + 1)}


def _likelihood(a: int, b: int, of_a: int, of_b: int) -> float:
    """Log-likelihood ratio of a string that ``a`` of ``of_a`` and ``b`` of ``of_b`` documents hold."""
    share = (a + b) / (of_a + of_b)
    cells = ((a, of_a * share), (b, of_b * share), (of_a - a, of_a * (1 - share)), (of_b - b, of_b * (1 - share)))
    return 2 * sum(n * math.log(n / expected) for n, expected in cells if n)


def typical_strings(own: list[set[bytes]], other: list[set[bytes]]) -> list[bytes]:
    """Strings that set the documents of one class apart, most frequent first.

    Each is the longest string around a telling six-byte string that nine in ten
    occurrences share, so that the stem of many word forms is one entry. Words
    that an entry explains count no further.
    """
    held, foreign = (Counter(g for doc in docs for g in set().union(*map(_grams, doc))) for docs in (own, other))
    telling = {g for g, n in held.items()
               if n >= MIN_DOCUMENTS and n / len(own) >= MIN_RATIO * foreign[g] / len(other)
               and _likelihood(n, foreign[g], len(own), len(other)) >= MIN_LIKELIHOOD}
    times, bearing = Counter(w for doc in own for w in doc), defaultdict(set)
    for word in times:
        for gram in _grams(word) & telling:
            bearing[gram].add(word)
    found = []
    while bearing:
        weight = {g: sum(times[w] for w in ws) for g, ws in bearing.items()}
        text = max(weight, key=lambda g: (weight[g], g))
        explained, total = bearing[text], weight[text]
        if total < MIN_DOCUMENTS:
            break
        for step in (-1, 1):
            while True:
                beside = Counter()
                for word in explained:
                    at = word.find(text)
                    if at >= 0:
                        beside[word[at - 1:at] if step < 0 else word[at + len(text):at + len(text) + 1]] += times[word]
                (byte, n), = most_common(beside, 1)
                if not byte or n < 0.9 * total:
                    break
                text = byte + text if step < 0 else text + byte
        found.append(text)
        bearing = {g: ws - explained for g, ws in bearing.items() if ws - explained}
    return found


def dictionaries(toxic: list[set[bytes]], ordinary: list[set[bytes]]) -> tuple[bytes, bytes]:
    """Dictionary contents for toxic and ordinary text, alike but for their typical strings."""
    common = most_common(Counter(w for doc in ordinary for w in doc), COMMON_WORDS)
    shared = b"".join(w[:-1] for w, _ in reversed(common)) + b" \n"
    tails = [b"\n".join(reversed(typical_strings(a, b))) for a, b in ((toxic, ordinary), (ordinary, toxic))]
    # Equal lengths keep distances, and so the cost of shared matches, the same in both;
    # zstandard does not index the last bytes of a dictionary.
    size = max(map(len, tails)) + 16
    return tuple(shared + tail.ljust(size, b"\n") for tail in tails)


def _compressor(content: bytes) -> Callable[[bytes], bytes]:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=2 * WINDOW_BYTES, dict_size=len(content), min_match=GRAM, strategy=zstandard.STRATEGY_GREEDY,
        window_log=17, hash_log=17, chain_log=17, search_log=5,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=held).compress


def evidence(contents: tuple[bytes, bytes]) -> Callable[[bytes], float]:
    """A function that gives the bytes the toxic dictionary saves on all windows of a text.

    They are divided by the square root of the number of windows, as what chance saves grows with it.
    """
    toxic, ordinary = map(_compressor, contents)

    def saving(text: bytes) -> float:
        data = b" " + b" ".join(text.lower().split()) + b" "
        begin, last, windows, total = 0, len(data) - 1, 0, 0
        while begin < last:
            end = data.find(b" ", begin + WINDOW_BYTES)
            if end < 0:
                end = last
            window = data[begin:end + 1]
            total += len(ordinary(window)) - len(toxic(window))
            begin, windows = end, windows + 1
        return total / math.sqrt(windows) if windows else NO_EVIDENCE
    return saving


def calibrated_threshold(savings: np.ndarray, toxic: np.ndarray, ordinary_weight: float = 1.0) -> float:
    """The saving from which on documents count as toxic: the best F1 on labelled documents.

    Each ordinary document stands for ``ordinary_weight`` of them.
    """
    best, threshold = 0.0, 2.0
    steps = np.unique(savings)
    for low, high in zip(steps, steps[1:]):
        over = savings >= high
        hits = toxic[over].sum()
        f1 = 2 * hits / (hits + ordinary_weight * (over.sum() - hits) + toxic.sum())
        if f1 > best:
            best, threshold = f1, (max(low, high - 2) + high) / 2
    return float(threshold)


def without_copies(texts: list[bytes], toxic: list[int]) -> list[tuple[bytes, int]]:
    """Texts that have words, with their labels; of near copies in one class, the first.

    Else a text with many copies would make its own words typical of the class.
    """
    seen, distinct = set(), []
    for text, label in zip(texts, toxic):
        shingles = shingle_set(text)
        runs = {(label, run) for run in retained_runs(shingles).tolist()} if len(shingles) else set()
        if runs and not runs & seen:
            distinct.append((text, label))
        seen |= runs
    return distinct


def fit(texts: list[bytes], toxic: list[int], toxic_share: float = 0.5) -> tuple[tuple[bytes, bytes], float] | None:
    """Dictionaries and threshold from labelled texts; None if either class has none.

    The threshold is calibrated for a corpus of which ``toxic_share`` is toxic, on every
    fourth document of a class and with dictionaries of the others. The dictionaries
    returned are learned from all, so that small languages have enough documents.
    Near copies count once.
    """
    labelled = without_copies(texts, toxic)
    classes = [[words(t) for t, y in labelled if y == label] for label in (1, 0)]
    if not all(classes):
        return None
    seen = [[d for i, d in enumerate(c) if i % 4 or len(c) < 8] for c in classes]
    saving, place = evidence(dictionaries(*seen)), Counter()
    savings, labels = [], []
    for text, label in labelled:
        if place[label] % 4 == 0:
            savings.append(saving(text))
            labels.append(label)
        place[label] += 1
    weight = (1 - toxic_share) / toxic_share * sum(labels) / (len(labels) - sum(labels))
    return dictionaries(*classes), calibrated_threshold(np.array(savings), np.array(labels), weight)


def _scored(model: tuple[tuple[bytes, bytes], float] | None):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        saving = evidence(model[0]) if model else None
        for batch in batches:
            over = np.array([saving(t) - model[1] if model else -np.inf for t in utf8(batch.column(1))])
            # At the threshold itself the score is PREDICT_FROM.
            odds = np.exp(np.clip(over, -30, 30)) * PREDICT_FROM / (1 - PREDICT_FROM)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(odds / (1 + odds))], ["id", "score"])
    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """One row per input row: its id and a ``score`` from 0 to 1, toxic from ``PREDICT_FROM`` on.

    ``labels`` has the id and ``toxic`` (1 or 0). The model is fitted on at most
    ``sample`` labelled documents of each class, picked by a hash of their id, with
    texts of at most 20,000 characters; every document is scored in full. Null,
    empty and blank texts have no evidence and get the lowest score. If a class has
    no labelled text, all documents get the lowest score. A document labelled both ways is
    toxic. Other columns are ignored.
    """
    known = labels.select(F.col(id_col).cast("bigint").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.filter("id IS NOT NULL AND toxic IN (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
    picked = None
    for label in (1, 0):
        part = known.filter(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(sample)
        picked = part if picked is None else picked.unionByName(part)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    # At most 2 * sample rows of an id and a label.
    chosen = (texts.filter(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(picked), "id")
              .groupBy("id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic")).collect())
    chosen.sort(key=lambda r: r["id"])
    share = known.agg(F.avg("toxic")).first()[0]
    model = fit([r["text"].encode() for r in chosen], [r["toxic"] for r in chosen], share)
    return texts.mapInArrow(_scored(model), "id bigint, score double").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of the corpus; a quarter of the labels is held out for measuring."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = score_toxicity(docs, labels.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))
