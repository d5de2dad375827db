"""Document quality from rules that vote or abstain, weighed by how far they can be trusted.

No labels are used. Each rule looks at one property of a text and votes for good,
for bad, or not at all. Expectation-maximisation over the counts of all vote
patterns estimates how often each rule votes either way on good and on bad
documents. A document stays if its posterior probability of being good, given all
its votes, is at least one half, so one odd property does not cost a document its
place unless the rule behind it has proved reliable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import line_spans, span_hashes, utf8, windows, word_spans
from tidemark.operators.components import saved
from tidemark.sources.tables import table_path

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_POSTERIOR = 0.5

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
SENTENCE_ENDS = np.zeros(256, dtype=bool)
SENTENCE_ENDS[list(b".!?;:")] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_upper", "n_lower", "n_plain_words", "n_ends", "n_distinct_words"]


def measure(text: bytes) -> list[int]:
    """The figures of ``MEASURES`` for one text.

    Words are runs without ASCII white space. Repeated words are those in
    three-word windows that occur at least twice in the text; duplicate lines are
    lines with a word that equal an earlier line. Plain words bear no symbol and
    no doubled punctuation at their end.
    """
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(text)
    if not len(starts):
        return [0, 0, int(SYMBOLS[data].sum()), 0, 0, 0, 0, 0, 0, 0, 0]
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    words = span_hashes(text, starts, ends)

    _, group, times = np.unique(windows(words, 3), return_inverse=True, return_counts=True)
    covered = np.zeros(len(words) + 3, dtype=np.int64)
    repeated = np.flatnonzero(times[group] > 1) if len(group) else np.empty(0, np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + 3, -1)

    line_starts, line_ends = line_spans(text)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = span_hashes(text, line_starts[filled], line_ends[filled])

    last, before = data[ends - 1], data[np.maximum(ends - 2, starts)]
    closes = SENTENCE_ENDS[last]
    odd = SYMBOLS[last] | (closes & SENTENCE_ENDS[before] & (ends - starts > 1))
    return [len(words), int((points[ends] - points[starts]).sum()), int(SYMBOLS[data].sum()),
            len(lines) - len(np.unique(lines)), int((np.cumsum(covered) > 0).sum()), len(lines),
            int(((data >= 65) & (data <= 90)).sum()), int(((data >= 97) & (data <= 122)).sum()),
            int((~odd).sum()), int(closes.sum()), len(np.unique(words))]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = np.array([measure(t) for t in utf8(batch.column(1))], dtype=np.int64).reshape(-1, len(MEASURES))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(table[:, k]) for k in range(len(MEASURES))]], ["id", *MEASURES])


def _vote(bad: Column, good: Column) -> Column:
    """-1 for bad, 1 for good, 0 to abstain."""
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """The rules, over the columns of ``MEASURES``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    letters = F.greatest(F.col("n_upper") + F.col("n_lower"), F.lit(1))
    per_word = {c: F.col(c) / words for c in MEASURES}
    return {
        "word_length": _vote((per_word["word_chars"] < 2.5) | (per_word["word_chars"] > 14),
                             per_word["word_chars"].between(3.5, 10)),
        "symbols": _vote(per_word["n_symbols"] > 0.2, per_word["n_symbols"] < 0.02),
        "plain_words": _vote(per_word["n_plain_words"] < 0.7, per_word["n_plain_words"] > 0.95),
        "capitals": _vote(F.col("n_upper") / letters > 0.5, F.col("n_upper") / letters < 0.15),
        "sentences": _vote((per_word["n_ends"] < 0.01) | (per_word["n_ends"] > 0.5),
                           per_word["n_ends"].between(0.02, 0.3)),
        "repeats": _vote(per_word["n_repeat_words"] > 0.3, per_word["n_repeat_words"] < 0.1),
        "copied_lines": _vote((F.col("n_dup_lines") > 2) & (F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
                              (F.col("n_lines") > 2) & (F.col("n_dup_lines") == 0)),
    }


def fit(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[float, np.ndarray]:
    """Share of good documents and the vote probabilities ``[class, rule, vote + 1]``; class 1 is good.

    ``patterns`` holds one row of votes per distinct pattern. The start values,
    which also count as a hundredth of the documents in every round, say that most
    documents are good and that rules are right more often than wrong; they fix
    which class is which.
    """
    start = np.array([[0.40, 0.30, 0.30], [0.02, 0.18, 0.80]])
    chances = np.repeat(start[:, None, :], patterns.shape[1], axis=1)
    good, weight = 0.85, 0.01 * counts.sum() + 1
    for _ in range(rounds):
        share = posterior(patterns, good, chances)
        for label, part in ((0, 1 - share), (1, share)):
            for vote in (-1, 0, 1):
                seen = ((patterns == vote) * (part * counts)[:, None]).sum(axis=0)
                chances[label, :, vote + 1] = seen + weight * start[label, vote + 1]
            chances[label] /= chances[label].sum(axis=1, keepdims=True)
        good = float(((share * counts).sum() + 0.85 * weight) / (counts.sum() + weight))
    return good, chances


def posterior(patterns: np.ndarray, good: float, chances: np.ndarray) -> np.ndarray:
    """Probability that documents with these votes are good."""
    rules = np.arange(patterns.shape[1])
    bad, fine = (np.log(chances[label, rules, patterns + 1]).sum(axis=1) for label in (0, 1))
    return 1 / (1 + np.exp(np.clip(bad + np.log(1 - good) - fine - np.log(good), -500, 500)))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``MEASURES``, ``base_failed``, ``posterior`` and ``kept``.

    Texts of under 50 words, or with more than half of their words in repeated
    windows, fail at once; they still count for the estimates. Null, empty and
    blank texts have no words and fail. Other columns are ignored, rows that share
    an id are judged one by one, and an empty table gives an empty table.

    The driver sees one count per vote pattern, of which there are at most
    3 ** 7 = 2,187.
    """
    spark, rules = docs.sparkSession, votes()
    schema = ", ".join(["id bigint", *[f"{m} bigint" for m in MEASURES]])
    measured = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")) \
                   .mapInArrow(_measured, schema)
    voted = saved(measured.withColumns(rules), "quality")
    seen = voted.groupBy(*rules).agg(F.count(F.lit(1)).alias("n")).collect()
    patterns = np.array([[r[k] for k in rules] for r in seen], dtype=np.int64).reshape(-1, len(rules))
    good, chances = fit(patterns, np.array([r["n"] for r in seen], dtype=np.float64))
    table = spark.createDataFrame(
        [(*map(int, p), float(x)) for p, x in zip(patterns, posterior(patterns, good, chances))],
        ", ".join([*[f"{k} int" for k in rules], "posterior double"]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (voted.join(F.broadcast(table), list(rules))
            .select(F.col("id").alias(id_col), *MEASURES, failed.alias("base_failed"), "posterior",
                    (~failed & (F.col("posterior") >= MIN_POSTERIOR)).alias("kept")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict for every document of the corpus."""
    return judge_quality(spark.read.parquet(table_path(data_dir, "documents")))
