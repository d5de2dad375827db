"""Token counts under greedy longest-match word pieces, in one pass over the bytes.

Longest-match tokenisation takes the longest vocabulary entry at the start of a word,
then at the start of what is left, and so on. Done plainly, it reads bytes again
after every piece. Here the vocabulary is a trie with failure links: where no longer
entry can match, the link of the current node leads to the node of the bytes still
open, and a count stored beside it says how many pieces were completed on the way.
A word's count is the sum of these numbers; no piece is ever built.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import utf8
from tidemark.llm.vocabulary import byte_vocabulary
from tidemark.sources.tables import table_path

#: Words whose counts a task remembers.
REMEMBERED_WORDS = 500_000


class PieceCounter(dict):
    """Number of longest-match pieces of a word, remembered per word.

    ``pieces`` must hold every single byte that occurs, so that every word can be
    cut. Words are matched with a space in front, as byte-level vocabularies write
    the start of a word.
    """

    def __init__(self, pieces: set[bytes]):
        super().__init__()
        self.step: dict[int, int] = {}  # (node * 256 + byte) -> node; node 0 is the root
        entries, children = [False], [[]]
        for piece in pieces:
            node = 0
            for byte in piece:
                after = self.step.get(node << 8 | byte)
                if after is None:
                    after = self.step[node << 8 | byte] = len(entries)
                    entries.append(False)
                    children.append([])
                    children[node].append(byte)
                node = after
            entries[node] = True
        self.link, self.popped = [0] * len(entries), [0] * len(entries)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for byte in children[node]:
                child = self.step[node << 8 | byte]
                queue.append(child)
                if entries[child]:
                    self.popped[child] = 1
                else:
                    self.link[child], self.popped[child] = self._next(self.link[node], byte, self.popped[node])

    def _next(self, node: int, byte: int, count: int) -> tuple[int, int]:
        """The node after ``byte``, following links as needed, and ``count`` plus the pieces completed."""
        while (after := self.step.get(node << 8 | byte)) is None:
            if not node:
                raise ValueError(f"the vocabulary lacks byte {byte}")
            count += self.popped[node]
            node = self.link[node]
        return after, count

    def __missing__(self, word: bytes) -> int:
        node, count = 0, 0
        for byte in b" " + word:
            node, count = self._next(node, byte, count)
        while node:
            count += self.popped[node]
            node = self.link[node]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count
        return count


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(set(byte_vocabulary(path)[0]))


def _counted(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_counter(path)
        for batch in batches:
            words = [t.split() for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, words), pa.int64()),
                 pa.array((sum(map(pieces.__getitem__, w)) for w in words), pa.int64())],
                ["id", "n_words", "n_tokens"])
    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_words`` and ``n_tokens``.

    Words are runs without ASCII white space. Null, empty and blank texts have no
    tokens. Other columns are ignored, and rows that share an id are counted one by one.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return (texts.mapInArrow(_counted(tokenizer_file), "id bigint, n_words bigint, n_tokens bigint")
            .withColumnRenamed("id", id_col))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word-piece tokens of every document of the corpus."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")), tokenizer)
