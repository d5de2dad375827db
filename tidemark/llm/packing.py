"""Packing tokenised documents into as few training sequences as possible.

Only documents longer than a sequence are cut, into full sequences and one shorter
first piece. The pieces are then packed by best fit in a hierarchy: each task packs
its own pieces, and its underfull bins become items that are merged with those of
other tasks in further rounds, a group of tasks at a time, like a tree.

After best fit no two bins of a task fit together, so at most one of them is half
empty or more. A merge in a later round must involve such a bin; with a fan-in of
32 at most 32 merges can follow, and each group passes on only its emptiest bins.
The later rounds thus stay small however many documents there are.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.vocabulary import byte_pair_encoder
from tidemark.operators.components import saved
from tidemark.sources.tables import table_path

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
FAN_IN = 32
#: Emptiest bins that a group passes on to the next round.
PASSED_ON = 64
#: Pieces, and bytes of their token ids, that a task packs together before it hands them on.
LOCAL_PIECES = 200_000
LOCAL_BYTES = 128 << 20
#: Rows of one Arrow batch: 16 MB of full pieces.
BATCH_ROWS = 4096


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item: largest items first, each into the fullest bin that takes it."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room left
    rooms, count = 0, 0  # bit r of rooms: some bin has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = open_bins[room].pop()
            if not open_bins[room]:
                rooms &= ~(1 << room)
        else:
            room, number, count = capacity, count, count + 1
        bins[i], offsets[i] = number, capacity - room
        open_bins[room - size].append(number)
        rooms |= 1 << (room - size)
    return bins, offsets


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document: all full but perhaps the first."""
    first = length % capacity or capacity
    return [(0, first), *((at, capacity) for at in range(first, length, capacity))]


PIECES = ("id bigint, piece int, start bigint, length bigint, ids binary, ids_crc32 bigint, "
          "bin bigint, place bigint")


def _packed_locally(path: str, capacity: int, with_ids: bool, local_bytes: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, rows = byte_pair_encoder(path), []
        task, closed, held = TaskContext.get().partitionId(), 0, 0

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal closed
            columns = [list(c) for c in zip(*rows)] or [[] for _ in range(6)]
            bins, offsets = best_fit(np.array(columns[3], dtype=np.int64), capacity)
            number = (task << 36) + closed + bins
            closed += int(bins.max(initial=-1)) + 1
            rows.clear()
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
            packed = pa.RecordBatch.from_arrays(
                [*[pa.array(c, t) for c, t in zip(columns, kinds)], pa.array(number), pa.array(offsets)],
                ["id", "piece", "start", "length", "ids", "ids_crc32", "bin", "place"])
            for at in range(0, packed.num_rows, BATCH_ROWS):
                yield packed.slice(at, BATCH_ROWS)

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), END_OF_TEXT).astype("<u4")
                for number, (start, length) in enumerate(cut(len(ids), capacity)):
                    data = ids[start:start + length].tobytes()
                    rows.append((key, number, start, length, data if with_ids else None, zlib.crc32(data)))
                held += ids.nbytes if with_ids else 0
                if len(rows) >= LOCAL_PIECES or held >= local_bytes:
                    yield from close()
                    held = 0
        yield from close()
    return pack


def _merged(capacity: int):
    def merge(group: pa.Table) -> pa.Table:
        """Pack the bins of one group; say where each goes, and which bins may still take others."""
        sizes = group.column("size").to_numpy()
        bins, offsets = best_fit(sizes, capacity)
        filled = np.bincount(bins, weights=sizes).astype(np.int64)
        first = np.full(len(filled), -1, dtype=np.int64)
        base = np.flatnonzero(offsets == 0)
        first[bins[base]] = group.column("bin").to_numpy()[base]
        return pa.table([group.column("bin"), pa.array(first[bins]), pa.array(offsets), pa.array(filled[bins])],
                        ["bin", "into", "shift", "filled"])
    return merge


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True,
                   fan_in: int = FAN_IN, local_bytes: int = LOCAL_BYTES) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Columns: the id, ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit token ids; null without
    ``with_ids``), ``ids_crc32``, ``sequence_id`` and ``offset``. Places in a
    sequence leave no gap. Every document ends with id 2; null and empty texts are
    that one token. Repeated rows and rows without an id are packed like any other,
    other columns are ignored, and an empty table gives an empty table. A task holds token
    ids of about ``local_bytes`` at a time, and those of one document beyond that.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    pieces = saved(texts.mapInArrow(_packed_locally(tokenizer_file, capacity, with_ids, local_bytes), PIECES), "packing")
    part = F.shiftright("bin", 36)
    bins = pieces.groupBy("bin").agg(F.sum("length").alias("size")).filter(F.col("size") < capacity)
    groups = pieces.agg(F.max(part)).first()[0] or 0
    moves, level = None, 0
    while True:
        group = F.floor(part / fan_in ** level)
        emptiest = bins.groupBy(group.alias("group")).agg(
            F.slice(F.sort_array(F.collect_list(F.struct("size", "bin"))), 1, PASSED_ON).alias("bins"))
        passed = emptiest.select("group", F.inline("bins"))
        merged = saved(passed.groupBy(F.floor(F.col("group") / fan_in)).applyInArrow(
            _merged(capacity), "bin bigint, into bigint, shift bigint, filled bigint"), "packing")
        step = merged.select("bin", "into", "shift")
        if moves is None:
            moves = step
        else:
            later = step.select(F.col("bin").alias("into"), F.col("into").alias("_to"), F.col("shift").alias("_by"))
            moves = moves.join(later, "into", "left").select(
                "bin", F.coalesce("_to", "into").alias("into"),
                (F.col("shift") + F.coalesce("_by", F.lit(0))).alias("shift"))
        level += 1
        if fan_in ** level > groups:
            break
        bins = merged.filter("bin = into").select("bin", F.col("filled").alias("size"))
    # Only bins that went into another one: about one for each group of pieces. Written, their
    # size is known, and the pieces need no shuffle as long as it is small.
    moves = saved(moves.filter("bin != into"), "packing")
    return pieces.join(moves, "bin", "left").select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids", "ids_crc32",
        F.coalesce("into", "bin").alias("sequence_id"), (F.col("place") + F.coalesce("shift", F.lit(0))).alias("offset"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents of the corpus in training sequences, with checksums of their token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_documents(docs, tokenizer, with_ids=False).drop("ids")
