"""Repairing the turns of conversations with the fewest, cheapest edits.

Training on dialogue needs conversations in which user and assistant take turns, after
at most one system message. Blank and repeated turns have to go; others may be kept, given
to the other speaker or dropped, and empty turns may be put in between.

The cheapest edits are a shortest path: a row takes the conversation from one last speaker
to another. The weight of a step is one big integer. Its high digits are the cost. Below
them every row has two digits of its own for the letters of its edits; no letter is zero,
and letters count up in ASCII order. So the least sum of weights is the cheapest path and,
among equals, the one whose letters come first. After each block of rows only the cost
and the rank of the four last speakers' letters go on, which keeps the integers short:
time and memory grow in proportion to the rows, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space at the ends of a text does not count.
SPACE = " \t\n\x0b\x0c\r"
SPEAKERS = {"u": "user", "a": "assistant"}
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3

#: Last speakers: nobody yet, system, user, assistant. Each may be followed by these.
STATES = ["", "s", "u", "a"]
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
FAULTS = ["", "blank", "duplicate", "truncated"]

#: Edits in ASCII order: delete, insert, keep, give to the other speaker. Digit 0 is no edit.
LETTERS = "DIKR"
BLOCK = 32
_RANK = 2 + 6 * BLOCK
_COST = _RANK + 2
_UNREACHED = 1 << (_COST + 62)


def _weight(cost: int, letters: str, place: int) -> int:
    """Cost and up to two letters of the ``place``-th row of a block, as one integer."""
    digits = [LETTERS.index(c) + 1 for c in letters] + [0, 0]
    return cost << _COST | (digits[0] << 3 | digits[1]) << (2 + 6 * (BLOCK - 1 - place))


def _steps(initial: str, fault: str) -> dict[tuple[int, int], tuple[int, str]]:
    """What a row can do: its cheapest cost and letters for each pair of last speakers."""
    steps = {(state, state): (DELETE_COST, "D") for state in range(4)}
    if fault in ("blank", "duplicate"):
        return steps
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for letter, cost, roles in (("K", extra, initial), ("R", extra + REROLE_COST, "ua")):
        for role in roles:
            for state, last in enumerate(STATES):
                if role in FOLLOWERS[last]:
                    step = cost, letter
                elif role in "ua":
                    step = cost + INSERT_COST, "I" + letter
                else:
                    continue
                pair = state, STATES.index(role)
                steps[pair] = min(step, steps.get(pair, step))
    return steps


@lru_cache(maxsize=None)
def _moves(code: int, place: int) -> list[tuple[int, int, int]]:
    """Steps of a row with their weights; ``code`` is the number of its role plus four times that of its fault."""
    role, fault = STATES[code % 4], FAULTS[code // 4]
    return [(a, b, _weight(*step, place)) for (a, b), step in _steps(role, fault).items()]


def cheapest_edits(codes: Iterable[int]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, given the codes of its rows."""
    weights, blocks, place = [0, *[_UNREACHED] * 3], [], 0
    for code in codes:
        following = [_UNREACHED] * 4
        for a, b, weight in _moves(code, place):
            total = weights[a] + weight
            if total < following[b]:
                following[b] = total
        weights, place = following, place + 1
        if place == BLOCK - 1:  # the last place is for what is added at the end
            below = [w & ((1 << _COST) - 1) for w in weights]
            blocks.append(below)
            rank = sorted(range(4), key=below.__getitem__)
            weights = [(w >> _COST) << _COST | rank.index(q) << _RANK | q for q, w in enumerate(weights)]
            place = 0
    endings = {"": "", "s": "II", "u": "I", "a": ""}
    best = min(w + _weight(INSERT_COST * len(endings[s]), endings[s], place) for s, w in zip(STATES, weights))
    cost, path, parts = best >> _COST, best & ((1 << _COST) - 1), []
    for below in [*reversed(blocks), None]:
        digits = (path & ((1 << _RANK) - 1)) >> 2
        parts.append(f"{digits:o}".rjust(2 * BLOCK, "0"))
        if below:
            path = below[path & 3]
    letters = str.maketrans({"0": None, **{str(i + 1): c for i, c in enumerate(LETTERS)}})
    return cost, "".join(reversed(parts)).translate(letters)


def _report(conversation, rows: Iterator[tuple[int | None, int]]) -> tuple:
    """Faults and cheapest edits of one conversation, from the turns and codes of its rows in order."""
    turns, first, last, previous, illegal, faults = 0, None, None, None, 0, [0] * 4

    def codes() -> Iterator[int]:
        nonlocal turns, first, last, previous, illegal
        for turn, code in rows:
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
            role = STATES[code % 4]
            illegal += previous is not None and previous + role not in ("su", "ua", "au")
            previous = role
            faults[code // 4] += 1
            yield code
    cost, audit = cheapest_edits(codes())
    gaps = last - first + 1 - turns if turns else 0
    return conversation, gaps, *faults[1:], illegal, cost, audit


def _by_conversation(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows that begin with the same value, one group after the other, without holding any group."""
    head = next(rows, None)
    while head is not None:
        key, pending = head[0], head

        def group() -> Iterator[tuple]:
            nonlocal pending
            while pending is not None and pending[0] == key:
                yield pending[1:]
                pending = next(rows, None)
        yield key, group()
        head = pending


REPORT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
          "cost bigint, audit string")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))
    names = ["conversation", *[c.split()[0] for c in REPORT.split(", ")]]
    reports = (_report(*group) for group in _by_conversation(rows()))
    while found := list(islice(reports, 1_000)):
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], names)


def _prepared(rows: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Rows under fixed names, with a hash of role and text that orders rows of one turn."""
    filled = rows.select(F.col(conv).alias("conversation"), F.col(turn).cast("bigint").alias("turn"),
                         F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    return filled.withColumn("print", F.xxhash64("role", "text"))


def _code() -> Column:
    """Number of the role's first letter plus four times that of the row's fault, repeated rows aside."""
    trimmed = F.rtrim("text", F.lit(SPACE))
    fault = F.when(trimmed == "", 1).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 0).otherwise(3)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0)
    return (role + 4 * fault).cast("int")


def judge_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                        role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that repair it.

    Rows are taken by turn, nulls first; rows that share a turn come in a fixed order
    that depends on role and text only. Columns: the conversation, ``gaps`` (turns missing between the
    first and the last), ``blank``, ``duplicate`` (role and text were there before) and
    ``truncated`` (no closing mark at the end; each row counts under its first fault),
    ``illegal`` (neighbours that may not follow each other), ``cost`` and ``audit``, the
    letters of the edits in order: K keep, R give to the other speaker, D delete, I insert
    an empty turn. A null role or text is empty; rows whose role begins with none of s, u
    and a cannot be kept as they are. Rows without a conversation form one of their own.
    Other columns are ignored; an empty table gives an empty table.
    """
    kind = rows.schema[conv_col].dataType.simpleString()
    named = _prepared(rows, conv_col, turn_col, role_col, text_col)
    slim = named.select("conversation", "turn", "print", _code().alias("code")).repartition("conversation")
    # The rows of a conversation are together already, so this moves nothing.
    same = Window.partitionBy("conversation", "print").orderBy(F.col("turn").asc_nulls_first())
    blank = F.col("code").between(4, 7)
    faults = slim.withColumn("nth", F.row_number().over(same)).withColumn(
        "code", F.when((F.col("nth") > 1) & ~blank, F.col("code") % 4 + 8).otherwise(F.col("code")))
    ordered = faults.sortWithinPartitions("conversation", F.col("turn").asc_nulls_first(), "print", "nth")
    judged = ordered.select("conversation", "turn", "code").mapInArrow(_reports, f"conversation {kind}, {REPORT}")
    return judged.withColumnRenamed("conversation", conv_col)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits, which precede its rows."""
    unset = object()
    conversation, audit, at, last, place = unset, "", 0, "", 0

    def put_in(out: list) -> None:
        nonlocal at, last, place
        while audit[at:at + 1] == "I":
            last = "a" if last == "u" else "u"
            out.append((conversation, place, SPEAKERS[last], None, "I"))
            at, place = at + 1, place + 1
    for batch in batches:
        ids, audits, roles = (batch.column(c).to_pylist() for c in ("conversation", "audit", "role"))
        out = []
        for i, (key, edits, role) in enumerate(zip(ids, audits, roles)):
            if edits is not None:
                conversation, audit, at, last, place = key, edits, 0, "", 0
                put_in(out)
                continue
            edit = audit[at]
            at += 1
            if edit != "D":
                if edit == "R":
                    role = SPEAKERS["a" if last == "u" else "u"]
                last = role[0]
                out.append((conversation, place, role, i, edit))
                place += 1
            put_in(out)
        if out:
            keys, places, speakers, index, edits = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, batch.column("conversation").type), pa.array(places, pa.int64()), pa.array(speakers),
                 batch.column("text").take(pa.array(index, pa.int32())).fill_null(""), pa.array(edits)],
                ["conversation", "place", "role", "text", "edit"])


def repair_conversations(rows: DataFrame, judged: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of all conversations after the edits that ``judge_conversations`` found for them.

    Columns: the conversation, ``place`` (from 0), role, text and ``edit``, the letter of
    the edit that the turn is due to. The turns of a conversation stand together and in order,
    so ``conversation_digests`` can follow without moving them. Odd rows count as in
    ``judge_conversations``.
    """
    kind = rows.schema[conv_col].dataType.simpleString()
    named = _prepared(rows, conv_col, turn_col, role_col, text_col)
    edits = judged.select(F.col(conv_col).alias("conversation"), "audit")
    both = edits.unionByName(named, allowMissingColumns=True).repartition("conversation").sortWithinPartitions(
        "conversation", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "print")
    repaired = both.select("conversation", "audit", "role", "text").mapInArrow(
        _repaired, f"conversation {kind}, place bigint, role string, text string, edit string")
    return repaired.withColumnsRenamed({"conversation": conv_col, "role": role_col, "text": text_col})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest, current = None, None
    for batch in batches:
        done = []
        for key, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if place == 0:
                if digest:
                    done.append((current, digest.hexdigest()))
                digest, current = hashlib.sha256(), key
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        kind = batch.column(0).type
        if done:
            keys, found = zip(*done)
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(found)], ["conversation", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])],
                                         ["conversation", "sha256"])


def conversation_digests(repaired: DataFrame, conv_col: str = "conv_id", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    r"""SHA-256 of each conversation's ``role:text`` turns, joined by ``\n``, as ``sha256``.

    ``repaired`` comes straight from ``repair_conversations``, whose order it relies on.
    Conversations without turns have no row.
    """
    kind = repaired.schema[conv_col].dataType.simpleString()
    found = repaired.select(conv_col, "place", role_col, text_col).mapInArrow(_digests, f"conversation {kind}, sha256 string")
    return found.withColumnRenamed("conversation", conv_col)
