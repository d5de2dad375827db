"""Conversation repair against a search through all edits. All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import product

from tidemark.llm import conversations

TURNS = "conv_id bigint, turn bigint, role string, text string, place string, conversation string"


def _all_edits(codes):
    """Cheapest cost and least letters, by trying every treatment of every row and all insertions."""
    gaps = ["", "u", "a", "ua", "au"]
    choices = []
    for code in codes:
        fault = conversations.FAULTS[code // 4]
        options = [("D", 4, "")]
        if fault in ("", "truncated"):
            extra = 3 if fault else 0
            options += [("R", 3 + extra, "u"), ("R", 3 + extra, "a")]
            options += [("K", extra, conversations.STATES[code % 4])] if code % 4 else []
        choices.append(options)
    found = []
    for picked in product(*choices):
        for added in product(gaps, repeat=len(codes) + 1):
            roles = added[0] + "".join(p[2] + g for p, g in zip(picked, added[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                letters = "I" * len(added[0]) + "".join(p[0] + "I" * len(g) for p, g in zip(picked, added[1:]))
                found.append((sum(p[1] for p in picked) + 3 * sum(map(len, added)), letters))
    return min(found)


def _plain(codes):
    """The same by a table of the best rest of each conversation, as pairs of cost and letters."""
    best = {0: (0, ""), 1: (6, "II"), 2: (3, "I"), 3: (0, "")}
    for code in reversed(codes):
        steps = conversations._steps(conversations.STATES[code % 4], conversations.FAULTS[code // 4])
        best = {a: min((cost + best[b][0], letters + best[b][1]) for (s, b), (cost, letters) in steps.items() if s == a)
                for a in range(4)}
    return best[0]


def test_cheapest_edits_equal_a_search_through_all():
    pick = random.Random(3)
    for _ in range(60):
        codes = [pick.randrange(16) for _ in range(pick.randrange(4))]
        assert conversations.cheapest_edits(codes) == _all_edits(codes), codes


def test_cheapest_edits_of_long_conversations():
    pick = random.Random(4)
    for size in (30, 31, 32, 63, 400):
        codes = [pick.choice([1, 2, 2, 3, 3, 14, 15, 6, 0]) for _ in range(size)]
        assert conversations.cheapest_edits(codes) == _plain(codes)
    assert conversations.cheapest_edits([2, 3] * 100_000) == (0, "K" * 200_000)


def _repair(spark, turns):
    rows = spark.createDataFrame([(*t, "x", "y") for t in turns], TURNS)
    judged = conversations.judge_conversations(rows)
    repaired = conversations.repair_conversations(rows, judged)
    texts = {}
    for r in repaired.collect():
        texts.setdefault(r.conv_id, []).append((r.place, r.role, r.text, r.edit))
    digests = dict(conversations.conversation_digests(repaired).collect())
    return {r.conv_id: r for r in judged.collect()}, texts, digests


def test_repairs_turns(spark):
    judged, texts, digests = _repair(spark, [
        (1, 3, "assistant", "Fine.\n"), (1, 1, "system", "Be kind."), (1, 2, "user", "How are you?"),  # sound
        (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 9, "assistant", " \t"),  # repeated, blank, no answer
        (3, None, "user", "Cut off in the"), (3, 1, "assistant", "Well.")])
    assert {i: tuple(r)[1:] for i, r in judged.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 0, 1, 11, "KDDI"), 3: (0, 0, 0, 1, 0, 3, "KK")}
    assert sorted(texts[1]) == [(0, "system", "Be kind.", "K"), (1, "user", "How are you?", "K"), (2, "assistant", "Fine.\n", "K")]
    assert [t[1:] for t in sorted(texts[2])] == [("user", "One.", "K"), ("assistant", "", "I")]
    assert digests[2] == hashlib.sha256(b"user:One.\nassistant:").hexdigest()
    assert digests[1] == hashlib.sha256(b"system:Be kind.\nuser:How are you?\nassistant:Fine.\n").hexdigest()


def test_odd_turns(spark):
    judged, texts, digests = _repair(spark, [
        (1, 1, None, None), (1, None, "", ""), (2, 1, "tool", "Done."), (None, 1, "user", "Hi."), (None, 2, "assistant", "Yes!"),
        (4, 2**40, "user", "é" * 100_000 + "."), (4, 0, "assistant", "No.")])
    assert {i: (r.cost, r.audit) for i, r in judged.items()} == {1: (8, "DD"), 2: (4, "D"), None: (0, "KK"), 4: (6, "IKKI")}
    assert judged[4].gaps == 2**40 - 1 and set(texts) == {None, 4} == set(digests)
    assert _repair(spark, []) == ({}, {}, {})


def test_one_long_conversation(spark):
    turns = [(7, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 30_001)] + [(8, 1, "user", "Hi.")]
    judged, texts, digests = _repair(spark, turns)
    assert (judged[7].cost, judged[7].audit) == (0, "K" * 30_000) and judged[8].audit == "KI"
    want = "\n".join(f"{role}:{text}" for _, _, role, text in turns[:-1])
    assert digests[7] == hashlib.sha256(want.encode()).hexdigest()
