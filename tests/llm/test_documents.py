"""Operators that judge or describe single documents."""

import os
import random
import re
import subprocess
import sys

import numpy as np
import pytest

from tidemark.llm import licenses, quality, token_counts, toxicity
from tidemark.llm.vocabulary import byte_vocabulary

# Made up for the test: prose, shouting, symbols, repeated words.
random.seed(7)
VOCABULARY = ["river", "stone", "walks", "under", "the", "old", "bridge", "and", "sings", "of", "winter", "light",
              "while", "birds", "carry", "small", "letters", "home"]


def prose(n, seed):
    pick = random.Random(seed)
    words = [pick.choice(VOCABULARY) + str(pick.randrange(9)) * (pick.random() < 0.2) for _ in range(n)]
    return "".join(w + (".\n" if i % 12 == 11 else " ") for i, w in enumerate(words))


ODD = [(None, "no id"), (1, None), (2, ""), (3, " \n\t "), (4, "word"), (4, "word"), (5, "é\x00 漢字 " * 3000)]


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_quality_separates_junk_from_prose(docs_of):
    good = [(i, prose(120, i)) for i in range(60)]
    junk = [(100 + i, " ".join(w.upper() + "!!" for w in prose(120, i).split())) for i in range(10)]
    junk += [(200 + i, " ".join(w + "$$$" for w in prose(120, i).split())) for i in range(10)]
    rows = {r.doc_id: r for r in quality.judge_quality(docs_of(good + junk)).collect()}
    assert all(rows[i].kept for i, _ in good)
    assert not any(rows[i].kept for i, _ in junk)


def test_quality_measures_by_hand():
    names = dict(zip(quality.MEASURES, quality.measure("a b c a b c d\nx #\nx #\n\n é".encode())))
    assert names["n_words"] == 12 and names["word_chars"] == 12 and names["n_symbols"] == 2
    assert names["n_dup_lines"] == 1 and names["n_lines"] == 4
    assert names["n_repeat_words"] == 6  # a b c, twice


def test_quality_of_odd_rows(docs_of):
    rows = quality.judge_quality(docs_of(ODD)).collect()
    assert len(rows) == len(ODD)
    assert {r.n_words for r in rows if r.doc_id in (1, 2, 3)} == {0}
    assert all(r.base_failed and not r.kept for r in rows)
    assert quality.judge_quality(docs_of([])).count() == 0


def test_token_counts_equal_plain_longest_match():
    pieces = set(byte_vocabulary(tokenizer_file())[0])
    longest, count = max(map(len, pieces)), token_counts.piece_counter(tokenizer_file())

    def plain(word):
        n, rest = 0, b" " + word
        while rest:
            size = next(k for k in range(min(longest, len(rest)), 0, -1) if rest[:k] in pieces)
            n, rest = n + 1, rest[size:]
        return n

    pick = random.Random(1)
    words = [bytes(pick.choice(b"aeinorstlhd") for _ in range(pick.randint(1, 25))) for _ in range(3000)]
    words += ["ünïcödé漢字".encode(), b"\xff\x00", b"a" * 5000]
    assert [count[w] for w in words] == [plain(w) for w in words]


def test_token_counts_of_odd_rows(docs_of):
    rows = token_counts.count_tokens(docs_of(ODD), tokenizer_file()).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in rows) == [(0, 2), (1, 0), (2, 0), (3, 0), (4, 1), (4, 1), (5, 6000)]
    assert all(r.n_tokens == 0 for r in rows if not r.n_words)


def test_license_phrases_and_notices(docs_of):
    texts = {
        1: "Code under CC-BY here.\nAll rights RESERVED. cc by",
        2: "Licensed under the Apache License, Version 2.0.",
        3: "This work is licensed under the GNU General Public License, version 3.",
        4: "general license public; all rights, no reserved",
        5: None,
    }
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs_of(texts.items())).collect()}
    assert (rows[1].n_words, rows[1].n_base, rows[1].first_word, rows[1].last_word) == (10, 3, 2, 8)
    assert rows[1].base_labels == "cc-by,reserved"
    assert (rows[2].labels, rows[2].base_labels, rows[2].score, rows[2].first_word) == ("apache-2.0", "", 1.0, None)
    assert (rows[3].labels, rows[3].base_labels, rows[3].n_base) == ("gpl,gpl-3.0", "gpl", 1)
    assert (rows[4].labels, rows[4].n_base, rows[4].score) == ("", 0, 0.0)
    assert (rows[5].n_words, rows[5].labels) == (0, "")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_license_phrases_equal_a_plain_search(spark, folder):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{folder}/documents.parquet").select("doc_id", "text")
    want = {}
    for r in docs.collect():
        words = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", words) if w]
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        want[r.doc_id] = (len(words), len(places), min(starts, default=None), max(starts, default=None),
                          ",".join(sorted({label for _, label in places})))
    rows = licenses.scan_licenses(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows} == want


def test_license_scan_of_a_text_full_of_notices(docs_of):
    text = "Released under the MIT license. All rights reserved. " * 50_000
    row = licenses.scan_licenses(docs_of([(1, text)])).first()
    assert (row.n_base, row.last_word, row.labels) == (50_000, 8 * 50_000 - 3, "mit,reserved")


def test_license_words_have_distinct_numbers(spark):
    words = sorted({w for t in licenses._templates() for w in t[3]})
    codes = spark.createDataFrame([(w,) for w in words], "w string").selectExpr("hash(w) AS code").distinct()
    assert codes.count() == len(words) and codes.filter("code = 0").count() == 0


def test_license_scan_of_odd_rows(docs_of):
    assert licenses.scan_licenses(docs_of(ODD)).count() == len(ODD)
    assert licenses.scan_licenses(docs_of([])).count() == 0


def test_toxicity_on_documents_the_fit_has_not_seen(spark, docs_of):
    # Made up for the test: ordinary prose, with insults in every third document.
    insults = ["blockhead", "nitwit", "dimwitted"]
    rows = [(i, prose(80, i).replace("winter", insults[i % 9 // 3], 3 if i % 3 == 0 else 0)) for i in range(240)]
    rows = [(i, t if i % 3 else t + insults[i % 9 // 3]) for i, t in rows]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs_of(rows), labels).collect()}
    unseen = range(160, 240)
    right = np.mean([(scores[i] >= toxicity.PREDICT_FROM) == (i % 3 == 0) for i in unseen])
    assert right >= 0.95


def test_toxicity_in_a_language_that_few_documents_have():
    # Made up for the test: one document in nine is in another language, whose ordinary texts hold
    # the telling word at times too.
    def text(i, toxic):
        if i % 9:
            return prose(80, 2 * i + toxic) + " dimwittedness blockheadedness" * toxic
        pick = random.Random(2 * i + toxic)
        foreign = [pick.choice(["gora", "reka", "svet", "most", "pesem", "zima"]) + str(pick.randrange(9)) for _ in range(80)]
        for at in range(0, 80, 10) if toxic else [5] if i % 45 == 0 else []:
            foreign[at] = "butastorija"
        return " ".join(foreign)
    rows = [(text(i, toxic).encode(), toxic) for i in range(600) for toxic in (0, 1)]
    model = toxicity.fit(*zip(*rows))
    saving = toxicity.evidence(model[0])
    few = [(i, toxic) for i in range(603, 1000, 9) for toxic in (0, 1)]
    assert np.mean([(saving(text(i, toxic).encode()) >= model[1]) == toxic for i, toxic in few]) >= 0.95


def test_every_process_learns_the_same_dictionaries():
    code = ("import hashlib; from tests.llm.test_documents import prose; from tidemark.llm import toxicity\n"
            "texts = [(prose(80, i) + ' blockhead nitwit' * (i % 2)).encode() for i in range(60)]\n"
            "model = toxicity.fit(texts, [i % 2 for i in range(60)])\n"
            "print(hashlib.sha256(repr(model).encode()).hexdigest())")
    found = {subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYTHONHASHSEED": seed}, check=True,
                            capture_output=True).stdout for seed in "123"}
    assert len(found) == 1 and len(found.pop()) > 60


def test_copies_of_a_toxic_text_count_once():
    # Made up for the test.
    copied = prose(80, 1).replace("river", "lantern").encode()
    texts = [copied] * 40 + [prose(80, i).encode() for i in range(2, 100)]
    assert [t for t, _ in toxicity.without_copies(texts, [1] * 40 + [0] * 98)].count(copied) == 1


def test_toxicity_of_odd_rows_and_missing_labels(spark, docs_of):
    labels = spark.createDataFrame([(4, 1), (None, 1), (5, None)], "doc_id bigint, toxic int")
    rows = toxicity.score_toxicity(docs_of(ODD), labels).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score < toxicity.PREDICT_FROM for r in rows)
    assert toxicity.fit([], []) is None
