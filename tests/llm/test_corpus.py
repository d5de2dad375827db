"""Operators that compare documents with each other, with lists and with archives."""

import base64
import gzip
import hashlib
import io
import os
import random

import duckdb
import numpy as np
import pytest

from tidemark.llm import line_dedup, near_duplicates, packing, url_filter, warc
from tidemark.llm.decontamination import find_leaks


def _sets(text):
    words = text.encode().lower().split()
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def _groups(texts):
    """Smallest id reachable from each document, by comparing all pairs."""
    sets, group = {i: _sets(t or "") for i, t in texts.items()}, {i: i for i in texts}
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 400])
def test_near_duplicates_equal_all_pairs(docs_of, block):
    pick = random.Random(5)
    texts = {}
    for family in range(6):
        base = [f"w{pick.randrange(500)}" for _ in range(pick.choice([8, 60, 400]))]
        for copy in range(12):
            words = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, 4])):
                words[pick.randrange(len(words))] = f"e{pick.randrange(10**6)}"
            texts[family * 100 + copy] = " ".join(words)
    texts |= {900: None, 901: "", 902: " \n", 903: "Two words", 904: "two\twords", 905: "two words more"}
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(docs_of(texts.items()), block_shingles=block).collect()}
    assert {i: r.component_id for i, r in rows.items()} == _groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(_sets(texts[i] or ""))
               for i, r in rows.items())


def test_near_duplicates_of_odd_rows(docs_of):
    rows = near_duplicates.near_duplicates(docs_of([(None, "a b"), (None, "a b"), (2, "a b"), (2, "a b")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True)] * 2 + [(2, 2, True)] * 2
    assert near_duplicates.near_duplicates(docs_of([])).count() == 0


def test_near_duplicates_of_rows_that_share_an_id(docs_of):
    a, b, c = ("one two three four five", "six seven eight nine ten", "red blue green black white")
    rows = near_duplicates.near_duplicates(docs_of([(3, a), (5, a), (5, b), (6, b), (7, c)])).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in rows) == [
        (3, 3, True), (5, 3, False), (5, 3, False), (6, 3, False), (7, 7, True)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_dedup_equals_sql(spark, folder):
    data = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    got = line_dedup.corpus_line_dedup(spark, data).toPandas().sort_values("doc_id")
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data}/documents.parquet')")
        want = db.execute(line_dedup.LINE_DEDUP_SQL).df().sort_values("doc_id")
    assert got.values.tolist() == want[got.columns].values.tolist()


def test_line_dedup_keeps_rows_and_columns(docs_of):
    line = "A line of some length"
    docs = docs_of([(2, f"x\n{line}\n y"), (1, f" {line.upper()} "), (3, line), (None, line), (4, None), (5, "short\nshort")])
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, shard_keys=1).collect()}
    assert {i: r.text for i, r in rows.items()} == {
        2: "x\n y", 1: f" {line.upper()} ", 3: "", None: line, 4: None, 5: "short\nshort"}
    assert (rows[2].n_lines, rows[2].n_dropped, rows[4].n_lines, rows[2].id) == (3, 1, 1, "x")


def test_line_dedup_with_clashing_columns(spark):
    line = "A line of some length"
    docs = spark.createDataFrame([(1, line, 7, "a", "b", 8), (2, line, 7, "a", "b", 8)],
                                 "doc_id bigint, text string, _id int, _drop string, lines string, row int")
    rows = sorted(line_dedup.drop_repeated_lines(docs).collect())
    assert [tuple(r) for r in rows] == [(1, line, 7, "a", "b", 8, 1, 0), (2, "", 7, "a", "b", 8, 1, 1)]


def test_perfect_hash_fills_every_slot():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64))
    seeds = line_dedup.perfect_hash(keys)
    slots = line_dedup._slots(keys, seeds[line_dedup._buckets(keys, len(seeds))], len(keys))
    assert sorted(slots.tolist()) == list(range(len(keys)))


def test_leaks_also_with_other_numbers_and_names(spark, docs_of):
    question = "If Mary buys 12 apples for 3 dollars each, how much does Mary pay in total for 12 apples?"
    items = spark.createDataFrame([(1, question), (2, "short question here"), (3, None), (4, "")], "item_id bigint, text string")
    docs = docs_of([
        (1, f"Some text before. {question} And after."),
        (2, question.replace("Mary", "Peter").replace("12", "45")),
        (3, question.replace("Mary", "Peter", 1).replace("12", "45", 1)),  # one name and one number stand for two
        (4, "Nothing of the kind stands in this text, but it has 12 apples."),
        (5, "Is this a short question here?"), (6, None), (None, question)])
    leaks = {(r.doc_id, r.item_id) for r in find_leaks(docs, items, broadcast_windows=5).collect()}
    assert leaks == {(1, 1), (2, 1), (5, 2)}
    assert find_leaks(docs, items.limit(0)).count() == 0 and find_leaks(docs_of([]), items).count() == 0


def test_rows_of_numbers_are_no_leaks(spark, docs_of):
    # A question and tables made up for the test.
    row = "Continue the row: 2 4 6 8 10 12 14 16 18 20 ?"
    items = spark.createDataFrame([(1, row), (2, "Lima"), (3, "How old are Tom and Ann if Tom is 3 and Ann is 5 years old?")],
                                  "item_id bigint, text string")
    docs = docs_of([(1, f"It says: {row}"), (2, "Rainfall by month, in mm: 31 28 40 55 61 70 72 68 50 44 38 30"),
                    (3, "5 5 5 5 5 5 5 5 5 5"), (4, "Paris"), (5, "Continue the row: 5 5 5 5 5 5 5 5 5 5 ?"),
                    (6, "How old are Max and Eve if Max is 7 and Eve is 9 years old?")])
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(1, 1), (6, 3)}


def test_leaks_in_long_texts(spark, docs_of):
    pick = random.Random(8)
    text = [f"{pick.choice(['stone', 'Anna', 'river', '12'])} w{pick.randrange(9999)}" for _ in range(100_000)]
    items = spark.createDataFrame([(i, " ".join(text[1000 * i:1000 * i + 20])) for i in range(90)], "item_id bigint, text string")
    assert find_leaks(docs_of([(1, " ".join(text))]), items).count() == 90


def test_leaks_in_other_case(spark, docs_of):
    question = "Does Anna or Peter reach London first if Anna leaves Paris at 9 and Peter leaves Rome at 7?"
    items = spark.createDataFrame([(1, question)], "item_id bigint, text string")
    docs = docs_of([(1, question.lower()), (2, f"so it says: {question.upper()}")])
    assert {(r.doc_id, r.coverage) for r in find_leaks(docs, items).collect()} == {(1, 1.0), (2, 1.0)}


def test_leaks_with_one_inconsistent_word(spark, docs_of):
    marbles = ("Tom packs 2 red and 2 blue marbles into a wooden box and then asks his sister to guess "
               "how many marbles the box holds in all")
    quoted = "When Anna sells the old boat that Anna painted she gives half of the money to"
    items = spark.createDataFrame([(1, marbles), (2, f"{quoted} Anna and keeps the rest")], "item_id bigint, text string")
    docs = docs_of([(1, marbles.replace("2 red", "3 red").replace("2 blue", "4 blue")),
                    (2, f"{quoted} Berlin, where nothing else is known.")])
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(1, 1), (2, 2)}


def _tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("local_bytes", [packing.LOCAL_BYTES, 4000])
def test_packing_round_trip(docs_of, local_bytes):
    from tokenizers import Tokenizer
    pick, plain = random.Random(2), Tokenizer.from_file(_tokenizer())
    texts = {i: " ".join(pick.choice(["stone", "river", "42", "ünder"]) for _ in range(pick.choice([3, 20, 70, 300])))
             for i in range(200)} | {500: None, 501: "", 502: "a <|endoftext|> b"}
    docs = docs_of(texts.items()).repartition(9)
    rows = packing.pack_documents(docs, _tokenizer(), capacity=64, fan_in=2, local_bytes=local_bytes).collect()
    pieces, bins = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, ids))
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in texts.items():
        parts = sorted(pieces[i])
        assert [p for p, _, _ in parts] == list(range(len(parts)))
        assert sum((ids for _, _, ids in parts), []) == plain.encode(text or "", add_special_tokens=False).ids + [2]
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(bins) <= 1.05 * sum(r.length for r in rows) / 64 + 1
    assert packing.pack_documents(docs_of([]), _tokenizer()).count() == 0


def test_passing_on_all_bins_saves_no_sequence(docs_of, monkeypatch):
    pick = random.Random(3)
    docs = docs_of([(i, "river " * pick.randrange(60)) for i in range(3000)]).repartition(12)

    def sequences():
        rows = packing.pack_documents(docs, _tokenizer(), capacity=64, fan_in=3, with_ids=False)
        return rows.select("sequence_id").distinct().count()

    some = sequences()
    monkeypatch.setattr(packing, "PASSED_ON", 1_000_000)
    assert some == sequences()


def test_url_verdicts_follow_rules_then_aliases(spark):
    urls = {1: "https://a.example.net/en/1", 2: "http://B.net/x?q", 3: "https://m.example.com/de/#t", 4: "https://x.org/fr/2",
            5: "https://plain.com/a", 6: "https://plain.com/b", 7: "https://plain.com/c", 8: None, 9: "no-scheme.net/", 10: "x://net"}
    pages = spark.createDataFrame([(i, u, "x") for i, u in urls.items()], "page_id bigint, url string, host string")
    links = spark.createDataFrame([
        (urls[5], "https://hidden.net/"), (urls[6], urls[5]), (urls[7], urls[2]), (urls[7], urls[4]), (None, urls[5])],
        "url string, target string")
    rows = {r.page_id: r for r in url_filter.filter_urls(pages, links).collect()}
    assert {i: (r.rule, r.verdict) for i, r in rows.items()} == {
        1: ("example.net/en/", "allow"), 2: ("net/", "block"), 3: ("example.com/de/", "block"), 4: ("org/fr/", "allow"),
        5: (None, "block"), 6: (None, "block"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow"), 10: (None, "allow")}
    assert (rows[2].host, rows[2].path, rows[8].host, rows[10].host) == ("b.net", "/x", "", "net")


def test_block_decisions_reach_all_aliases(spark):
    chain = [(f"https://c.com/{i}", f"https://c.com/{i + 1}#x") for i in range(60)] + [("https://c.com/60", "HTTP://bad.net/")]
    hub = [(f"https://h.com/{i}", "https://h.com/") for i in range(500)] + [("https://h.com/", "https://ok.example.net/en/")]
    links = spark.createDataFrame([*chain, *hub, ("https://h.com/1", "https://bad.net/2")], "url string, target string")
    pages = spark.createDataFrame([*enumerate(u for u, _ in chain + hub), (9999, "https://c.com/0?other")], "page_id bigint, url string")
    verdicts = {r.page_id: r.verdict for r in url_filter.filter_urls(pages, links).collect()}
    assert all(verdicts[i] == "block" for i in range(61)) and all(verdicts[i] == "allow" for i in [*range(61, 562), 9999])
    assert url_filter.filter_urls(pages.limit(0), links).count() == 0
    assert {r.verdict for r in url_filter.filter_urls(pages, links.limit(0)).collect()} == {"allow"}


def test_links_in_html(spark):
    html = ('<link rel="canonical" href="https://a.com/1"><META http-equiv=refresh content="0; URL=https://b.com/">',
            '<link href="https://c.com/" rel=canonical>', '<link rel="stylesheet" href="https://d.com/x.css">', None)
    pages = spark.createDataFrame([(str(i), h) for i, h in enumerate(html)], "url string, html string")
    assert sorted(map(tuple, url_filter.page_links(pages).collect())) == [
        ("0", "https://a.com/1"), ("0", "https://b.com/"), ("1", "https://c.com/")]


def test_archives_round_trip_in_chunks(spark, tmp_path):
    big = "é<p>\r\n\r\n" * 100_000
    pages = {1: big, 2: "same", 3: "same", 4: None, 5: "", 6: big, 7: "WARC/1.1\r\n"}
    table = spark.createDataFrame([(i, f"http://x/{i}\r\n ü", h) for i, h in pages.items()], "page_id bigint, url string, html string")
    chunks = warc.read_archives(warc.write_archives(table.repartition(3), f"file://{tmp_path}/warc")).collect()
    assert max(len(c.data) for c in chunks) <= warc.CHUNK_BYTES
    ends = {c.record_id: c for c in chunks if c.last}
    assert {i: c.refers_to for i, c in ends.items()} == {1: None, 2: None, 3: 2, 4: None, 5: 4, 6: 1, 7: None}
    for i, html in pages.items():
        data = (html or "").encode()
        assert ends[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        if ends[i].record_type == "response":
            parts = sorted((c.chunk, bytes(c.data)) for c in chunks if c.record_id == i)
            assert b"".join(p for _, p in parts) == data


def test_damaged_archives_are_refused():
    out = io.BytesIO()
    warc.write_record(out, 1, "http://x/", memoryview(b"payload"), None)
    assert [r[4] for r in warc.read_chunks(io.BytesIO(out.getvalue()))] == [b"payload"]
    damaged = gzip.compress(gzip.decompress(out.getvalue()).replace(b"payload", b"paYload"))
    cut = gzip.compress(gzip.decompress(out.getvalue())[:-8])
    for data in (damaged, cut):
        with pytest.raises(ValueError):
            list(warc.read_chunks(io.BytesIO(data)))
