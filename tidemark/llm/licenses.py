"""Licence notices in documents, found by their rarest words.

Every licence text is a template: a sequence of words with a phrase that must be there
in full. How rare a word is follows from the number of documents that hold it. The
rarest words of each template are its anchors, kept in an index with their positions.
An anchor found in a document points to where the template would have to begin;
where enough anchors of one template point to the same place, its words are compared
there and its mandatory phrase is verified.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.components import saved
from tidemark.sources.tables import table_path

#: Phrases that count wherever their words stand in a row, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Wording of public licence notices: label, notice, and the phrase that must stand in it unchanged.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files", "permission is hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
     "mozilla public license v 2 0"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-nc-nd-4.0", "licensed under cc by nc nd 4 0", "cc by nc nd 4 0"),
    ("cc0-1.0", "released under cc0 1 0 universal", "cc0 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
]

ANCHORS = 3
#: Words are what stands between these: runs of ASCII characters other than digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _templates() -> list[tuple[int, str, bool, list[str], int, int]]:
    """Number, label, whether it is a base phrase, words, and first and last word of the mandatory phrase."""
    rows = []
    for label, text, phrase, base in [*((v, k, k, True) for k, v in PHRASES.items()), *((*n, False) for n in NOTICES)]:
        words = text.split()
        start = len(re.match(r"(.*?)\b" + re.escape(phrase) + r"\b", text)[1].split())
        rows.append((len(rows), label, base, words, start, start + len(phrase.split())))
    return rows


def _anchors(templates: list, frequency: dict[str, int]) -> list[tuple[str, int, int, int]]:
    """Postings of the index: word, template, position, and how many anchors have to agree."""
    postings = []
    for number, _, _, words, start, end in templates:
        # Only words of the mandatory phrase: a notice without them does not count anyway.
        rarest = sorted(range(start, end), key=lambda i: (frequency.get(words[i], 0), i))[:ANCHORS]
        postings += [(words[i], number, i, len(rarest)) for i in rarest]
    return postings


def _joined(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its licence phrases and notices.

    Columns: the id, ``n_words``, ``n_base`` (places of ``PHRASES``), ``first_word`` and
    ``last_word`` (the smallest and largest start of such a place; null if there is
    none), ``base_labels``, ``labels`` (those of notices too) and ``score``: the share of
    the best notice's or phrase's words that stand in their place, 0 without any.
    Labels are distinct, sorted and joined by commas. Null and empty texts have no
    words. There is one row per input row, also for rows that share an id or have none.
    Other columns are ignored.
    """
    spark, templates = docs.sparkSession, _templates()
    vocabulary = sorted({w for t in templates for w in t[3]})
    # lower() treats A-Z as wanted; no licence word has a letter that another character turns into.
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), BETWEEN_WORDS), "")
    # A number for each licence word, 0 for any other: a place in the text is looked up directly.
    codes = F.transform("words", lambda w: F.when(w.isin(vocabulary), F.hash(w)).otherwise(0))
    scanned = saved(docs.select(F.col(id_col).alias("id"), words.alias("words"))
                    .select("id", F.size("words").cast("bigint").alias("n_words"), codes.alias("codes"),
                            F.monotonically_increasing_id().alias("row")), "licenses")

    # One row per licence word, of which there are about a hundred.
    listed = spark.createDataFrame([(w,) for w in vocabulary], "word string").withColumn("code", F.hash("word"))
    frequency = {r["word"]: r["n"] for r in scanned.select(F.explode(F.array_distinct("codes")).alias("code"))
                 .groupBy("code").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(listed), "code").collect()}
    postings = _anchors(templates, frequency)
    index = spark.createDataFrame(postings, "word string, template int, position int, needed int").withColumn("code", F.hash("word"))
    known = spark.createDataFrame(templates, "template int, label string, base boolean, wording array<string>, key_from int, key_to int")
    known = known.withColumn("wording", F.transform("wording", lambda w: F.hash(w)))

    anchors = [r["code"] for r in index.select("code").distinct().collect()]
    spots = F.filter(F.transform("codes", lambda c, i: F.when(c.isin(anchors), F.struct(i.alias("at"), c.alias("code")))),
                     lambda s: s.isNotNull())
    hits = (scanned.select("row", spots.alias("spots")).select("row", F.inline("spots"))
            .join(F.broadcast(index), "code")
            .groupBy("row", "template", (F.col("at") - F.col("position")).alias("start"))
            .agg(F.count(F.lit(1)).alias("agreeing"), F.first("needed").alias("needed"))
            .filter("agreeing = needed").join(F.broadcast(known), "template")
            .groupBy("row").agg(F.collect_list(F.struct("label", "base", "wording", "key_from", "key_to", "start")).alias("places")))
    judged = F.transform("places", lambda p: F.struct(
        p["label"].alias("label"), p["base"].alias("base"), p["start"].alias("start"),
        F.transform(p["wording"], lambda w, i: F.coalesce(F.get("codes", p["start"] + i) == w, F.lit(False))).alias("fits"),
        p["key_from"].alias("key_from"), p["key_to"].alias("key_to")))
    sure = F.filter(judged, lambda p: F.forall(F.slice(p["fits"], p["key_from"] + 1, p["key_to"] - p["key_from"]), lambda f: f))
    found = (scanned.join(hits, "row").withColumn("sure", sure)
             .withColumn("base", F.filter("sure", lambda p: p["base"]))
             .select("row", F.size("base").cast("bigint").alias("n_base"),
                     F.array_min("base.start").cast("bigint").alias("first_word"),
                     F.array_max("base.start").cast("bigint").alias("last_word"),
                     _joined(F.col("base.label")).alias("base_labels"), _joined(F.col("sure.label")).alias("labels"),
                     F.array_max(F.transform("sure", lambda p: F.size(F.filter(p["fits"], lambda f: f)) / F.size(p["fits"]))).alias("score")))
    return scanned.select("row", "id", "n_words").join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"),
        "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document of the corpus."""
    return scan_licenses(spark.read.parquet(table_path(data_dir, "documents")))
