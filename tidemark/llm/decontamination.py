"""Finding benchmark questions in training text, also with other numbers and names.

Texts become templates: numbers, names and units give way to typed placeholders, and
all other words are lower-cased. Windows of six words are hashed twice, as template
and as plain lower-cased words, which also finds text in other case. The windows of
all documents meet those of the benchmark in a hash join. A placeholder can hide any
word, so the words behind them are compared next: along one run of adjacent windows,
each word of the question must stand for the same word of the document and the other way
round, and windows that hold a word for which this fails do not count. A question counts as leaked if
the others cover at least half of its windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.components import saved
from tidemark.sources.tables import table_path

WINDOW = 6
MIN_COVERAGE = 0.5
#: A template window needs this many words besides placeholders, or any row of numbers would match another.
MIN_PLAIN = 2
#: Benchmark windows that are sent to all executors at a time; about 100 bytes each.
BROADCAST_WINDOWS = 500_000

#: Tokens are runs of letters and digits.
BETWEEN_TOKENS = r"[^\p{L}\p{M}0-9]+"
UNITS = ["mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
         "mg", "g", "kg", "gram", "grams", "pound", "pounds", "ounce", "ounces", "ton", "tons",
         "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons",
         "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
         "month", "months", "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros", "percent"]
SLOTS = ["<number>", "<name>", "<unit>"]


def _tokens(text: Column | str) -> Column:
    return F.array_remove(F.split(text, BETWEEN_TOKENS), "")


def _template(token: Column) -> Column:
    """A token's placeholder, or the token in lower case. Words with a capital count as names."""
    low = F.lower(token)
    # Tokens begin with a letter or a digit, and ASCII digits sort before ":", letters after it.
    return (F.when(token < ":", SLOTS[0]).when(low != token, SLOTS[1])
            .when(low.isin(UNITS), SLOTS[2]).otherwise(low))


def _windows(texts: DataFrame, size: int, keep: list[str], min_plain: int = 0) -> DataFrame:
    """One row per window and form: ``keep``, its place ``at``, its ``hash`` and all ``tokens`` of the text.

    The forms are the template and the plain words; a window without placeholders has one. The
    template is left out where fewer than ``min_plain`` of its words are no placeholders.
    """
    tokens = texts.select(*keep, _tokens("text").alias("tokens"))
    template = tokens.filter(F.size("tokens") >= size).withColumn(
        "template", F.transform("tokens", lambda t: F.xxhash64(_template(t)))).withColumn(
        "plain", F.transform("tokens", lambda t: F.xxhash64(F.lower(t))))
    starts = template.select("*", F.posexplode("template").alias("at", "_")).filter(
        F.col("at") <= F.size("template") - size)
    forms = [F.xxhash64(*[F.get(form, F.col("at") + k) for k in range(size)]) for form in ("template", "plain")]
    if min_plain:
        plain = F.filter(F.slice("tokens", F.col("at") + 1, size), lambda t: ~_template(t).isin(SLOTS))
        forms[0] = F.when(F.size(plain) >= min_plain, forms[0])
    hashes = F.array_distinct(F.array_compact(F.array(*forms)) if min_plain else F.array(*forms))
    return starts.select(*keep, "tokens", "at", F.explode(hashes).alias("hash"))


def _consistent(found: DataFrame) -> DataFrame:
    """Windows whose words stand for the same words throughout their run of adjacent windows.

    The outermost word of a run may belong to the text around a quote; if it differs
    from the question's, it speaks against its own window only.
    """
    line = ["id", "item", "shift"]
    end = F.col("item_at") + F.size("asked") - 1
    # All steps group by these two columns and more, so rows move once.
    found = found.repartition("id", "item").withColumn(
        "run", F.col("item_at") - F.dense_rank().over(Window.partitionBy(*line).orderBy("item_at")))
    run = Window.partitionBy(*line, "run")
    words = found.withColumn("begins", F.min("item_at").over(run)).withColumn("ends", F.max(end).over(run)).select(
        *line, "run", "item_at", "begins", "ends", F.posexplode(F.arrays_zip("asked", "given")).alias("k", "pair"))
    place, word, given = F.col("item_at") + F.col("k"), F.col("pair.asked"), F.lower("pair.given")
    words = words.select(*line, "run", "item_at", word.alias("word"), given.alias("given"), (
        ((place == F.col("begins")) | (place == F.col("ends"))) & (F.lower(word) != given)).alias("outer"))
    broken = F.lit(False)
    for word, other in (("word", "given"), ("given", "word")):
        same = Window.partitionBy(*line, "run", word)
        inner = F.when(~F.col("outer"), F.lower(other))
        words = words.withColumn(f"low_{other}", F.min(inner).over(same)).withColumn(f"high_{other}", F.max(inner).over(same))
        low = F.col(f"low_{other}")
        broken = broken | F.coalesce((low != F.col(f"high_{other}")) | (F.lower(other) != low), F.lit(False))
    return (words.groupBy(*line, "item_at").agg(F.max(broken).alias("broken"))
            .filter("NOT broken"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text",
               broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """One row per document and benchmark item found in it: the two ids and ``coverage``.

    ``coverage`` is the share of the item's windows found with consistent words.
    Items of fewer than six words are looked for as a whole; items and documents
    without words match nothing. Rows without an id are ignored; rows that share an id
    are one document or item. A benchmark of any size is worked through in blocks that
    executors can hold; documents are read once for each block.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    items = items.filter("item IS NOT NULL AND text IS NOT NULL").withColumn(
        "size", F.least(F.lit(WINDOW), F.size(_tokens("text"))))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
    # At most WINDOW rows: the number of items of each size.
    sizes = sorted(r["size"] for r in items.filter("size > 0").select("size").distinct().collect())
    found = None
    for size in sizes:
        asked = saved(_windows(items.filter(F.col("size") == size), size, ["item"], MIN_PLAIN).select(
            "item", F.col("at").alias("item_at"), "hash", F.slice("tokens", F.col("at") + 1, size).alias("asked")), "leaks")
        blocks = asked.count() // broadcast_windows + 1
        for block in range(blocks):
            part = asked.filter(F.pmod("hash", F.lit(blocks)) == block)
            hits = _windows(texts, size, ["id"]).join(F.broadcast(part), "hash").select(
                "id", "item", "item_at", (F.col("at") - F.col("item_at")).alias("shift"), "asked",
                F.slice("tokens", F.col("at") + 1, size).alias("given"))
            found = hits if found is None else found.unionByName(hits)
    if found is None:
        return texts.select(F.col("id").alias(id_col), F.lit(None).cast(items.schema["item"].dataType).alias(item_col),
                            F.lit(0.0).alias("coverage")).limit(0)
    found = saved(found, "leaks")

    total = (items.filter("size > 0").groupBy("item")
             .agg(F.max(F.size(_tokens("text")) - F.col("size") + 1).alias("windows")))
    return (_consistent(found).groupBy("id", "item")
            .agg(F.count_distinct("item_at").alias("seen")).join(total, "item")
            .withColumn("coverage", F.least(F.lit(1.0), F.col("seen") / F.col("windows")))
            .filter(F.col("coverage") >= MIN_COVERAGE)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents of the corpus."""
    docs, benchmark = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return find_leaks(docs, benchmark)
