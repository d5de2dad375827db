from pyspark.sql import functions as F

from tidemark.operators import text
from tidemark.plans import words
from tests.oracle import assert_same


def test_tokenize_edge_cases(spark):
    # Text made up for the test.
    df = spark.createDataFrame(
        [(1, "--a b--"), (2, ""), (3, "--"), (4, "café a_1"), (5, "Hello, WORLD hello")],
        "line_id bigint, value string")
    got = {(r.line_id, r.pos, r.word) for r in text.tokenize(df).collect()}
    assert got == {(1, 1, "a"), (1, 2, "b"), (4, 1, "caf"), (4, 2, "a_1"),
                   (5, 1, "hello"), (5, 2, "world"), (5, 3, "hello")}


def test_word_count_matches_sql(spark, sf001):
    assert_same(words.batch_word_count(spark, sf001), sf001, words.WORD_COUNT_SQL)


def test_word_tokens_matches_sql(spark, sf001):
    assert_same(words.word_tokens(spark, sf001), sf001, words.WORD_TOKENS_SQL)


def test_running_word_count_matches_sql(spark, sf001):
    assert_same(words.running_word_count(spark, sf001), sf001, words.RUNNING_WORD_COUNT_SQL)


def test_running_count_hot_word_across_blocks(spark):
    # one word dominates and spans many blocks
    rows = [(i, i, "hot" if i % 4 else f"w{i % 3}") for i in range(1, 400)]
    df = spark.createDataFrame(rows, "line_id bigint, t bigint, word string") \
              .withColumn("pos", F.lit(1))
    got = text.running_word_count(df, order=["t", "line_id", "pos"], blocks=9).collect()
    seen = {}
    for r in sorted(got, key=lambda r: r.t):
        seen[r.word] = seen.get(r.word, 0) + 1
        assert r["count"] == seen[r.word]


def test_length_routing_and_short_count(spark, sf001):
    assert_same(words.word_length_side_outputs(spark, sf001), sf001, words.WORD_LENGTH_TAGS_SQL)
    assert_same(words.short_word_count(spark, sf001), sf001, words.SHORT_WORD_COUNT_SQL)


def test_running_count_shuffles_the_input_once(spark, sf001):
    plan = words.running_word_count(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # One exchange for the rows; the others carry the summary of blocks.
    assert plan.count("Exchange hashpartitioning") <= 4
