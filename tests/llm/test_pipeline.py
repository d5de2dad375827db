import os

from corpus_pipeline import STAGES, one_of_each_group, run
from tidemark.llm.near_duplicates import run_shape


def test_stages_keep_the_columns_and_run_on_odd_rows(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/odd"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, data)
        assert docs.columns == columns
    assert 0 < docs.count() < before
    assert STAGES[0][1](spark, docs.limit(0), data).count() == 0


def test_run_packs_what_is_left(spark):
    packed = run(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 1024


def test_near_copies_from_80_percent_on_are_dropped(spark, docs_of):
    # Each changed word takes five of 200 shingles: similarities of 180/220 (0.82) and 175/225 (0.78).
    def copy(family, changed):
        return " ".join(f"x{i}" if i % 30 == 10 and i // 30 < changed else f"f{family}w{i}" for i in range(204))
    docs = docs_of([(10 * f + n, copy(f, 4 + f % 2 if n else 0)) for f in range(20) for n in (0, 1)])
    kept = {r.doc_id for r in one_of_each_group(spark, docs, "").collect()}
    assert kept == {10 * f for f in range(20)} | {10 * f + 1 for f in range(1, 20, 2)}
    assert run_shape(85) == (24, 6) and run_shape(80) == (29, 5)
