import tempfile

from tidemark.__main__ import main


def test_cli_writes_result_table(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-cli-") + "/counts"
    main(["words.batch_word_count", "--data", sf001, "--out", out])
    assert spark.read.parquet(out).columns == ["word", "count"]
    assert spark.read.parquet(out).count() > 0
