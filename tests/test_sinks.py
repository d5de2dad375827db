import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tidemark.plans import alerts, readings, word_events, words
from tidemark.sources.tables import scan_table


def _out():
    return tempfile.mkdtemp(prefix="run-sink-")


def test_length_outputs_one_folder_per_tag(spark, sf001):
    out = _out() + "/tokens"
    tokens = words.word_length_side_outputs(spark, sf001)
    words.write_length_outputs(tokens, out)
    back = spark.read.parquet(out)
    assert {r.tag for r in back.select("tag").distinct().collect()} == {"long", "five", "short"}
    assert back.count() == tokens.count()
    assert spark.read.parquet(f"{out}/tag=five").filter(F.length("word") != 5).count() == 0


def test_parsed_and_rejects_in_one_pass(spark, sf001):
    out = _out() + "/parsed"
    word_events.write_parsed_with_rejects(spark, sf001, out)
    back = spark.read.parquet(out)
    assert back.count() == scan_table(spark, sf001, "word_lines").count()
    assert back.filter(F.col("output") == "events").count() == \
        word_events.parse_word_event_lines(spark, sf001).count()
    assert back.filter(F.col("output") == "rejects").count() == \
        word_events.word_line_rejects(spark, sf001).count()


def test_lateness_outputs(spark, sf001):
    out = _out()
    word_events.write_lateness_outputs(spark, sf001, out)
    late = spark.read.parquet(f"{out}/late")
    per_window = word_events.late_rows_per_window(spark, sf001)
    assert late.count() == per_window.agg(F.sum("late_rows")).first()[0]
    assert spark.read.parquet(f"{out}/sums").count() == word_events.late_data_side_output(spark, sf001).count()


def test_day_bounds_of_today(spark):
    start, end = readings.day_bounds(None, "Asia/Shanghai")
    row = spark.range(1).select(start.alias("s"), end.alias("e")).first()
    today = (dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=8)).strftime("%Y-%m-%d")
    assert row.s == f"{today} 00:00:00" and row.e == f"{today} 23:59:59"


def test_result_sink_for_tables_and_streams(spark, sf001):
    from tidemark.sources.tables import stream_table
    from tidemark.streaming.runner import result_sink, run
    out = _out()
    counts = words.batch_word_count(spark, sf001)
    result_sink(counts, "table", f"{out}/batch")
    assert spark.read.parquet(f"{out}/batch").count() == counts.count()
    result_sink(counts, "noop")
    lines = stream_table(spark, sf001, "corpus_lines").select("line_id", "value")
    run(result_sink(lines, "table", f"{out}/stream"), f"{out}/checkpoint")
    assert spark.read.parquet(f"{out}/stream").count() == scan_table(spark, sf001, "corpus_lines").count()
