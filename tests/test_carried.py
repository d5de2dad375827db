import random
import tempfile

import pytest

from tests.oracle import rows_of_spark
from tests.test_streaming import _chunked_copy
from tidemark.operators.stats import HISTOGRAM_QUANTILES
from tidemark.operators.windows import session_sum
from tidemark.plans import count_lines
from tidemark.streaming import jobs
from tidemark.streaming.stateful import CountWindows, Sessions


def _batches(spark, rows, cuts):
    """Rows of (second, word, n) as micro-batches cut at the given places."""
    for start, end in zip([0, *cuts], [*cuts, len(rows)]):
        yield spark.createDataFrame([(i, float(t), w, n) for i, (t, w, n) in enumerate(rows) if start <= i < end],
                                    "line_id bigint, t double, word string, n bigint").selectExpr(
            "line_id", "timestamp_micros(CAST(t * 1000000 AS BIGINT)) AS arrival_ts", "word", "n")


@pytest.mark.parametrize("cuts", [[1, 40, 41], [100, 100, 250]])
def test_sessions_and_count_windows_do_not_depend_on_batches(spark, cuts):
    pick, t = random.Random(3), 0.0
    rows = []
    for _ in range(300):
        t += pick.choice([0, 0.5, 1, 4, 5, 5.5, 9])
        rows.append((t, pick.choice(["hot", "hot", "hot", "rare"]), pick.randrange(9)))
    sessions, windows = (kind(tempfile.mkdtemp(prefix="run-carried-"), *args) for kind, args in (
        (Sessions, (5_000_000, 20_000_000)), (CountWindows, (4, 3))))
    for batch_id, batch in enumerate(_batches(spark, rows, cuts)):
        for _ in range(1 + batch_id % 2):  # every other batch runs twice
            sessions(batch, batch_id)
        windows(batch, batch_id)
    whole = next(_batches(spark, rows, []))
    want = session_sum(whole, ["word"], "arrival_ts", ["arrival_ts", "line_id"], "n", 5_000_000)
    assert rows_of_spark(sessions.results(spark, True), want.columns) == rows_of_spark(want, want.columns)
    assert 0 < sessions.results(spark, False).count() < want.count()
    sums = set()
    for word in ("hot", "rare"):
        own = [n for _, w, n in rows if w == word]
        sums |= {(word, i, sum(own[max(0, i - 4):i])) for i in range(3, len(own) + 1, 3)}
    found = [tuple(r) for r in windows.results(spark).select("word", "rn", "sum").collect()]
    assert set(found) == sums and len(found) == len(sums)


def test_late_rows_go_to_a_table_of_their_own(spark):
    sink = Sessions(tempfile.mkdtemp(prefix="run-carried-"), 5_000_000, 10_000_000)
    for batch_id, batch in enumerate(_batches(spark, [(0, "a", 1), (100, "a", 1), (50, "a", 1), (95, "a", 2)], [2])):
        sink(batch, batch_id)
    assert sink.tables.every(spark, "late").count() == 1
    assert sorted((r.rows, r.sum) for r in sink.results(spark, True).collect()) == [(1, 1), (2, 3)]


def test_metrics_of_every_batch(spark, sf001):
    src, work = _chunked_copy(spark, sf001, "sensor_readings", ["arrival_ts", "reading_id"], 3)
    jobs.monitored_readings(spark, sf001, work, source_path=src, pace=1)
    sink = jobs.MonitoredSink(f"{work}/monitor", "reading")
    rows = sink.tables.every(spark, "rows").select("batch_id", "reading").collect()
    metrics = {r.batch_id: r for r in sink.tables.every(spark, "metrics").collect()}
    assert len(metrics) == 3

    def near(values, found):
        values = sorted(values)
        for name, q in HISTOGRAM_QUANTILES:
            low, high = (values[min(len(values) - 1, max(0, int((q + d) * len(values))))] for d in (-0.002, 0.002))
            assert low <= found[name] <= high, name
    for batch_id, m in metrics.items():
        values = [r.reading for r in rows if r.batch_id == batch_id and r.reading is not None]
        assert (m.events, m.n, m.max) == (sum(r.batch_id == batch_id for r in rows), len(values), max(values))
        assert m["mean"] == pytest.approx(sum(values) / len(values)) and m.stddev > 0
        near(values, m)
    near([r.reading for r in rows if r.batch_id < 2 and r.reading is not None], sink.between(spark, 0, 1).first())


def test_stream_sessions_equal_the_table_job(spark, sf001):
    src, work = _chunked_copy(spark, sf001, "count_lines", ["arrival_ts", "line_id"], 4)
    want = count_lines.arrival_session_sum(spark, sf001)
    assert rows_of_spark(jobs.closed_sessions(spark, sf001, work, source_path=src, pace=1), want.columns) == rows_of_spark(want, want.columns)
