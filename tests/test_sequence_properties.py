"""Property tests: ordered operators against brute-force Python on small, skewed inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import windows
from tidemark.operators.sequence import neighbours_within, prefix_aggregate

# Keys drawn so that one key holds most rows; times collide often.
ROWS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
                          st.integers(0, 40), st.integers(-5, 5)), min_size=1, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, rows):
    return spark.createDataFrame([(k, t, v, i) for i, (k, t, v) in enumerate(rows)],
                                 "k string, t bigint, v bigint, id bigint")


@SETTINGS
@given(ROWS, st.sampled_from(["max", "sum"]), st.booleans(), st.integers(1, 7))
def test_prefix_aggregate_matches_brute_force(spark, rows, how, inclusive, blocks):
    got = {r.id: r.out for r in prefix_aggregate(_df(spark, rows), ["k"], ["t", "id"], "v", how,
                                                 "out", inclusive, blocks=blocks).collect()}
    indexed = [(k, t, v, i) for i, (k, t, v) in enumerate(rows)]
    for k, t, v, i in indexed:
        before = [x[2] for x in indexed if x[0] == k and (x[1], x[3]) < (t, i)]
        vals = before + ([v] if inclusive else [])
        want = (max(vals) if how == "max" else sum(vals)) if vals else None
        assert got[i] == want


@SETTINGS
@given(ROWS, st.integers(1, 6))
def test_neighbours_within_match_brute_force(spark, rows, within):
    df = _df(spark, rows).filter(F.col("k").isNotNull())
    got = {r.id: r for r in neighbours_within(df, ["k"], F.col("t"), ["t", "id"], ["id", "t"],
                                              within, lags=2, leads=1, bucket_us=within).collect()}
    indexed = sorted([(k, t, i) for i, (k, t, v) in enumerate(rows) if k is not None],
                     key=lambda x: (x[0], x[1], x[2]))
    for pos, (k, t, i) in enumerate(indexed):
        same = [x for x in indexed if x[0] == k]
        j = same.index((k, t, i))
        for lag in (1, 2):
            true = same[j - lag] if j - lag >= 0 else None
            rep = got[i][f"prev_{lag}"]
            if true is not None and t - true[1] < within:
                assert rep is not None and rep.id == true[2]
            elif rep is not None:
                assert true is not None and rep.id == true[2]
        true = same[j + 1] if j + 1 < len(same) else None
        rep = got[i]["next_1"]
        if true is not None and true[1] - t < within:
            assert rep is not None and rep.id == true[2]
        elif rep is not None:
            assert true is not None and rep.id == true[2]


@SETTINGS
@given(ROWS, st.sampled_from([(3, 3), (4, 3), (2, 1), (5, 2)]), st.integers(1, 7))
def test_count_windows_match_brute_force(spark, rows, shape, blocks):
    size, slide = shape
    df = _df(spark, rows).filter(F.col("k").isNotNull())
    got = {(r.k, r.rn): r.sum for r in windows.count_window_sum(df, ["k"], ["t", "id"], "v", size, slide,
                                                                 blocks=blocks).collect()}
    want = {}
    for key in {k for k, _, _ in rows if k is not None}:
        vals = [v for _, v in sorted(((t, i), v) for i, (k, t, v) in enumerate(rows) if k == key)]
        for rn in range(slide, len(vals) + 1, slide):
            want[(key, rn)] = sum(vals[max(0, rn - size):rn])
    assert got == want


@SETTINGS
@given(ROWS, st.integers(0, 6), st.integers(1, 7))
def test_sessions_match_brute_force(spark, rows, gap, blocks):
    df = _df(spark, rows).filter(F.col("k").isNotNull()).withColumn("ts", F.timestamp_micros("t"))
    got = {(r.k, r.window_start, r.window_end, r.rows, r.sum) for r in windows.session_sum(
        df, ["k"], "ts", ["ts", "id"], "v", gap, blocks=blocks).collect()}
    import datetime as dt

    def at(us):
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)
    want = set()
    for key in {k for k, _, _ in rows if k is not None}:
        seq = sorted((t, i, v) for i, (k, t, v) in enumerate(rows) if k == key)
        start, last, n, total = None, None, 0, 0
        for t, _, v in seq:
            if start is not None and t - last > gap:
                want.add((key, at(start), at(last + gap), n, total))
                start, n, total = None, 0, 0
            if start is None:
                start = t
            last, n, total = t, n + 1, total + v
        want.add((key, at(start), at(last + gap), n, total))
    assert got == want
