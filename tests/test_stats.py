import math
import random

import pytest

from tidemark.operators import stats


def _quantile(values, q):
    place = (len(values) - 1) * q
    low, high = values[math.floor(place)], values[math.ceil(place)]
    return low + (high - low) * (place - math.floor(place))


@pytest.mark.parametrize("kind", ["spread", "one hot value", "few", "all equal"])
def test_histogram_equals_sorted_values(spark, kind):
    pick = random.Random(kind)
    values = {"spread": [pick.gauss(0, 50) for _ in range(5_000)], "few": [3.0, 1.0], "all equal": [7.5] * 300,
              "one hot value": [60.0] * 2_000 + [pick.random() * 100 for _ in range(1_000)]}[kind]
    got = stats.exact_histogram(spark.createDataFrame([(v,) for v in values], "v double"), "v").first()
    values.sort()
    assert (got.n, got.min, got.max) == (len(values), values[0], values[-1])
    assert [got[name] for name, _ in stats.HISTOGRAM_QUANTILES] == pytest.approx([_quantile(values, q) for _, q in stats.HISTOGRAM_QUANTILES])


def test_histogram_of_nothing(spark):
    assert tuple(stats.exact_histogram(spark.createDataFrame([], "v double"), "v").first()) == (0, *[None] * 10)


@pytest.mark.parametrize("keep", [0, 1, 77, 999, 1000, 2000])
def test_latest_rows(spark, keep):
    pick = random.Random(1)
    rows = [(pick.randrange(40), i) for i in range(1_000)]  # many rows share a time
    found = stats.latest(spark.createDataFrame(rows, "t bigint, id bigint"), ["t", "id"], keep).collect()
    assert sorted(map(tuple, found)) == sorted(rows)[max(0, 1_000 - keep):]
