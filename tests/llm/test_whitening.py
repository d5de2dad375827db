"""Whitening against numpy's eigenvalues and exact whole numbers."""

import numpy as np
import pytest

from tidemark.llm import whitening


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (7, 7), (12, 5), (64, 64)])
def test_components_equal_eigenvectors(size, rank):
    pick = np.random.default_rng(size + rank)
    factor = pick.normal(size=(size, rank)) * 10.0 ** pick.integers(-3, 4, rank)
    matrix = factor @ factor.T
    values, directions = whitening.principal_components(matrix)
    want = np.linalg.eigvalsh(matrix)[::-1]
    assert len(values) == rank and np.abs(values - want[:rank]).max() < 1e-12 * want[0]
    assert np.abs(directions.T @ directions - np.eye(rank)).max() < 1e-9
    assert np.abs((directions * values) @ directions.T - matrix).max() < 1e-12 * want[0]


def test_no_variance_gives_no_components():
    assert [len(whitening.principal_components(np.zeros((k, k)))[0]) for k in (0, 1, 3)] == [0, 0, 0]


def test_whitening(spark):
    pick = np.random.default_rng(5)
    x = 1_000_000 + np.floor(pick.normal(size=(400, 6)) @ pick.normal(size=(6, 6)) * 20).astype(int)
    x[300:] = x[0]  # copies count once
    rows = [(i, v.tolist(), "x", 0) for i, v in enumerate(x)] + [(900, None, "x", 0), (901, [1, None], "x", 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<bigint>, id string, n int").repartition(5)
    got = whitening.whiten(table, components=4).collect()
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    want = (x - fit.mean(axis=0)) @ directions / np.sqrt(values)
    assert len(got) == 4 * len(x)
    found = np.zeros((len(x), 4))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and int(r.deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], total))
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-10
    signs = np.sign((found * want[:, :4]).sum(axis=0))
    assert np.abs(found * signs - want[:, :4]).max() < 1e-9


def test_odd_vectors(spark):
    schema = "vec_id string, embedding array<bigint>"
    empty = [[], [("a", None)], [("a", [3, 4]), ("b", [3, 4])], [("a", [])]]
    assert [whitening.whiten(spark.createDataFrame(rows, schema)).count() for rows in empty] == [0] * 4
    uneven = whitening.whiten(spark.createDataFrame([("a", [1]), ("b", [1, 2]), (None, [1, 0])], schema)).collect()
    assert sorted((r.vec_id or "", r.component, round(abs(r.whitened), 9)) for r in uneven) == [
        ("", 1, 0.707106781), ("a", 1, 0.707106781), ("b", 1, 1.414213562)]


def test_fixed_point(spark):
    rows = [([0.5, -0.01],), (None,), ([1.0, None],), ([float("nan")],), ([float("inf")],), ([1e30],), ([],)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in table.select(whitening.fixed_point("v", 64)).collect()] == [
        [32, -1], None, None, None, None, [whitening.LARGEST], []]
