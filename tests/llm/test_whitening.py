"""Whitening against plain eigendecomposition, and refined eigenvectors of clustered spectra."""

import math

import numpy as np
import pytest

from fleetlabel.llm.whitening import refined_eigenvectors, whiten
from fleetlabel.session import new_run_dir


@pytest.mark.parametrize("values", [
    np.geomspace(1, 1e-6, 40), np.r_[5.0, 5.0, 5.0, np.linspace(1, 2, 20)], np.r_[3 + np.arange(6) * 1e-9, 1.0, 1.0, 0.0, 0.0], np.ones(5)])
def test_eigenvectors_are_right_to_double_precision(values):
    size = len(values)
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal in the longer type too
        q = q + q @ (np.eye(size) - q.T @ q) / 2
    matrix = (q * values.astype(np.longdouble)) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, x = refined_eigenvectors(matrix)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-16 * size * values.max()
    assert np.abs(x.T @ x - np.eye(size)).max() < 1e-16 * size
    assert np.abs(matrix @ x - x * found).max() < 1e-16 * size * values.max()


def test_close_eigenvalues_get_their_own_vectors():
    """Gaps of 1e-9 are far below single precision."""
    size = 12
    q = np.linalg.qr(np.random.default_rng(2).normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(3):
        q = q + q @ (np.eye(size) - q.T @ q) / 2
    values = (2 - np.arange(size) * 1e-9).astype(np.longdouble)
    x = refined_eigenvectors((q * values) @ q.T)[1]
    assert np.abs(np.abs((x * q).sum(axis=0)) - 1).max() < 1e-14
    assert np.abs(np.abs(q.T @ x) - np.eye(size)).max() < 1e-8


def _table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string, n int, id int").repartition(4)


def test_against_plain_statistics(spark):
    rng = np.random.default_rng(4)
    usable = [(i, rng.normal(size=6).round(2).tolist()) for i in range(200)]
    usable += [(1000 + i, usable[3][1]) for i in range(90)] + [(None, usable[5][1]), (7, usable[7][1])]
    odd = [(2000, None), (2001, [None] + [0.5] * 5), (2002, [math.nan] + [0.5] * 5), (2003, [math.inf] + [0.5] * 5), (2004, []), (2005, [1.0])]
    rows = whiten(spark, _table(spark, [(*r, "a", 1, 2) for r in usable + odd]), new_run_dir(spark, "test")).collect()
    grid = {i: tuple(math.floor(256 * float(np.float32(c))) for c in v) for i, v in usable}
    x = np.array(sorted(set(grid.values())), float)
    e, v = np.linalg.eigh(np.cov(x.T, bias=True))
    e, v = e[::-1], v[:, ::-1]
    assert len(rows) == 4 * len(usable) and {r.n for r in rows} == {len(x)} and {r.identity_error < 1e-9 for r in rows} == {True}
    sign = {}
    for r in rows:
        own = np.array(grid[r.vec_id])
        k = r.component - 1
        expected = (own - x.mean(axis=0)) @ v[:, k] / math.sqrt(e[k])
        if abs(expected) > 1e-6:
            assert sign.setdefault(k, r.whitened * expected > 0) == (r.whitened * expected > 0)
        assert abs(abs(r.whitened) - abs(expected)) < 1e-9
        assert r.deviation == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(own, x.sum(axis=0)))
        assert abs(r.explained - e[k] / e.sum()) < 1e-12


@pytest.mark.parametrize("rows, components", [
    ([], set()), ([(1, None)], set()), ([(1, [1.0, 2.0]), (2, [1.0, 2.0])], set()), ([(1, [1.0, 2.0]), (2, [3.0, 2.0])], {1}),
    ([(1, [1e30, 0.0]), (2, [-1e30, 0.0]), (3, [0.0, 1.0])], {1})])
def test_odd_tables(spark, rows, components):
    found = whiten(spark, _table(spark, [(*r, "a", 1, 2) for r in rows]), new_run_dir(spark, "test")).collect()
    assert {r.component for r in found} == components and all(math.isfinite(r.whitened) for r in found)
