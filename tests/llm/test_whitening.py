"""Whitening against NumPy's own eigenvectors."""

import numpy as np
import pytest

from listwash.llm import whitening
from listwash.llm.bidiagonal import right_singular


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64])
@pytest.mark.parametrize("values", ["random", "equal", "close", "few"])
def test_solver_equals_numpy(size, values):
    rng = np.random.default_rng(size)
    own = {"random": rng.random(size), "equal": np.full(size, 3.0), "close": 2 + 1e-13 * np.arange(size), "few": rng.choice([0.0, 1.0, 5.0], size)}[values]
    left, right = (np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(2))
    a = np.linalg.qr((left * own) @ right, mode="r")
    found, v = right_singular(a)
    scale = max(own.max(), 1e-9) ** 2
    assert np.allclose(found, np.linalg.svd(a, compute_uv=False) ** 2, rtol=0, atol=1e-13 * scale)
    assert np.allclose(v.T @ v, np.eye(size), atol=1e-8)
    assert np.allclose(a.T @ (a @ v), v * found, atol=1e-12 * scale)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    mixed = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 1e6
    rows = [(i, x.tolist(), 1.0) for i, x in enumerate(mixed)] + [(300 + i, mixed[0].tolist(), 1.0) for i in range(150)]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    return spark.createDataFrame(rows + [(900 + i, x, 1.0) for i, x in enumerate(odd)], "vec_id long, x array<double>, whitened double").repartition(3)


def test_whitened_vectors_have_unit_variance(vectors):
    distinct = whitening.distinct_vectors(vectors, "x")
    model = whitening.fit(distinct)
    rows = whitening.whiten(vectors, "x", model, 4).collect()
    assert model.n == 300 and sorted(r.vec_id for r in rows) == list(range(450))
    once = np.array([r.whitened for r in rows if r.vec_id < 300])
    assert np.allclose(np.cov(once.T, bias=True), np.eye(4), atol=1e-6)
    x = np.array([r.x for r in rows if r.vec_id < 300])
    assert np.allclose(model.explained(), np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1] / np.cov(x.T, bias=True).trace())
    assert whitening.identity_error(distinct, model, 4) < 1e-6


def test_whole_numbers_that_never_vary_give_null(spark):
    vectors = spark.createDataFrame([(i, [i % 5, 7, 10**12 + i % 3]) for i in range(60)], "vec_id long, x array<long>")
    distinct = whitening.distinct_vectors(vectors, "x")
    model = whitening.fit(distinct)
    rows = whitening.whiten(vectors, "x", model, 9).collect()
    assert model.n == 15 and len(rows) == 60
    assert all(r.whitened[2] is None and None not in r.whitened[:2] for r in rows)
    assert whitening.identity_error(distinct, model, 9) < 1e-12


def test_no_vectors(spark):
    nothing = spark.createDataFrame([(1, None)], "vec_id long, x array<float>")
    distinct = whitening.distinct_vectors(nothing, "x")
    model = whitening.fit(distinct)
    assert model.n == 0 and whitening.identity_error(distinct, model, 4) == 0
    assert whitening.whiten(nothing, "x", model, 4).collect() == []
