"""Whitening of small made-up vectors, against a library's eigenvectors and the definition."""

from __future__ import annotations

import numpy as np
import pytest

from claimforge.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64])
@pytest.mark.parametrize("kind", ["random", "steps", "equal", "singular", "tiny"])
def test_eigenvectors_of_every_spectrum(size, kind):
    r = np.random.default_rng(size)
    values = {"random": r.random(size), "steps": np.arange(size) + 1.0, "equal": np.ones(size),
              "singular": np.r_[np.ones(size // 2), np.zeros(size - size // 2)], "tiny": 10.0 ** -np.arange(size)}[kind]
    turn, _ = np.linalg.qr(r.standard_normal((size, size)))
    a = turn * values @ turn.T
    a = (a + a.T) / 2
    found, vectors = whitening.eigen(a)
    scale = 1e-13 * max(1, np.abs(a).max())
    assert np.allclose(found, np.linalg.eigvalsh(a)[::-1], atol=scale * size, rtol=0)
    assert np.allclose(a @ vectors, vectors * found, atol=scale * size, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-13)


def test_whitened_vectors_have_unit_covariance(spark):
    r = np.random.default_rng(1)
    x = np.floor(r.standard_normal((300, 6)) @ r.standard_normal((6, 6)) * 50).astype(int) + 1_000_000
    rows = [(k, v) for k, v in enumerate(x.tolist())]
    odd = [(900, None), (901, [1, None, 1, 1, 1, 1]), (902, []), (903, [5, 5])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>").repartition(5)
    vectors = whitening.usable_vectors(table)
    model = whitening.fit(vectors, components=4)
    assert (model.n, model.sums) == (300, x.sum(axis=0).tolist())
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = {v.id: v.whitened for v in model.apply(vectors).collect()}
    assert len(got) == 300
    assert np.allclose(np.abs([got[k] for k in range(300)]), np.abs(want), atol=1e-9)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert model.identity_error(vectors) < 1e-9


def test_tables_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "y"), (3, [float("nan"), 1.0], "z")],
                                  "vec_id long, embedding array<float>, vector string")
    for rows, n in ((table, 2), (table.limit(0), 0), (table.where("vec_id = 3"), 0)):
        model = whitening.fit(whitening.usable_vectors(rows))
        assert model.n == n and len(model.variances) == 0
