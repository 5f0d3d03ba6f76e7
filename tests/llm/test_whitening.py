import math

import numpy as np
import pytest

from adkpi.llm import spectrum, whitening

NAN, INF = math.nan, math.inf


@pytest.mark.parametrize("values", [
    [5, 3, 1, 0.5], [2, 2, 2, 1, 1], [1, 1 - 1e-9, 1 - 2e-9, 0.5], [4, 0, 0, 0], [1e12, 1, 1e-3], [3], [7, 7, 7],
])
def test_eigenpairs_of_known_spectra(values):
    size = len(values)
    basis = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
    matrix = basis @ np.diag(values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    for shift in (0.7, -0.1, 1.5, 1e6):
        assert spectrum.positive_pivots(matrix - shift * np.eye(size)) == sum(v > shift for v in values)
    got, vectors = spectrum.leading_eigenpairs(matrix, 3)
    wanted = [v for v in sorted(values, reverse=True) if v > 1e-13 * max(values)][:3]
    assert got == pytest.approx(wanted, rel=1e-9, abs=1e-12 * max(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(wanted))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * got).max() < 1e-12 * max(values)


def test_no_spectrum():
    assert len(spectrum.leading_eigenpairs(np.zeros((3, 3)), 2)[0]) == 0


def table(spark, vectors):
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string, n int").repartition(3)


@pytest.mark.parametrize("scale", [1, 1e6])
def test_whitening_equals_plain_algebra(spark, scale):
    rng = np.random.default_rng(1)
    sound = (rng.standard_normal((60, 12)) @ np.diag(np.arange(1, 13)) * scale).astype(np.float32)
    odd = [None, [], [1.0] * 11 + [None], [NAN] * 12, [INF] + [0.0] * 11, [1.0, 2.0], [1e30] * 12]
    got = whitening.whitened(table(spark, [v.tolist() for v in sound] + [sound[0].tolist()] + odd)).collect()
    data = np.vstack([sound, sound[:1]]).astype(np.float64)
    x = [[math.floor(1024 * c) + 100_000 for c in row] for row in data]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    centred = np.array([[v - s / n for v, s in zip(row, sums)] for row in x])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 8 * n and {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    for r in got:
        row = 0 if r.vec_id == 60 else r.vec_id
        value, vector = values[-r.component], vectors[:, -r.component]
        assert int(r.deviation) == sum((n * v - s) ** 2 for v, s in zip(x[row], sums))
        assert abs(r.whitened) == pytest.approx(abs(centred[row] @ vector) / value**0.5, rel=1e-6, abs=1e-8)
        assert r.explained == pytest.approx(value / values.sum(), rel=1e-9)


def test_vectors_without_variance_have_no_components(spark):
    assert whitening.whitened(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whitened(table(spark, [[1.0, 2.0], [1.0, 4.0]])).count() == 2
    assert whitening.whitened(table(spark, [None, []])).count() == 0
    assert whitening.whitened(table(spark, [[1.0]]).where("vec_id < 0")).count() == 0
