"""Whitening against NumPy's eigenvectors, on made-up vectors, odd ones among them."""

import math

import numpy as np
import pytest

from silverline.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, size string, n string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    rows = (rng.normal(size=(90, 6)) * [3, 2, 1, 1, 0.5, 0.1]).astype("f4").tolist()
    rows += [rows[0], rows[0], None, [], [None, *[1.0] * 5], [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [-0.0] * 6]
    return [(k, row, "own", None) for k, row in enumerate(rows)] + [(None, rows[1], None, None), (5, rows[5], None, None)]


def by_hand(rows, components):
    """vec_id and vector on the grid, n, deviation, and the eigenvalues and eigenvectors of the covariance."""
    kept = [(k, [math.floor(256 * x) for x in v]) for k, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    fit = np.array(sorted({tuple(x) for _, x in kept}))
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    deviations = [sum((n * a - int(s)) ** 2 for a, s in zip(x, sums, strict=True)) for _, x in kept]
    return kept, n, sums, deviations, values[::-1][:components], directions[:, ::-1][:, :components], values.sum()


def test_whitening_matches_the_covariance(spark, vectors):
    found = whitening.whiten(spark.createDataFrame(vectors, SCHEMA).repartition(3)).toPandas()
    kept, n, sums, deviations, values, directions, total = by_hand(vectors, 4)
    assert len(found) == 4 * len(kept) and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-12 and found["identity_error"].nunique() == 1
    for component in range(4):
        part = found[found["component"] == component + 1]
        assert np.allclose(part["explained"], values[component] / total, rtol=1e-12)
        expected = (np.array([x for _, x in kept]) - sums / n) @ directions[:, component] / np.sqrt(values[component])
        rows = sorted((-1 if k is None else k, round(d), e) for (k, _), d, e in zip(kept, deviations, expected, strict=True))
        got = sorted(zip(part["vec_id"].fillna(-1), part["deviation"], part["whitened"], strict=True))
        sign = np.sign(rows[3][2] * got[3][2])
        assert [r[:2] for r in rows] == [g[:2] for g in got]
        assert np.allclose(sorted(r[2] for r in rows), sorted(sign * g[2] for g in got), atol=1e-11)


def test_vectors_without_variance_have_no_place(spark):
    found = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")], SCHEMA)).collect()
    assert {(r["component"], r["n"], r["deviation"], r["whitened"], r["explained"]) for r in found} == {(1, 1, 0, None, 0.0), (2, 1, 0, None, 0.0)}
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    mixed = whitening.whiten(spark.createDataFrame([(1, [1.0], "", ""), (2, [2.0], "", ""), (3, [1.0, 2.0], "", ""), (4, [1e30] * 2, "", "")], SCHEMA))
    assert mixed.count() == 6


@pytest.mark.parametrize(
    "rows",
    [
        np.random.default_rng(1).normal(size=(300, 40)) * np.logspace(0, -10, 40),
        np.vstack([np.eye(6), -np.eye(6)]),
        np.diag([3.0, 3, 3, 1, 0]),
        np.outer(np.arange(9.0), np.arange(5.0)),
        np.random.default_rng(2).normal(size=(3, 10)),
        np.zeros((4, 3)),
    ],
    ids=["graded", "all equal", "some equal", "one direction", "few rows", "zero"],
)
def test_solver_finds_orthogonal_eigenvectors(rows):
    directions, values, total = whitening.principal_directions(np.linalg.qr(rows, mode="r"), 4)
    gram = rows.T @ rows
    size = max(np.abs(gram).max(), 1e-300)
    assert np.allclose(values, np.linalg.eigvalsh(gram)[::-1][: len(values)], atol=1e-13 * size)
    assert np.abs(gram @ directions - directions * values).max() < 1e-13 * size or size == 1e-300
    assert np.allclose(directions.T @ directions, np.eye(directions.shape[1]), atol=1e-13)
    assert np.isclose(total, np.trace(gram))


def test_small_singular_values_are_as_exact_as_large_ones():
    rng = np.random.default_rng(3)
    diagonal, above = rng.uniform(1, 2, 30) * np.logspace(0, -12, 30), rng.uniform(0, 1, 29) * np.logspace(0, -12, 29)
    found = np.sqrt(whitening.squared_singular_values(diagonal, above))
    assert np.isclose(np.prod(found / diagonal), 1, rtol=1e-13)  # both are the determinant
    assert np.allclose(found, np.linalg.svd(np.diag(diagonal) + np.diag(above, 1), compute_uv=False), rtol=1e-9)
