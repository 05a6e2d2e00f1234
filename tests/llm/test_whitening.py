"""Whitening against numpy's own eigenvectors and exact sums."""

import numpy as np
import pytest

from contrail.llm.whitening import polar_factor, principal_components, whiten_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, n string, component string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    x = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12))).astype(np.float32)
    return np.vstack([x, x[:20]])


def table(spark, rows):
    return spark.createDataFrame([(i, r, "extra", None) for i, r in enumerate(rows)], SCHEMA)


def test_whitened_components_match_numpy(spark, vectors):
    bad = [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [], [1.0, 2.0]]
    found = whiten_embeddings(table(spark, [v.tolist() for v in vectors] + bad), components=4).toPandas()
    steps = np.floor(vectors.astype(float) * 256).astype(np.int64)
    distinct = np.unique(steps, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    assert sorted(found["vec_id"].unique()) == list(range(len(vectors)))
    assert set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-9
    apart = ((n * steps - sums) ** 2).sum(axis=1)
    for k in range(1, 5):
        own = found[found["component"] == k].sort_values("vec_id")
        expected = (steps - sums / n) @ basis[:, -k] / np.sqrt(values[-k])
        sign = np.sign(expected @ own["whitened"])
        assert np.allclose(own["whitened"], sign * expected, atol=1e-9)
        assert np.allclose(own["explained"].astype(float), values[-k] / values.sum())
        assert [int(d) for d in own["deviation"]] == apart.tolist()


def test_divide_and_conquer_with_ties_zeros_and_wide_range():
    rng = np.random.default_rng(5)
    basis, _ = np.linalg.qr(rng.standard_normal((30, 30)))
    for values in (np.r_[np.ones(10), np.full(10, 5.0), np.zeros(10)], 10.0 ** -np.arange(30), np.full(30, 2.0), np.arange(30.0)):
        a = (basis * values) @ basis.T
        found, rows = principal_components((a + a.T) / 2)
        assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * values.max())
        assert np.allclose(rows @ rows.T, np.eye(30), atol=1e-13)
        assert np.allclose((rows.T * found) @ rows, a, atol=1e-12 * values.max())


def test_polar_factor_is_the_sign_of_the_eigenvalues():
    a = np.array([[2.0, 1.0], [1.0, -3.0]])
    values, basis = np.linalg.eigh(a)
    assert np.allclose(polar_factor(a), (basis * np.sign(values)) @ basis.T, atol=1e-14)


def test_equal_vectors_huge_entries_and_empty_tables(spark):
    equal = whiten_embeddings(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert len(equal) == 6 and {(r.n, int(r.deviation), r.whitened, r.explained) for r in equal} == {(1, 0, None, None)}
    huge = whiten_embeddings(table(spark, [[1e15, 0.0], [-1e15, 1.0], [3.0, 2.0]])).collect()
    assert {r.component for r in huge} == {1, 2} and all(int(r.deviation) > 0 for r in huge if r.vec_id < 2)
    assert whiten_embeddings(table(spark, [])).count() == 0
    assert whiten_embeddings(table(spark, [None])).count() == 0
