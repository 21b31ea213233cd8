"""Whitening against the eigenvectors of the covariance."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.llm.whitening import fit_whitening, usable_vectors, whiten


def rows_of(spark, vectors, kind="double"):
    rows = [(i, None if v is None else [x if x is None else (int if kind == "long" else float)(x) for x in v], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, f"vec_id long, v array<{kind}>, vector string")


def projected(spark, vectors, kind="double", k=3):
    rows = usable_vectors(rows_of(spark, vectors, kind), "v")
    model = fit_whitening(rows, "v", k)
    found = whiten(rows, model, "vec_id", "v").collect()
    return model, {r["vec_id"]: np.array(r["whitened"]) for r in found}


@pytest.mark.parametrize("kind", ["double", "long"])
def test_components_are_those_of_the_covariance(spark, kind):
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * [1000, 100, 100, 10, 5]) + 1_000_000
    x = np.concatenate((x, x[:100]))  # repeated vectors count once in the fit
    model, got = projected(spark, x.tolist(), kind)
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(axis=0)
    variances, vectors = np.linalg.eigh(centred.T @ centred / len(distinct))
    expected = (x - distinct.mean(axis=0)) @ vectors[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    found = np.array([got[i] for i in range(len(x))])
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-8)
    assert np.allclose(model.explained, variances[::-1][:3] / variances.sum(), rtol=1e-10)
    assert model.n == len(distinct) and model.identity_error < 1e-9


def test_directions_without_variance_give_no_component(spark):
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(2, 50))
    model, got = projected(spark, np.column_stack((a, a, b, np.ones(50))).tolist(), k=4)
    assert len(model.variances) == 2 and model.identity_error < 1e-9
    assert all(len(v) == 2 for v in got.values())


def test_vectors_of_very_unequal_spread(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3)) * [1e6, 1.0, 1e-4]
    model, _ = projected(spark, x.tolist())
    assert len(model.variances) == 3 and model.identity_error < 1e-4


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    model, got = projected(spark, [[1, 2], None, [None, 1], [nan, 1], [1, inf], [3, 5], [1, 2, 3], [], [2, 2]])
    assert sorted(got) == [0, 5, 8] and model.n == 3
    for vectors in ([], [None], [[1, 2]], [[1, 2], [1, 2]], [[]]):
        model, got = projected(spark, vectors)
        assert not len(model.variances) and all(len(v) == 0 for v in got.values())
    assert usable_vectors(rows_of(spark, []), "v").filter(F.lit(True)).isEmpty()
