"""Whitens vectors: principal components of unit variance that don't correlate.

Instead of the covariance, whose rounding errors are those of squared numbers, the
centred rows are factored by shifted Cholesky QR. A pass over the rows sums their
Gram matrix; its Cholesky factor makes them closer to orthogonal by triangular
solves; passes repeat until they are. The product R of the factors has the singular
values and right singular vectors of the centred rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.matrices import list_matrix, summed
from rowtide.llm.tables import saved

PASSES = 4
#: Rows count as orthogonal when no entry of their Gram matrix is further from the identity.
ORTHOGONAL = 1e-11
EPSILON = float(np.finfo(float).eps)


@dataclass
class Whitening:
    """n distinct vectors with the given sums per dimension. Components are rows of unit length, by
    falling variance; `explained` is each one's share of the total variance."""

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows minus the mean. Whole numbers are first moved by the mean's whole part, which is exact."""
        sums = np.array(self.sums)
        whole = sums // self.n
        return (rows - whole) - (sums - whole * self.n) / self.n

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components.T / np.sqrt(self.variances)


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there, has no null, infinite or undefined entry, and the length most vectors have."""

    def fits(entry: F.Column) -> F.Column:
        return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf"))

    finite = vectors.filter(F.col(column).isNotNull() & F.forall(column, fits))
    lengths = finite.groupBy(F.size(column).alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("n"), "length").first()
    return finite.filter(F.size(column) == (usual["length"] if usual else 0))


def cholesky(gram: np.ndarray) -> np.ndarray:
    """The upper factor of a Gram matrix, shifted by as little as makes it positive definite."""
    shift = 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, EPSILON * np.trace(gram), np.finfo(float).tiny)


def fit_whitening(vectors: DataFrame, column: str, n_components: int = 16) -> Whitening:
    """Fits the whitening of a column of usable vectors (see `usable_vectors`), each distinct vector counting once.

    There are fewer components where the vectors vary in fewer directions, and
    none for an empty table or equal vectors. Sums of whole numbers are exact. The driver
    holds matrices of dimension x dimension numbers.
    """
    distinct = saved(vectors.select(F.col(column).alias("vector")).distinct(), "whitening-vectors")
    entries = distinct.select(F.posexplode("vector").alias("place", "value"))
    found = sorted(entries.groupBy("place").agg(F.sum("value").alias("sum"), F.count("*").alias("n")).collect())
    d = len(found)
    model = Whitening(found[0]["n"] if found else 0, [r["sum"] for r in found], np.zeros((0, d)), np.zeros(0), np.zeros(0))
    if not d:
        return model
    factors: list[np.ndarray] = []

    def gram(column: pa.Array) -> np.ndarray:
        rows = model.centred(list_matrix(column)).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows @ rows.T

    for _ in range(PASSES):
        found_gram = summed(distinct, gram, (d, d))
        if not found_gram.any() or np.abs(found_gram - np.eye(d)).max() < ORTHOGONAL:
            break
        factors.append(cholesky(found_gram))
    if not factors:
        return model
    r = np.eye(d)
    for factor in factors:
        r = factor @ r
    _, singular, directions = np.linalg.svd(r)
    rank = int((singular > singular[0] * d * EPSILON).sum())
    kept = min(rank, n_components)
    signs = np.sign(directions[np.arange(d), np.abs(directions).argmax(axis=1)])
    model.components = (directions * signs[:, None])[:kept]
    model.variances = singular[:kept] ** 2 / model.n
    model.explained = singular[:kept] ** 2 / (singular**2).sum()

    def covariance(column: pa.Array) -> np.ndarray:
        rows = model.whitened(list_matrix(column))
        return rows.T @ rows / model.n

    model.identity_error = float(np.abs(summed(distinct, covariance, (kept, kept)) - np.eye(kept)).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, id_column: str, column: str) -> DataFrame:
    """id, vector and `whitened` (one number per component) of every row of usable vectors.

    Ids may repeat or be null; other columns are ignored; without components the lists are empty.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = model.whitened(list_matrix(batch.column("vector")))
            ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "vector", "whitened"])

    rows = vectors.select(F.col(id_column).alias("id"), F.col(column).alias("vector"))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    found = rows.mapInArrow(project, f"id {types['id']}, vector {types['vector']}, whitened array<double>")
    return found.toDF(id_column, column, "whitened")
