"""Graph search against brute force. All vectors are made up for the tests."""

import numpy as np

from rowtide.llm.neighbours import nearest_neighbours


def test_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]  # copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16), (960, [None] * 16), (980, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(got) == list(range(0, 900, 20))
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query, found in got.items():
        scores = exact[query].copy()
        scores[query] = -np.inf
        best = np.lexsort((np.arange(900), -np.round(scores, 9)))[:10].tolist()
        hits += len(set(best) & set(found))
    assert hits >= 0.95 * 10 * len(got)
    assert got[100][:3] == [101, 102, 103]


def test_far_longer_vectors_leave_the_others_their_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1200, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 1e5
    vectors[9] *= 1e25
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 10).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    hits = sum(len(got[q] & set(np.argsort(-scores[q])[:10].tolist())) for q in range(0, 1200, 20))
    assert hits >= 0.95 * 10 * 60


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(df, df).count() == 0
