"""Approximate nearest neighbours by largest inner product.

Each shard of the vectors has a hierarchical navigable small-world graph: few
vectors in its top layer, all in its lowest, each with a row of near and diverse
neighbours. A search walks down the layers and keeps a beam of the best vectors
seen. Graphs are built and searched for many vectors at once, and their results
are merged over the shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.tables import saved

SHARD_VECTORS = 16_384
QUERY_BLOCK = 2048
DEGREE, UPPER_DEGREE = 32, 16
BUILD_BEAM, SEARCH_BEAM = 64, 128
BATCH = 512
#: The longest vector of a shard is at most 2 to this power times as long as its shortest: beside a far
#: longer one, single precision could not tell the others apart.
LENGTH_POWERS = 4


def similarities(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner product of each query with its own row of vectors; -inf where an id is -1."""
    found = np.einsum("qkd,qd->qk", vectors[ids], queries)
    return np.where(ids >= 0, found, -np.inf)


def best_first(scores: np.ndarray, *columns: np.ndarray, keep: int) -> list[np.ndarray]:
    order = np.argsort(-scores, axis=1, kind="stable")[:, :keep]
    return [np.take_along_axis(c, order, axis=1) for c in (scores, *columns)]


def walk(graph: np.ndarray, vectors: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> np.ndarray:
    """Ids of the best `beam` vectors found from the entry of each query, best first, -1 where fewer."""
    n = len(queries)
    seen = np.zeros((n, len(graph) + 1), bool)  # the last column takes the missing neighbours
    seen[:, -1] = True
    ids = np.full((n, beam), -1)
    ids[:, 0] = entries
    seen[np.arange(n), entries] = True
    scores, done = similarities(vectors, ids, queries), ids < 0
    while True:
        active = np.flatnonzero(~done.all(axis=1))
        if not len(active):
            return ids
        # The two best vectors of each beam not yet expanded.
        nexts = np.argsort(done[active], axis=1, kind="stable")[:, :2]
        sources = np.where(np.take_along_axis(done[active], nexts, axis=1), -1, np.take_along_axis(ids[active], nexts, axis=1))
        done[active[:, None], nexts] = True
        found = np.where(sources[:, :, None] >= 0, graph[sources], -1).reshape(len(active), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[active[:, None], found]] = -1
        seen[active[:, None], found] = True
        new_scores = similarities(vectors, found, queries[active])
        scores[active], ids[active], done[active] = best_first(
            np.concatenate((scores[active], new_scores), axis=1),
            np.concatenate((ids[active], found), axis=1),
            np.concatenate((done[active], found < 0), axis=1),
            keep=beam,
        )


def diverse(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Of each row's candidates, best first, those closer to its own vector than to one already chosen;
    then the best of the others, up to degree."""
    near = vectors[candidates]
    between = np.einsum("bid,bjd->bij", near, near)
    to_own = np.where(candidates >= 0, np.einsum("bid,bd->bi", near, own), -np.inf)
    chosen = np.zeros(candidates.shape, bool)
    for i in range(candidates.shape[1]):
        crowded = (chosen[:, :i] & (between[:, i, :i] > to_own[:, i, None])).any(axis=1)
        chosen[:, i] = (candidates[:, i] >= 0) & ~crowded & (chosen.sum(axis=1) < degree)
    rank = np.where(chosen, 2.0, np.where(candidates >= 0, 1.0, 0.0))
    kept = best_first(rank, candidates, keep=degree)[1]
    return np.pad(kept, ((0, 0), (0, degree - kept.shape[1])), constant_values=-1)


def descend(layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The best vector of the lowest given layer for each query; layers go from the top down."""
    entries = np.zeros(len(queries), np.int64)
    for graph in layers:
        entries = walk(graph, vectors, queries, entries, 2)[:, 0]
    return entries


def build_layer(vectors: np.ndarray, size: int, above: list[np.ndarray], degree: int) -> np.ndarray:
    """Neighbours of vectors 0 to size - 1, inserted in order, in batches that at most double the layer."""
    graph = np.full((size, degree), -1)
    inserted = 0
    while inserted < size:
        new = np.arange(inserted, min(size, inserted + max(64, min(BATCH, inserted))))
        own = vectors[new]
        within = own @ own.T
        np.fill_diagonal(within, -np.inf)
        scores, found = best_first(within, np.tile(new, (len(new), 1)), keep=min(len(new), degree))
        found = np.where(np.isfinite(scores), found, -1)
        if inserted:
            entries = descend(above, vectors, own)
            older = walk(graph[:inserted], vectors, own, np.where(entries < inserted, entries, 0), BUILD_BEAM)
            found = np.concatenate((older, found), axis=1)
            found = best_first(similarities(vectors, found, own), found, keep=BUILD_BEAM)[1]
        graph[new] = diverse(vectors, own, found, degree)
        # Neighbours link back; each keeps the best of its old and new ones.
        source, target = np.repeat(new, degree), graph[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("nd,nd->n", vectors[source], vectors[target]), target))
        source, target = source[order], target[order]
        nodes, starts, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(starts, counts)
        incoming = np.full((len(nodes), degree), -1)
        few = place < degree
        incoming[np.repeat(np.arange(len(nodes)), counts)[few], place[few]] = source[few]
        for part in np.array_split(np.arange(len(nodes)), len(nodes) // BATCH + 1):
            both = np.sort(np.concatenate((graph[nodes[part]], incoming[part]), axis=1), axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            both = best_first(similarities(vectors, both, vectors[nodes[part]]), both, keep=2 * degree)[1]
            graph[nodes[part]] = diverse(vectors, vectors[nodes[part]], both, degree)
        inserted = int(new[-1]) + 1
    return graph


def build_graph(vectors: np.ndarray, seed: int = 0) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order in which the vectors are numbered, and the neighbour arrays from the top layer down.

    Every layer holds the first vectors of the one below, about one in UPPER_DEGREE.
    """
    sizes = [len(vectors)]
    while sizes[-1] > 2 * UPPER_DEGREE:
        sizes.append(sizes[-1] // UPPER_DEGREE)
    order = np.random.default_rng(seed).permutation(len(vectors))
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        layers.append(build_layer(vectors[order], size, layers[:], DEGREE if size == len(vectors) else UPPER_DEGREE))
    return order, layers


def level_norms(vectors: np.ndarray) -> np.ndarray:
    """float32 vectors, scaled alike, with one more component that gives all the same length, so
    that the largest inner product is also the smallest distance."""
    vectors = vectors / np.abs(vectors).max()
    squares = (vectors**2).sum(axis=1)
    return np.column_stack((vectors, np.sqrt(np.maximum(squares.max() - squares, 0)))).astype(np.float32)


def index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.array(rows["vector"].to_list())
    order, layers = build_graph(level_norms(vectors))
    return pd.DataFrame(
        {
            "shard": [rows["shard"].iloc[0]],
            "keys": [rows["key"].to_numpy(np.int64)[order].tobytes()],
            "vectors": [vectors[order].astype(np.float64).tobytes()],
            "layers": [[layer.astype(np.int32).tobytes() for layer in layers]],
        }
    )


def search_shard(queries: pd.DataFrame, index: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(queries) and len(index):
        row = index.iloc[0]
        keys = np.frombuffer(row["keys"], np.int64)
        vectors = np.frombuffer(row["vectors"], np.float64).reshape(len(keys), -1)
        layers = [np.frombuffer(x, np.int32) for x in row["layers"]]
        layers = [x.reshape(-1, DEGREE if i == len(layers) - 1 else UPPER_DEGREE) for i, x in enumerate(layers)]
        level = level_norms(vectors)
        for start in range(0, len(queries), BATCH):
            part = queries.iloc[start : start + BATCH]
            wanted = np.array(part["vector"].to_list(), np.float64)
            scaled = wanted / np.abs(wanted).max(axis=1, keepdims=True)
            lengthened = np.column_stack((scaled, np.zeros(len(wanted)))).astype(np.float32)
            entries = descend(layers[:-1], level, lengthened)
            ids = walk(layers[-1], level, lengthened, entries, max(SEARCH_BEAM, 2 * k))[:, :k]
            scores = similarities(vectors, ids, wanted)
            query, place = np.nonzero(ids >= 0)
            found.append(
                pd.DataFrame(
                    {"query_id": part["vec_id"].to_numpy()[query], "key": keys[ids[query, place]], "score": scores[query, place]}
                )
            )
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "key": [], "score": []})


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector of the rows whose vector is neither null nor zero, has only finite
    components, and has the most frequent number of components."""
    value = F.col("embedding")
    rows = vectors.select("vec_id", value.cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
        & F.exists("vector", lambda x: x != 0)
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.filter(F.size("vector") == (sizes["size"] if sizes else 0))


def length_range(vector: Column) -> Column:
    """The same number for vectors whose lengths differ by less than LENGTH_POWERS powers of two."""
    largest = F.array_max(F.transform(vector, F.abs))
    power = F.log2(largest) + F.log2(F.aggregate(vector, F.lit(0.0), lambda total, x: total + (x / largest) * (x / largest))) / 2
    return F.round(power / LENGTH_POWERS).cast("int")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k vectors found nearest to each query, itself excluded.

    vectors and queries have vec_id and embedding. Nearness is the inner product in double
    precision; ties go to the smaller vec_id. Equal vectors are indexed once, with
    their k + 1 smallest ids, which are all that can be among the k nearest. Rows
    that `usable` leaves out take no part; other columns are ignored.
    """
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    distinct = saved(
        usable(vectors)
        .withColumn("copy", F.row_number().over(by_vector))
        .filter(F.col("copy") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
        .withColumn("key", F.get("ids", F.lit(0)))
        .withColumn("length_range", length_range(F.col("vector"))),
        "neighbours-vectors",
    )
    shards, shard = 0, F.lit(None).cast("int")
    for r in distinct.groupBy("length_range").count().orderBy("length_range").collect():
        own = r["count"] // SHARD_VECTORS + 1
        dealt_to = shards + F.pmod(F.xxhash64("key"), F.lit(own)).cast("int")
        shards, shard = shards + own, F.when(F.col("length_range") == r["length_range"], dealt_to).otherwise(shard)
    index = saved(
        distinct.select("key", "vector", shard.alias("shard"))
        .groupBy("shard")
        .applyInPandas(index_shard, "shard int, keys binary, vectors binary, layers array<binary>"),
        "neighbours-graphs",
    )
    wanted = usable(queries)
    blocks = wanted.count() // QUERY_BLOCK + 1
    every_shard, every_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (max(shards, 1), blocks))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    dealt = wanted.withColumn("block", block).withColumn("shard", every_shard)
    found = (
        dealt.groupBy("shard", "block")
        .cogroup(index.withColumn("block", every_block).groupBy("shard", "block"))
        .applyInPandas(lambda q, i: search_shard(q, i, k + 1), "query_id long, key long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.join(distinct.select("key", "ids"), "key")
        .select("query_id", "score", F.explode("ids").alias("vec_id"))
        .filter("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(nearest))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
