"""Groups documents whose word shingles have a Jaccard similarity of a threshold or more.

The join works in the metric space of Jaccard distances. Two unrelated documents
lie at distance 1, so whole documents picked as pivots would tell most documents
nothing. Regions are therefore cells around random anchors: documents share a
cell if the same shingles come first in a random order of all shingles, and each
lies in BANDS cells, so that a pair at the threshold misses all common cells with
a probability below 1e-6. In every cell the first document is the pivot. Members
within the threshold of it are linked at once, which joins large groups of copies
in linear time. Cells whose members are not connected by then are joined exactly,
in regions of bounded size with pivots of their own: by the triangle inequality,
linked documents differ in their distance to a pivot by the threshold at most, and
only documents in such a window meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.components import smallest_reachable
from rowtide.llm.tables import broadcast_up_to, saved
from rowtide.llm.text_batches import Words, slices, words

SHINGLE = 5
SIMILAR = 75  # percent
BANDS = 30
PER_BAND = 3
#: Members of a region that one task compares at once.
BLOCK = 512
#: Components of so many members are joined as a region of their own.
LARGE_COMPONENT = 64
BROADCAST_ROWS = 1_000_000

_random = np.random.default_rng(20)
MULTIPLIERS = _random.integers(1, 1 << 63, BANDS * PER_BAND, dtype=np.uint64) | np.uint64(1)
WORD_FACTORS = _random.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def shingles(split: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of SHINGLE words, and the bounds of each text's own. A text of
    fewer words has one window, its whole sequence."""
    word = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in split.distinct), np.uint64, len(split.distinct))[split.codes]
    lengths = np.diff(split.bounds)
    padded = np.concatenate((word, np.zeros(SHINGLE, np.uint64)))
    # Word k of each window, 0 beyond the end of its text.
    left = np.repeat(split.bounds[1:], lengths) - np.arange(len(word))
    total = np.zeros(len(word), np.uint64)
    for k, factor in enumerate(WORD_FACTORS):
        total += np.where(left > k, padded[k : len(word) + k], np.uint64(0)) * factor
    first = np.arange(len(word)) == np.repeat(split.bounds[:-1], lengths)
    windows = np.maximum(lengths - SHINGLE + 1, np.minimum(lengths, 1))
    return mixed(total)[(left >= SHINGLE) | first], np.concatenate(([0], np.cumsum(windows)))


def lowered(texts: pa.Array) -> Words:
    return words(pc.ascii_lower(pc.fill_null(texts, "")))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    found, bounds = shingles(lowered(texts))
    return [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Per set the keys of its BANDS cells. No set may be empty."""
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    cells = np.zeros((len(sets), BANDS), np.uint64)
    for number, factor in enumerate(MULTIPLIERS):
        scrambled = flat * factor
        first = np.minimum.reduceat(scrambled ^ (scrambled >> np.uint64(31)), starts)
        band = number // PER_BAND
        cells[:, band] = mixed(cells[:, band] + first + np.uint64(band + 1))
    return cells


def sketch_documents(docs: DataFrame) -> DataFrame:
    """id, n_shingles, set_key (equal for equal sets) and cells of each row of docs (id, text)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"))
            real = [s for s in sets if len(s)]
            cells = iter(sketches(real).view(np.int64).tolist() if real else [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(cells) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "set_key", "cells"],
            )

    return docs.mapInArrow(sketch, "id long, n_shingles long, set_key binary, cells array<long>")


def shingle_table(docs: DataFrame) -> DataFrame:
    """id and shingles (sorted) of each row of docs (id, text)."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
            lists = pa.array(sets, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "shingles"])

    return docs.mapInArrow(collect, "id long, shingles array<long>")


def similar(common, a, b, percent: int):
    return 100 * common >= percent * (a + b - common)


def distance(a: np.ndarray, b: np.ndarray) -> float:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 1 - common / (len(a) + len(b) - common)


def links_between(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """(left id, right id) of similar sets. Counts common shingles by looking up all of left in each of right."""
    flat = np.concatenate(left["shingles"].to_list())
    sizes = left["shingles"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(left)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    found = []
    for other, own in zip(right["id"].tolist(), right["shingles"]):
        low, high = np.searchsorted(flat, own, "left"), np.searchsorted(flat, own, "right")
        hit = high > low
        runs, starts = (high - low)[hit], low[hit]
        places = np.repeat(starts - (np.cumsum(runs) - runs), runs) + np.arange(int(runs.sum()))
        common = np.bincount(owner[places], minlength=len(left))
        found += [(i, other) for i in left["id"][similar(common, sizes, len(own), percent)].tolist()]
    return found


def join_region(seekers: pd.DataFrame, near: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links from seekers to near ones of other components, one for each such component."""
    found = {}
    if len(seekers) and len(near):
        # Linked sets differ in their distance to any pivot by the distance threshold at most.
        width, pivot = 1 - percent / 100 + 1e-9, near["shingles"].iloc[0]
        own = np.sort([distance(s, pivot) for s in seekers["shingles"]])
        other = np.array([distance(s, pivot) for s in near["shingles"]])
        near = near[np.searchsorted(own, other + width, "right") > np.searchsorted(own, other - width, "left")]
        component = dict(zip(near["id"], near["component"])) | dict(zip(seekers["id"], seekers["component"]))
        for a, b in links_between(seekers, near, percent):
            if component[a] != component[b]:
                found.setdefault((a, component[b]), b)
    return pd.DataFrame([(a, b) for (a, _), b in found.items()], columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", percent: int = SIMILAR) -> DataFrame:
    """One row per row of docs: id, n_shingles and component_id, the smallest id reachable over links.

    Two documents link if their sets of shingles (windows of 5 words, A-Z in lower
    case) have a Jaccard similarity of percent / 100 or more. Null texts and texts
    without words link with nothing. Ids are distinct integers; other columns are
    ignored; an empty table gives an empty result.
    """
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs["text"])
    sketched = saved(sketch_documents(texts), "near-duplicates-sketches")
    # Of documents with equal sets the one with the smallest id stands for all.
    classes = sketched.filter("set_key is not null").groupBy("set_key").agg(F.min("id").alias("member"))
    stands = sketched.drop("cells").join(classes, "set_key", "left").select(
        "id", "n_shingles", F.coalesce("member", "id").alias("member")
    )
    cells = (
        sketched.filter("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("id").alias("member"), F.first("cells").alias("cells"))
        .select("member", F.explode("cells").alias("cell"))
    )
    pivots = cells.groupBy("cell").agg(F.min("member").alias("pivot"), F.count("*").alias("n")).filter("n > 1")
    placed = saved(cells.join(pivots, "cell"), "near-duplicates-cells")
    spokes = placed.filter("member <> pivot").select("member", "pivot").distinct()
    wanted = placed.select(F.col("member").alias("id")).distinct()
    sets = saved(
        shingle_table(texts.join(broadcast_up_to(wanted, BROADCAST_ROWS), "id", "left_semi")), "near-duplicates-shingles"
    )
    common = F.size(F.array_intersect("member_set", "pivot_set"))
    measured = saved(
        spokes.join(sets.toDF("member", "member_set"), "member")
        .join(sets.toDF("pivot", "pivot_set"), "pivot")
        .select("member", "pivot", common.alias("common"), (F.size("member_set") + F.size("pivot_set")).alias("sizes")),
        "near-duplicates-spokes",
    )
    links = measured.filter(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select(
        F.col("member").alias("a"), F.col("pivot").alias("b")
    )
    joined = smallest_reachable(links)
    more = saved(remaining_links(placed, joined, sets, percent), "near-duplicates-links")
    groups = smallest_reachable(links.unionByName(more))
    return stands.join(groups.withColumnRenamed("id", "member"), "member", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "member").alias("component_id")
    )


def remaining_links(placed: DataFrame, joined: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between members of a cell that the pivots have not connected.

    Members outside the pivot's component look for partners: in the cell among members
    of small components, and in each large component that has a member in the cell.
    A large component is so compared once, and not again in every cell.
    """
    sizes = joined.groupBy("component").agg(F.count("*").alias("size"))
    known = joined.join(sizes, "component").select(F.col("id").alias("member"), "component", "size")
    members = saved(
        placed.filter("n > 2")
        .join(known, "member", "left")
        .join(known.select(F.col("member").alias("pivot"), F.col("component").alias("pivot_component")), "pivot", "left")
        .select(
            "cell",
            "member",
            F.coalesce("component", "member").alias("component"),
            F.coalesce("size", F.lit(1)).alias("size"),
            F.coalesce("pivot_component", "pivot").alias("pivot_component"),
        ),
        "near-duplicates-members",
    )
    large = F.col("size") >= LARGE_COMPONENT
    small = members.filter(~large).withColumn("seeks", F.col("component") != F.col("pivot_component"))
    # Cells with the same members are joined once.
    cells = small.groupBy("cell").agg(
        F.max("seeks").alias("open"),
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("member")).alias("x"),
        F.sum(F.hash("member").cast("long")).alias("s"),
    )
    cells = cells.filter("open and n > 1").groupBy("n", "x", "s").agg(F.min("cell").alias("cell"))
    small = small.join(cells.select("cell", "n"), "cell").withColumnRenamed("cell", "region")
    present = members.filter(large).select("cell", F.col("component").alias("region"), F.col("size").alias("n")).distinct()
    visitors = (
        members.join(present, "cell")
        .filter((F.col("component") != F.col("region")) & (~large | (F.col("component") < F.col("region"))))
        .select("region", "member", "component", "n")
        .distinct()
    )
    visited = known.filter(large).select(F.col("component").alias("region"), "member", "component", F.col("size").alias("n"))
    visited = visited.join(visitors.select("region").distinct(), "region", "left_semi")

    blocks = (F.col("n") / BLOCK).cast("int") + 1
    # Both sides need keys of the same type, or they land in different tasks.
    block, every = F.pmod(F.xxhash64("member"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    columns = ["region", "member", "component", "n"]
    seekers = small.filter("seeks").select(columns).unionByName(visitors)
    near = small.select(columns).unionByName(visited)
    seekers = seekers.withColumn("seeker_block", block).withColumn("near_block", every)
    near = near.withColumn("near_block", block).withColumn("seeker_block", every)
    key = ["region", "seeker_block", "near_block"]
    near = near.join(seekers.select(key).distinct(), key, "left_semi")

    def with_sets(rows: DataFrame) -> DataFrame:
        found = rows.join(sets.withColumnRenamed("id", "member"), "member")
        return found.select("member", "component", "shingles", *key).toDF("id", "component", "shingles", *key)

    return (
        with_sets(seekers)
        .groupBy(*key)
        .cogroup(with_sets(near).groupBy(*key))
        .applyInPandas(lambda a, b: join_region(a, b, percent), "a long, b long")
    )
