"""Fingerprints of texts by SimHash, and groups of texts whose fingerprints differ in few bits.

The bits are dealt into parts, correlated ones together. By the general pigeonhole
principle, two fingerprints that differ in at most `limit` bits differ in at most
thresholds[i] bits within some part i, if the thresholds plus one add up to
limit + 1. Each part costs other numbers of candidates at each threshold; dynamic
programming finds the cheapest thresholds. Fingerprints then meet wherever a part of one, with up to that many bits
changed, equals the part of another, and are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rowtide.llm.components import smallest_reachable
from rowtide.llm.matrices import summed
from rowtide.llm.tables import broadcast_up_to, saved
from rowtide.llm.text_batches import slices

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once, which bounds memory for very long texts.
CHUNK = 1 << 16
#: What it costs to send a fingerprint to one more place, in comparisons of two fingerprints.
PROBE_COST = 200
#: Places with more fingerprints are split into blocks of this size, which meet in pairs.
BLOCK = 20_000
SLOT_ROWS = 100_000
BROADCAST_ROWS = 1_000_000
#: Links collected before they are thinned out.
MANY_LINKS = 1_000_000


def fingerprint(text: bytes, size: int) -> int:
    """A bit is set if over half of the hashes of the text's shingles of `size` words have it set."""
    words = text.lower().split()
    if not words:
        return 0
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    joined, size = b" ".join(words), min(size, len(words))
    first, last = (ends - lengths)[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first, last)), np.uint64, len(first))
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), CHUNK):
        octets = hashes[start : start + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, size: int, id_column: str, text_column: str) -> DataFrame:
    """id and fingerprint (a signed number of 64 bits) of every row of docs."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            found = [fingerprint(text.as_py(), size) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


@dataclass
class Part:
    """Some of the bits, and up to how many of them are changed to find partners. Below zero it isn't used."""

    bits: list[int]
    threshold: int = -1

    def values(self, prints: np.ndarray) -> np.ndarray:
        """The part's bits of each fingerprint as a number."""
        found = np.zeros(len(prints), np.int64)
        for place, bit in enumerate(self.bits):
            found |= ((prints >> np.int64(bit)) & 1) << place
        return found

    def changes(self) -> np.ndarray:
        """All ways to change up to `threshold` bits, starting with none."""
        chosen = (c for n in range(self.threshold + 1) for c in combinations(range(len(self.bits)), n))
        return np.array([sum(1 << place for place in c) for c in chosen], np.int64)


def bit_statistics(prints: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each bit is set, and the correlation of every two, over all fingerprints."""

    def products(column: pa.Array) -> np.ndarray:
        octets = column.to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(octets, axis=1, bitorder="little").astype(float)
        bits = np.column_stack((bits, np.ones(len(bits))))
        return bits.T @ bits

    sums = summed(prints.select("fingerprint"), products, (BITS + 1, BITS + 1))
    share = sums[:-1, -1] / max(sums[-1, -1], 1)
    covariance = sums[:-1, :-1] / max(sums[-1, -1], 1) - np.outer(share, share)
    spread = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return share, covariance / np.outer(spread, spread)


def correlated_parts(correlation: np.ndarray, n_parts: int) -> list[Part]:
    """Deals the bits into parts of near equal size; each takes the bits that correlate most with those it has."""
    left, parts = set(range(BITS)), []
    strength = np.abs(correlation)
    for size in (len(a) for a in np.array_split(np.arange(BITS), n_parts)):
        bits = [max(sorted(left), key=lambda b: strength[b, sorted(left)].sum())]
        left.remove(bits[0])
        while len(bits) < size:
            bits.append(max(sorted(left), key=lambda b: strength[b, bits].sum()))
            left.remove(bits[-1])
        parts.append(Part(bits))
    return parts


def within(bits: list[int], share: np.ndarray, limit: int) -> np.ndarray:
    """The chance that two fingerprints differ in at most 0, 1, ... limit of the bits, if those were independent."""
    chances = np.zeros(limit + 2)
    chances[0] = 1
    for p in 2 * share[bits] * (1 - share[bits]):
        chances[1:] = chances[1:] * (1 - p) + chances[:-1] * p
        chances[0] *= 1 - p
    return np.cumsum(chances)[: limit + 1]


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Shares `total` units among parts at the least cost; costs[i][u] is what u units cost in part i."""
    best: list[tuple[float, list[int]]] = [(0.0, [])] + [(float("inf"), [])] * total
    for cost in costs:
        best = [
            min((best[units - own][0] + cost[own], best[units - own][1] + [own]) for own in range(units + 1))
            for units in range(total + 1)
        ]
    return best[total]


def unit_costs(part: Part, n: int, equal: float, chances: np.ndarray) -> list[float]:
    """What 0, 1, ... units cost: a threshold of one less, with `equal` pairs of fingerprints that agree in the part."""
    costs, probes = [0.0], 0
    for threshold, chance in enumerate(chances):
        probes += comb(len(part.bits), threshold)
        costs.append(equal * chance / max(chances[0], 1e-300) + PROBE_COST * n * probes)
    return costs


def plan_parts(prints: DataFrame, n: int, limit: int) -> list[Part]:
    """The parts and thresholds expected to compare the fewest pairs among n fingerprints.

    Bit statistics choose the number of parts; the thresholds then follow from how many
    fingerprints really agree in each part. Any outcome finds all partners.
    """
    share, correlation = bit_statistics(prints)
    plans = []
    for n_parts in range(2, limit + 2):
        parts = correlated_parts(correlation, n_parts)
        chances = [within(part.bits, share, limit) for part in parts]
        costs = [unit_costs(part, n, n * n / 2 * c[0], c) for part, c in zip(parts, chances)]
        plans.append((allocate(costs, limit + 1)[0], n_parts, parts, chances))
    _, n_parts, parts, chances = min(plans, key=lambda plan: plan[:2])
    for part in parts:
        part.threshold = 0
    agreeing = dict.fromkeys(range(n_parts), 0.0)
    same = probes(prints, parts).groupBy("part", "place").agg(F.count("*").cast("double").alias("n"))
    for row in same.groupBy("part").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("pairs")).collect():
        agreeing[row["part"]] = row["pairs"]
    costs = [unit_costs(part, n, agreeing[i], c) for i, (part, c) in enumerate(zip(parts, chances))]
    for part, units in zip(parts, allocate(costs, limit + 1)[1]):
        part.threshold = units - 1
    return parts


def probes(prints: DataFrame, parts: list[Part]) -> DataFrame:
    """Every place (part and value) at which a fingerprint looks for partners; `own` marks its own value."""
    used = [(number, part, part.changes()) for number, part in enumerate(parts) if part.threshold >= 0]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy()
            for number, part, changes in used:
                places = (part.values(found)[:, None] ^ changes).ravel()
                own = np.tile(changes == 0, len(found))
                columns = [np.full(len(places), number, np.int32), places, np.repeat(found, len(changes)), own]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["part", "place", "fingerprint", "own"])

    return prints.select("fingerprint").mapInArrow(spread, "part int, place long, fingerprint long, own boolean")


def thinned(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same numbers as the links a-b do, at most one for each number."""
    nodes, codes = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = codes.reshape(2, -1)
    label = np.arange(len(nodes))
    while True:
        low, new = np.minimum(label[left], label[right]), label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            apart = label != np.arange(len(nodes))
            return nodes[apart], nodes[label[apart]]
        label = new


def links_within(places: np.ndarray, prints: np.ndarray, own: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints at the same place that differ in at most `limit` bits."""
    order = np.lexsort((~own, places))
    places, prints, own = places[order], prints[order], own[order]
    links, size, distance = [(prints[:0], prints[:0])], 0, 1
    at = np.flatnonzero(own)
    while len(at):
        at = at[at + distance < len(places)]
        at = at[places[at] == places[at + distance]]
        a, b = prints[at], prints[at + distance]
        near = np.bitwise_count((a ^ b).view(np.uint64)) <= limit
        links.append((a[near], b[near]))
        size, distance = size + int(near.sum()), distance + 1
        if size > MANY_LINKS:
            links = [thinned(*map(np.concatenate, zip(*links)))]
            size = 0
    return thinned(*map(np.concatenate, zip(*links)))


def near_links(prints: DataFrame, parts: list[Part], limit: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints which differ in at most `limit` bits."""
    rows = probes(prints, parts).select(F.xxhash64("part", "place").alias("place"), "fingerprint", "own")
    sizes = saved(rows.groupBy("place").agg(F.count("*").alias("n")), "simhash-places")
    blocks = F.ceil(F.col("n") / BLOCK)
    total = sizes.agg(F.sum(F.col("n") * blocks)).first()[0] or 0
    crowded = broadcast_up_to(sizes.filter(F.col("n") > BLOCK).select("place", blocks.alias("blocks")), BROADCAST_ROWS)
    block = F.pmod(F.xxhash64("fingerprint"), "blocks")
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.xxhash64("place", F.least(block, other), F.greatest(block, other)),
    )
    spread = rows.join(crowded, "place", "left").select(
        F.explode(F.when(F.col("blocks").isNull(), F.array("place")).otherwise(pairs)).alias("place"), "fingerprint", "own"
    )

    def compare(slot: pd.DataFrame) -> pd.DataFrame:
        a, b = links_within(*[slot[c].to_numpy() for c in ("place", "fingerprint", "own")], limit)
        return pd.DataFrame({"a": a, "b": b})

    slots = F.pmod("place", F.lit(total // SLOT_ROWS + 1)).alias("slot")
    return spread.groupBy(slots).applyInPandas(compare, "a long, b long")


def similar_fingerprints(
    docs: DataFrame, limit: int = 4, shingle_words: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of docs: id, fingerprint and component_id, the smallest id that can be
    reached over fingerprints differing in at most `limit` bits.

    Words are separated by white space and compared without the case of A to Z; a text of fewer words than a
    shingle is one shingle. Null texts and texts without words have
    fingerprint zero and are linked like any other. Repeated rows stay; an id may
    be null, and a group of only such rows has no component_id. Very long texts are
    read whole; other columns are ignored; an empty table gives an empty result.
    """
    rows = saved(fingerprints(docs, shingle_words, id_column, text_column), "simhash-fingerprints")
    prints = saved(rows.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("n")), "simhash-distinct")
    n_prints, n_rows = prints.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    links = saved(near_links(prints, plan_parts(prints, n_prints, limit), limit), "simhash-links")
    members = smallest_reachable(links).toDF("fingerprint", "group")
    grouped = prints.join(members, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    found = saved(grouped.join(smallest, "group").select("fingerprint", "n", "component_id"), "simhash-components")
    # Fingerprints of very many rows are few enough to broadcast, so no task gets all rows of one.
    frequent = F.col("n") > n_rows // 10_000
    common = F.broadcast(found.filter(frequent).drop("n").withColumnRenamed("component_id", "common"))
    marked = rows.join(common.withColumn("is_common", F.lit(True)), "fingerprint", "left")
    rare = found.filter(~frequent).drop("n")
    in_common = marked.filter("is_common").select("id", "fingerprint", F.col("common").alias("component_id"))
    in_rare = marked.filter("is_common is null").select("id", "fingerprint").join(rare, "fingerprint")
    return in_common.unionByName(in_rare.select(in_common.columns)).toDF(id_column, "fingerprint", "component_id")
