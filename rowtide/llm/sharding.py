"""Deals documents into shards of near equal size without splitting groups of equal texts.

Groups go, largest first, into the open shard with the least room that still
fits them; a balanced search tree of the remaining room finds it. The capacity
is the smallest at which the wanted number of shards suffices.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.tables import broadcast_up_to, saved

BROADCAST_ROWS = 1_000_000
SLOT_ROWS = 100_000


class RoomTree:
    """Open bins by remaining room: a treap, balanced by priorities hashed from the bin number."""

    def __init__(self) -> None:
        self.root = None

    def _split(self, node, key):
        """Nodes below key, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            return (*node[:3], low), high
        low, high = self._split(node[2], key)
        return low, (node[0], node[1], high, node[3])

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return (*low[:3], self._merge(low[3], high))
        return (high[0], high[1], self._merge(low, high[2]), high[3])

    def add(self, room: int, number: int) -> None:
        priority = hashlib.blake2b(number.to_bytes(8, "little"), digest_size=8).digest()
        low, high = self._split(self.root, (room, number))
        self.root = self._merge(self._merge(low, ((room, number), priority, None, None)), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Removes and returns (room, number) of the bin with the least room of at least size."""
        node, found = self.root, None
        while node:
            if node[0] >= (size, -1):
                found, node = node[0], node[2]
            else:
                node = node[3]
        if found:
            low, high = self._split(self.root, found)
            _, high = self._split(high, (found[0], found[1] + 1))
            self.root = self._merge(low, high)
        return found


#: Groups of equal size are interchangeable: a run is (size, first, last, bin), so many of that size in one bin.
Run = tuple[int, int, int, int]


def best_fit_decreasing(counts: Sequence[tuple[int, int]], capacity: int) -> list[Run]:
    """Where groups go, given how many there are of each size. Those over the capacity get bins of their own.

    After a group went into the tightest bin that holds it, that bin is still the tightest for the next one of
    its size, until it has no room for it. So groups of a size are placed a bin at a time.
    """
    runs, tree, opened = [], RoomTree(), 0
    for size, count in sorted(counts, reverse=True):
        placed = 0
        while placed < count:
            room, number = tree.take_tightest(size) or (capacity, opened)
            opened = max(opened, number + 1)
            fitting = min(count - placed, max(1, room // size))
            runs.append((size, placed, placed + fitting - 1, number))
            placed += fitting
            if room > fitting * size:
                tree.add(room - fitting * size, number)
    return runs


def level_bins(counts: Sequence[tuple[int, int]], n_bins: int) -> list[Run]:
    """Where groups go with the smallest capacity for which best fit needs at most n_bins.

    Groups larger than an equal share of what is left get bins of their own first,
    so that one huge group does not unbalance the others.
    """
    rest, left = sorted(counts, reverse=True), sum(size * count for size, count in counts)
    alone: list[Run] = []
    taken: dict[int, int] = {}
    while rest and len(alone) < n_bins - 1 and rest[0][0] * (n_bins - len(alone)) > left:
        size, count = rest[0]
        first = taken.get(size, 0)
        alone.append((size, first, first, len(alone)))
        taken[size] = first + 1
        left -= size
        rest = [(size, count - 1), *rest[1:]] if count > 1 else rest[1:]
    largest = rest[0][0] if rest else 0

    def fits(capacity: int) -> bool:
        return max((run[3] for run in best_fit_decreasing(rest, capacity)), default=0) < n_bins - len(alone)

    low = max(-(-left // (n_bins - len(alone))), largest)
    high = low + largest
    while not fits(high):
        high += max(1, high // 64)
    while low < high:
        middle = (low + high) // 2
        if fits(middle):
            high = middle
        else:
            low = middle + 1
    moved = [(s, taken.get(s, 0) + a, taken.get(s, 0) + b, len(alone) + n) for s, a, b, n in best_fit_decreasing(rest, high)]
    return alone + moved


def numbered(df: DataFrame, key: str, order: Sequence[str], n_rows: int, name: str) -> DataFrame:
    """Numbers the rows of each key from 0. A key is numbered in buckets of about SLOT_ROWS
    rows side by side, whose starts come from their counts."""
    buckets = n_rows // SLOT_ROWS + 1
    bucketed = df.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    if buckets > 1:
        bucketed = saved(bucketed, "sharding-buckets")
    counts = bucketed.groupBy(key, "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(key, "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(key, "bucket").orderBy(*order)) - 1
    return (
        bucketed.withColumn("place", place)
        .join(starts, [key, "bucket"])
        .withColumn(name, F.col("start") + F.col("place"))
        .drop("bucket", "start", "place")
    )


def shard_documents(docs: DataFrame, n_shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of docs: id, size, text_crc32, shard (0 to n_shards - 1) and slot (gapless from 0 in its shard).

    A row's size is the UTF-8 bytes of its text plus 1; null counts as empty.
    Equal texts form a group and share a shard. Only the number of groups of each size reaches the
    driver, which places them by best fit; Spark then numbers the groups of each size.
    Ids may repeat or be null; other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = saved(
        docs.select(
            F.col(id_column),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        ),
        "sharding-sizes",
    )
    groups = saved(rows.groupBy("group").agg(F.sum("size").alias("total"), F.count("*").alias("n")), "sharding-groups")
    counts = [(r["total"], r["count"]) for r in groups.groupBy("total").count().collect()]
    n_groups, n_rows = sum(count for _, count in counts), rows.count()
    runs = docs.sparkSession.createDataFrame(level_bins(counts, n_shards), "total long, first long, last long, shard int")
    within = F.col("number").between(F.col("first"), F.col("last"))
    places = numbered(groups, "total", ["group"], n_groups, "number").join(
        broadcast_up_to(runs.withColumnRenamed("total", "_total"), BROADCAST_ROWS), (F.col("total") == F.col("_total")) & within
    )
    places = saved(places.select("group", "n", "shard"), "sharding-places")
    # Texts of very many rows are few enough to broadcast, so no task gets all rows of one.
    frequent = F.col("n") > n_rows // 10_000
    common = F.broadcast(places.filter(frequent).select("group", F.col("shard").alias("common")))
    marked = rows.join(common, "group", "left")
    placed = marked.filter("common is not null").withColumnRenamed("common", "shard").unionByName(
        marked.filter("common is null").drop("common").join(places.filter(~frequent).drop("n"), "group")
    )
    return numbered(placed.drop("group"), "shard", [id_column, "text_crc32"], n_rows, "slot")
