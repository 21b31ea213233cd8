"""Packs tokenized documents into as few fixed-length training sequences as it can.

A grouping genetic algorithm works on whole sequences: a child takes some well
filled sequences of one parent into the other, drops the sequences there that
held the same documents, and best-fits the documents displaced by that. Blocks
of documents evolve side by side, each on several islands that exchange their
best packings between epochs. Documents of sequences that stay loosely filled
are packed once more across blocks.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.encoding import tokenizer_text
from rowtide.llm.tables import saved
from rowtide.llm.text_batches import slices
from rowtide.llm.token_ids import column_tokenizer

BLOCK_PIECES = 4096
ISLANDS = 3
POPULATION = 4
CHILDREN = 10
INJECTED = 0.1
#: Sequences filled less than this are dissolved for the pass across blocks.
LOOSE = 0.99
#: Bytes of text encoded at once, which bounds a worker's memory.
ENCODED_BYTES = 6 << 20

Packing = list[list[int]]


def best_fit(lengths: list[int], items: list[int], bins: Packing, capacity: int) -> Packing:
    """Adds items in the given order, each to the fullest bin that has room, else to a new one."""
    bins = [list(b) for b in bins]
    rooms = sorted((capacity - sum(lengths[i] for i in b), n) for n, b in enumerate(bins))
    for item in items:
        at = bisect_left(rooms, (lengths[item], -1))
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(item)
        insort(rooms, (room - lengths[item], number))
    return bins


def fitness(packing: Packing, lengths: list[int]) -> tuple[int, int]:
    """Fewer bins are better; among equals, unevenly filled ones, as they empty sooner."""
    return -len(packing), sum(sum(lengths[i] for i in b) ** 2 for b in packing)


def crossover(mother: Packing, father: Packing, lengths: list[int], capacity: int, rng: random.Random) -> Packing:
    fill = [sum(lengths[i] for i in b) for b in father]
    fullest = sorted(range(len(father)), key=lambda n: -fill[n])[: max(1, len(father) // 2)]
    injected = [father[n] for n in rng.sample(fullest, max(1, int(len(fullest) * 2 * INJECTED)))]
    doubled = {i for b in injected for i in b}
    kept, displaced = list(injected), []
    for b in mother:
        if doubled.isdisjoint(b):
            kept.append(b)
        else:
            displaced += [i for i in b if i not in doubled]
    # Each child also dissolves its emptiest bin, the one that it is to save.
    emptiest = min(range(len(kept)), key=lambda n: sum(lengths[i] for i in kept[n]))
    displaced += kept.pop(emptiest)
    return best_fit(lengths, sorted(displaced, key=lambda i: -lengths[i]), kept, capacity)


def evolve(lengths: list[int], capacity: int, elites: list[Packing], seed: int, children: int = CHILDREN) -> Packing:
    """The best packing found from the elites, or from best fits in largely descending order if there are none."""
    rng, items = random.Random(seed), range(len(lengths))
    population, least = list(elites), -(-sum(lengths) // capacity)
    while len(population) < POPULATION and all(len(p) > least for p in population):
        blur = len(population) * 0.05  # the first is best fit decreasing
        noisy = sorted(items, key=lambda i: -lengths[i] * (1 + blur * rng.random()))
        population.append(best_fit(lengths, noisy, [], capacity))
    population.sort(key=lambda p: fitness(p, lengths), reverse=True)
    for _ in range(children):
        if len(population[0]) <= least:
            break
        mother, father = rng.sample(population, 2)
        population.append(crossover(mother, father, lengths, capacity, rng))
        population.sort(key=lambda p: fitness(p, lengths), reverse=True)
        population.pop()
    return population[0]


def as_packing(numbers: list[int]) -> Packing:
    bins: dict[int, list[int]] = {}
    for item, number in enumerate(numbers):
        bins.setdefault(number, []).append(item)
    return list(bins.values())


def pack_lengths(pieces: DataFrame, capacity: int, blocks: int) -> DataFrame:
    """row, length, sequence (unique), offset and fill of every row of pieces (row, length)."""

    def island(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "row"], ascending=[False, True], ignore_index=True)
        lengths = group["length"].tolist()
        elites = [as_packing(list(numbers)) for numbers in zip(*group["elites"])]
        if len(elites) == ISLANDS:  # its own elite and its neighbour's
            elites = [elites[key[1]], elites[key[1] - 1]]
        numbers = np.zeros(len(group), np.int64)
        for number, items in enumerate(evolve(lengths, capacity, elites, zlib.crc32(repr(key).encode()))):
            numbers[items] = number
        return group[["block", "island", "row", "length"]].assign(bin=numbers)

    def best(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "row"], ascending=[False, True], ignore_index=True)
        lengths = group["length"].tolist()
        packing = max((as_packing(list(n)) for n in zip(*group["elites"])), key=lambda p: fitness(p, lengths))

        sequence, offset, fill = (np.zeros(len(group), np.int64) for _ in range(3))
        for number, items in enumerate(packing):
            ends = np.cumsum([lengths[i] for i in items])
            sequence[items], fill[items] = int(group["block"][0]) << 24 | number, ends[-1]
            offset[items] = ends - [lengths[i] for i in items]
        return group[["row", "length"]].assign(sequence=sequence, offset=offset, fill=fill)

    population = pieces.select(
        F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"), "row", "length", F.array().cast("array<long>").alias("elites")
    )
    for _ in range(2):
        islands = population.withColumn("island", F.explode(F.array(*map(F.lit, range(ISLANDS)))))
        evolved = islands.groupBy("block", "island").applyInPandas(
            island, "block long, island int, row long, length long, bin long"
        )
        population = (
            evolved.groupBy("block", "row", "length")
            .agg(F.sort_array(F.collect_list(F.struct("island", "bin"))).alias("found"))
            .select("block", "row", "length", F.col("found.bin").alias("elites"))
        )
    return population.groupBy("block").applyInPandas(best, "row long, length long, sequence long, offset long, fill long")


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_column: str) -> DataFrame:
    """Each document's tokens and end_id, cut into pieces of at most capacity tokens."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer_path))
    id_type = docs.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = column_tokenizer(spec.value)
        for batch in slices(batches, limit=ENCODED_BYTES):
            pa.default_memory_pool().release_unused()
            ids, ends = tokenizer.encode(batch.column("text"))
            rows = []
            for doc in range(batch.num_rows):
                own = np.append(ids[ends[doc] : ends[doc + 1]], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part.tobytes())))
            doc, *columns = zip(*rows)
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(doc)), *map(pa.array, columns, types)],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select(docs[id_column].alias("id"), docs["text"])
    return rows.mapInArrow(cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, id_column: str = "doc_id"
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id and offset in the sequence.

    Every document ends in end_id; only documents of more than capacity tokens are
    cut. Null text counts as empty, and a document without tokens is its end_id.
    Ids may repeat or be null; other columns are ignored; an empty table gives an
    empty result.
    """
    pieces = saved(
        token_pieces(docs, tokenizer_path, capacity, end_id, id_column).withColumn("row", F.monotonically_increasing_id()),
        "packing-pieces",
    )
    open_pieces = pieces.filter(F.col("length") < capacity).select("row", "length")
    first = saved(pack_lengths(open_pieces, capacity, open_pieces.count() // BLOCK_PIECES + 1), "packing-blocks")
    loose = first.filter(F.col("fill") < LOOSE * capacity).select("row", "length")
    again = pack_lengths(loose, capacity, loose.count() // BLOCK_PIECES + 1)
    # Sequence numbers: multiples of 4, plus 0 for blocks, 1 for the pass across them, 2 for full pieces.
    packed = first.filter(F.col("fill") >= LOOSE * capacity).select("row", (F.col("sequence") * 4).alias("sequence_id"), "offset")
    packed = packed.unionByName(again.select("row", (F.col("sequence") * 4 + 1).alias("sequence_id"), "offset"))
    short = pieces.filter(F.col("length") < capacity).join(packed, "row")
    full = pieces.filter(F.col("length") == capacity).withColumns(
        {"sequence_id": F.col("row") * 4 + 2, "offset": F.lit(0).cast("long")}
    )
    return short.unionByName(full).drop("row").withColumnRenamed("id", id_column)
