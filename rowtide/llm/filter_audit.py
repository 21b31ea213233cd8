"""Shows how document filters interact: what each removes in every order of applying them.

A document is one bit per set of filters: set if it survives that set. Counted per bit
over all documents, these words give the survivors of every subset, and with
them every order's losses, without filtering anything again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.tables import saved
from rowtide.llm.text_batches import slices

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
MIN_WORDS = 200


def failures(text: bytes, n_characters: int) -> int:
    """One bit for each of the filters A to D that a text fails: too few words, too few
    distinct words, too many capitals, symbols of markup."""
    words = text.split()
    few = len(words) < MIN_WORDS
    repetitive = 100 * len(set(words)) < 50 * len(words)
    shouting = 100 * (len(text) - len(text.translate(None, CAPITALS))) > 2 * n_characters
    symbols = len(text.translate(None, SYMBOLS)) < len(text)
    return few | repetitive << 1 | shouting << 2 | symbols << 3


def survival_words() -> np.ndarray:
    """For each set of failed filters a word with a bit for each subset of filters that has none of them."""
    failed, subset = np.arange(SUBSETS)[:, None], np.arange(SUBSETS)
    return (((failed & subset) == 0).astype(np.uint64) << subset.astype(np.uint64)).sum(axis=1).astype(np.uint32)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How often each of the 32 bits is set. Carry-save adders turn three words of equal weight into a
    sum and a carry of twice the weight, until at most two of each weight are left."""
    counts, weight, level = np.zeros(SUBSETS, np.int64), 1, words
    while len(level):
        carries = []
        while len(level) > 2:
            third = len(level) // 3
            a, b, c, rest = level[:third], level[third : 2 * third], level[2 * third : 3 * third], level[3 * third :]
            half = a ^ b
            carries.append((a & b) | (half & c))
            level = np.concatenate((half ^ c, rest))
        for word in level:
            counts += weight * ((int(word) >> np.arange(SUBSETS)) & 1)
        level, weight = np.concatenate(carries) if carries else level[:0], 2 * weight
    return counts


def text_failures(docs: DataFrame, id_column: str, text_column: str, part_column: str) -> DataFrame:
    """id, part, digest of the text and its failures of A to D for every row of docs."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(iter([whole])):
                texts = pc.fill_null(batch.column("text"), "")
                characters = pc.utf8_length(texts).to_pylist()
                encoded = texts.cast(pa.binary()).to_pylist()
                columns = [
                    batch.column("id"),
                    batch.column("part"),
                    pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in encoded], pa.binary()),
                    pa.array([failures(t, n) for t, n in zip(encoded, characters)], pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "part", "digest", "failed"])

    part = F.coalesce(F.col(part_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), part.alias("part"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(judged, f"id {id_type}, part string, digest binary, failed int")


def subset_survivors(failed: DataFrame) -> DataFrame:
    """Per part and label how many documents survive each subset of filters, as 32 numbers.

    `failed` has part, good, toxic, failed (a set of filters) and sign: documents with
    sign -1 are taken off the counts.
    """
    words = survival_words()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            found = [
                (*key, (bit_counts(words[group["failed"].to_numpy()]) * key[-1]).tolist())
                for key, group in rows.groupby(["part", "good", "toxic", "sign"])
            ]
            part, good, toxic, _, counts = zip(*found) if found else ((),) * 5
            types = [pa.string(), pa.bool_(), pa.bool_(), pa.list_(pa.int64())]
            columns = list(map(pa.array, (part, good, toxic, counts), types))
            yield pa.RecordBatch.from_arrays(columns, ["part", "good", "toxic", "counts"])

    partial = failed.mapInArrow(counted, "part string, good boolean, toxic boolean, counts array<long>")
    total = F.array(*[F.sum(F.col("counts")[i]) for i in range(SUBSETS)])
    return partial.groupBy("part", "good", "toxic").agg(total.alias("counts"))


def order_effects(survivors: DataFrame) -> DataFrame:
    """What each filter does at its place in every order, per part, from the survivors of all subsets."""

    def effects(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in parts:
            rows = []
            for part, everyone, good, toxic in zip(*[frame[c] for c in ("part", "everyone", "good", "toxic")]):
                shapley = dict.fromkeys(FILTERS, 0)
                steps = []
                for order in permutations(FILTERS):
                    before = 0
                    for step, letter in enumerate(order, 1):
                        own = 1 << FILTERS.index(letter)
                        after = before | own
                        removed = int(everyone[before] - everyone[after])
                        others = SUBSETS - 1 - own
                        steps.append(
                            (
                                part,
                                "".join(order),
                                step,
                                int(everyone[after]),
                                removed,
                                int(everyone[0] - everyone[own]) - removed,
                                int(everyone[others] - everyone[-1]),
                                int(good[before] - good[after]),
                                int(toxic[before] - toxic[after]),
                                letter,
                            )
                        )
                        shapley[letter] += removed
                        before = after
                rows += [(*s[:-1], shapley[s[-1]]) for s in steps]
            if rows:
                yield pd.DataFrame(rows, columns=names)

    schema = (
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long"
    )
    names = [field.split()[0] for field in schema.split(", ")]
    return survivors.mapInPandas(effects, schema)


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source"
) -> DataFrame:
    """One row per part, order of the five filters and step.

    Filters A to D look at a document's text (see `failures`); E drops a text that a
    document with a smaller id has, anywhere in the table. Every document is first counted as such
    a copy; then the first one of each text is taken off and counted as none, so
    that no group of copies ever meets in one task. `shapley` is what the filter removes, summed over
    all orders. `labels` has the id, quality and toxic; documents without a label count in the
    other columns.

    Null texts are empty, and all empty texts equal. A null part is an empty string. Rows
    that share id and text count as copies of one another but for one; null ids come last. Ties and very
    long texts need no care; other columns are ignored; an empty table gives an empty result.
    """
    label = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    texts = text_failures(docs, id_column, text_column, part_column).join(label, "id", "left")
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    rows = saved(texts.select("id", "part", "digest", "failed", *flags), "audit-texts")
    order = F.struct(F.col("id").isNull(), "id")
    first = rows.groupBy("digest").agg(F.min_by(F.struct("part", "failed", "good", "toxic"), order).alias("first"))
    signs = F.explode(F.array(F.lit(-1), F.lit(1))).alias("sign")
    firsts = first.select("first.*", signs)
    as_copy = F.col("failed") + COPY
    firsts = firsts.withColumn("failed", F.when(F.col("sign") < 0, as_copy).otherwise(F.col("failed")))
    every = rows.select("part", as_copy.alias("failed"), "good", "toxic", F.lit(1).alias("sign")).unionByName(firsts)
    counts = subset_survivors(every)

    def of(condition: str) -> F.Column:
        return F.array(*[F.sum(F.when(F.expr(condition), F.col("counts")[i]).otherwise(0)) for i in range(SUBSETS)])

    survivors = counts.groupBy("part").agg(
        of("true").alias("everyone"), of("good").alias("good"), of("toxic").alias("toxic")
    )
    return order_effects(survivors)
