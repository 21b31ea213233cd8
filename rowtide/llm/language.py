"""Tells a text's language with one character model per language.

Each model is an interpolated Kneser-Ney n-gram model of the characters of words.
Sorted arrays of n-gram hashes, one per order, hold the values of all languages. The language with the lowest cross-entropy per character wins; a
text that even that one hardly fits is rejected.
"""

from __future__ import annotations

import atexit
import functools
import os
import shutil
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.text_batches import Words, gather, slices, words

ORDER = 4
DISCOUNT = 0.75
EDGE = 32  # the space before and after a word
#: N-grams of the highest order that are turned into a part of the model at once.
PART_GRAMS = 1 << 20
UNKNOWN = "und"
#: Distinct words scored at once, and bytes of text counted at once, which bound a task's memory.
WORDS_AT_ONCE = 50_000
COUNTED_BYTES = 4 << 20


def letters_of(distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lower-case letters of each word with EDGE around them, and
    where each word starts. Words without letters are empty."""
    kept = []
    for word in distinct:
        letters = word if word.isalpha() else "".join(filter(str.isalpha, word))
        kept.append(f" {letters.lower()} " if letters else "")
    codes = np.frombuffer("".join(kept).encode("utf-32-le"), np.uint32)
    return codes, np.concatenate(([0], np.cumsum([len(k) for k in kept]))).astype(np.int64)


def letters_before(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The place of each character in its word, and the ORDER characters that end there, last one
    first, with 0 before the word."""
    lengths = np.diff(bounds)
    place = np.arange(len(codes)) - np.repeat(bounds[:-1], lengths)
    shifted = [codes.astype(np.uint64)]
    for back in range(1, ORDER):
        shifted.append(np.where(place >= back, np.roll(shifted[0], back), np.uint64(0)))
    return place, shifted


def hashes(characters: list[np.ndarray]) -> np.ndarray:
    """One hash for the n-gram in each row of n columns, the last character first."""
    out = np.zeros(len(characters[0]), np.uint64)
    for column in characters:
        out = (out + column + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


@functools.cache
def cells_of(file: str) -> np.ndarray:
    """A file that Spark brought to this machine, mapped into memory as 8-byte cells."""
    return np.memmap(SparkFiles.get(file), np.uint64, "r")


@dataclass
class Values:
    """Values per n-gram and language, in a file of 8-byte cells from `start` on: the sorted hashes of
    n-grams, where the entries of each begin, then the language and the value of each entry."""

    file: str
    start: int
    n_grams: int
    n_entries: int

    def of(self, wanted: np.ndarray, n_languages: int, otherwise: float) -> np.ndarray:
        """A row per wanted hash with a column per language."""
        out = np.full((len(wanted), n_languages), otherwise)
        sizes = [self.n_grams, self.n_grams + 1, self.n_entries, self.n_entries]
        ends = self.start + np.cumsum(sizes)
        keys, starts, langs, values = (cells_of(self.file)[e - n : e] for e, n in zip(ends, sizes))
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        known = np.flatnonzero(keys[at] == wanted)
        first = starts[at[known]].astype(np.int64)
        lengths = starts[at[known] + 1].astype(np.int64) - first
        entries = gather(first, lengths)
        out[np.repeat(known, lengths), langs[entries].astype(np.int64)] = values.view(np.float64)[entries]
        return out


def write_values(file: BinaryIO, name: str, keys: np.ndarray, langs: np.ndarray, values: np.ndarray) -> Values:
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    found = Values(name, file.tell() // 8, len(distinct), len(keys))
    for column in (distinct, np.append(starts, len(keys)), langs[order].astype(np.int64), values[order].astype(np.float64)):
        column.tofile(file)
    file.flush()
    return found


@dataclass
class LanguageModels:
    """letters are the discounted probabilities of single characters. Longer n-grams lie in the part that
    the character before their last one belongs to: parts[p][k] has the discounted probabilities of
    (k + 2)-grams, and the weights that their contexts leave to the next shorter ones."""

    languages: list[str]
    letters: Values
    parts: list[list[tuple[Values, Values]]]
    floor: np.ndarray
    reject_above: float = np.inf

    def chances(self, characters: list[np.ndarray]) -> np.ndarray:
        """Per n-gram the probability of its last character in each language."""
        n = len(self.languages)
        chance = self.floor + self.letters.of(hashes(characters[:1]), n, 0.0)
        part_of = characters[1] % np.uint64(len(self.parts))
        for part, orders in enumerate(self.parts):
            rows = np.flatnonzero(part_of == part)
            own = [c[rows] for c in characters]
            for k, (share, rest) in enumerate(orders if len(rows) else []):
                left = rest.of(hashes(own[1 : k + 2]), n, 1.0)
                chance[rows] = chance[rows] * left + share.of(hashes(own[: k + 2]), n, 0.0)
        return chance

    def bits(self, distinct: list[str]) -> np.ndarray:
        """Per word the bits that each language's model needs for it, then its number of characters."""
        codes, bounds = letters_of(distinct)
        used = np.maximum(np.diff(bounds) - 1, 0)
        if not len(codes):
            return np.zeros((len(distinct), len(self.languages) + 1))
        place, characters = letters_before(codes, bounds)
        real = place > 0
        _, sample, kind = np.unique(hashes(characters)[real], return_index=True, return_inverse=True)
        cost = np.zeros((len(codes), len(self.languages)))
        cost[real] = -np.log2(np.maximum(self.chances([c[real][sample] for c in characters]), 1e-12))[kind]
        total = np.concatenate((np.zeros((1, cost.shape[1])), np.cumsum(cost, axis=0)))
        return np.column_stack((total[bounds[1:]] - total[bounds[:-1]], used))

    def judge(self, split: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text the best language (-1 if it has no letter), its posterior and its bits per character."""
        if not split.distinct:
            nothing = np.zeros(len(split.bounds) - 1)
            return nothing.astype(int) - 1, nothing, nothing
        blocks = range(0, len(split.distinct), WORDS_AT_ONCE)
        sums = split.sums(np.concatenate([self.bits(split.distinct[b : b + WORDS_AT_ONCE]) for b in blocks]))
        bits, characters = sums[:, :-1], sums[:, -1]
        best = np.where(characters > 0, bits.argmin(axis=1), -1)
        odds = np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000.0))
        return best, np.where(best < 0, 0.0, 1 / odds.sum(axis=1)), bits.min(axis=1) / np.maximum(characters, 1)


GRAM = [f"c{i}" for i in range(ORDER)]


def count_grams(labelled: DataFrame) -> DataFrame:
    """lang, c0 .. c3 (code points, the last character first) and n for all n-grams of (text, lang) rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=COUNTED_BYTES):
            split, langs = words(batch.column("text")), np.array(batch.column("lang").to_pylist(), object)
            codes, bounds = letters_of(split.distinct)
            place, characters = letters_before(codes, bounds)
            real = place > 0
            _, sample, kind = np.unique(hashes(characters)[real], return_index=True, return_inverse=True)
            grams = [c[real][sample].astype(np.int32) for c in characters]
            word_of = np.repeat(np.arange(len(split.distinct)), np.diff(bounds))[real]
            text_of = np.repeat(np.arange(len(langs)), np.diff(split.bounds))
            for lang in sorted(set(langs)):
                times = np.bincount(split.codes[(langs == lang)[text_of]], minlength=len(split.distinct))
                n = np.bincount(kind, weights=times[word_of], minlength=len(sample)).astype(np.int64)
                seen = np.flatnonzero(n)
                name = pa.array([lang] * len(seen), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [name, *(pa.array(g[seen]) for g in grams), pa.array(n[seen])], ["lang", *GRAM, "n"]
                )

    counted = labelled.select("text", "lang").mapInArrow(count, "lang string, c0 int, c1 int, c2 int, c3 int, n long")
    return counted.groupBy("lang", *GRAM).agg(F.sum("n").alias("n"))


def write_part(table: pd.DataFrame, file: BinaryIO, name: str) -> list[tuple[Values, Values]]:
    """Interpolated Kneser-Ney values of the n-grams of one part, from the columns of count_grams with
    lang as a number; the shortest n-grams come first."""
    orders = []
    for order in range(ORDER, 1, -1):
        by_context = table.groupby(["lang", *GRAM[1:order]])["n"]
        share = (table["n"] - DISCOUNT).clip(lower=0) / by_context.transform("sum")
        contexts = by_context.agg(["sum", "size"]).reset_index()
        rest = DISCOUNT * contexts["size"] / contexts["sum"]
        written = [
            write_values(file, name, hashes([t[c].to_numpy(np.uint64) for c in gram]), t["lang"].to_numpy(), v.to_numpy())
            for t, gram, v in ((table, GRAM[:order], share), (contexts, GRAM[1:order], rest))
        ]
        orders.insert(0, tuple(written))
        # Shorter n-grams count the different characters before them, not how often they occur.
        table = table.groupby(["lang", *GRAM[: order - 1]]).size().rename("n").reset_index()
    return orders


def build_models(grams: DataFrame) -> LanguageModels | None:
    """Models of all rows of count_grams, in a file that Spark brings to every executor.

    The driver holds one part of about PART_GRAMS n-grams at a time, and executors map the
    file instead of loading it, so that the model can grow with the text.
    """
    letters = grams.groupBy("lang", "c0").agg(F.count_distinct("c1").alias("n")).toPandas()
    if letters.empty:
        return None
    languages = sorted(letters["lang"].unique())
    number = {x: i for i, x in enumerate(languages)}
    letters["lang"] = letters["lang"].map(number)
    by_lang = letters.groupby("lang")["n"]
    n_parts = grams.count() // PART_GRAMS + 1
    folder = tempfile.mkdtemp(prefix="languages-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    name = f"{os.path.basename(folder)}.cells"
    with open(os.path.join(folder, name), "wb") as file:
        share = (letters["n"] - DISCOUNT) / by_lang.transform("sum")
        known = write_values(file, name, hashes([letters["c0"].to_numpy(np.uint64)]), letters["lang"].to_numpy(), share.to_numpy())
        parts = []
        for part in range(n_parts):
            table = grams.filter(F.col("c1") % n_parts == part).toPandas()
            parts.append(write_part(table.assign(lang=table["lang"].map(number)), file, name) if len(table) else [])
    grams.sparkSession.sparkContext.addFile(os.path.join(folder, name))
    floor = (DISCOUNT * by_lang.size() / by_lang.sum()).sort_index().to_numpy() / (known.n_grams + 1)
    return LanguageModels(languages, known, parts, floor)


def fit_languages(labelled: DataFrame) -> LanguageModels | None:
    """Models from all rows of labelled (text, lang), whose lang is not null; None if they hold no letter.

    Every n-gram of every row counts. reject_above lies half-way between the bits per
    character of nearly all rows and those of letters drawn at random.
    """
    grams = count_grams(labelled).persist()
    models = build_models(grams)
    grams.unpersist()
    if models is None:
        return None
    fits = identify_languages(labelled, models, "lang").filter("score > 0")
    usual = fits.agg(F.percentile_approx("bits_per_character", 0.995, 10_000)).first()[0]
    models.reject_above = (usual + float(np.log2(models.letters.n_grams))) / 2
    return models


def identify_languages(docs: DataFrame, models: LanguageModels | None, id_column: str = "doc_id") -> DataFrame:
    """One row per row of docs: id, lang_pred, score (posterior of the best language), bits per
    character, and rejected.

    Null texts, texts without a letter, and all texts if there is no model, get
    UNKNOWN, score 0 and rejected. Ids may repeat or be null; other columns are
    ignored; an empty table gives an empty result.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in slices(batches):
            if models is None:
                best, score, bits = np.full(batch.num_rows, -1), np.zeros(batch.num_rows), np.zeros(batch.num_rows)
                names = []
            else:
                best, score, bits = models.judge(words(batch.column("text")))
                names = models.languages
            columns = [
                batch.column("id"),
                pa.array([names[b] if b >= 0 else UNKNOWN for b in best.tolist()], pa.string()),
                pa.array(score),
                pa.array(bits),
                pa.array((best < 0) | (bits > (models.reject_above if models else 0))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score", "bits_per_character", "rejected"])

    schema = f"id {id_type}, lang_pred string, score double, bits_per_character double, rejected boolean"
    rows = docs.select(docs[id_column].alias("id"), docs["text"])
    return rows.mapInArrow(identify, schema).withColumnRenamed("id", id_column)
