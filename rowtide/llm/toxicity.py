"""Scores texts for toxicity by how well a toxic and an ordinary dictionary compress them.

Both Zstandard dictionaries hold the same ordinary text; the toxic one begins
with text typical of toxic documents. A window of words that it compresses
further speaks like those. A document's score comes from the savings of its windows,
calibrated on documents that the dictionaries were not made from.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.text_batches import slices

WINDOW = 16
GRAM = 4
TOXIC_BYTES, ORDINARY_BYTES = 4096, 8192
#: The models learn from at most so many toxic and so many ordinary documents.
MAX_TOXIC, MAX_ORDINARY = 3000, 6000
#: A character n-gram is typical if its share among toxic documents is so many times, and so many
#: standard errors, above that among ordinary ones.
LIFT, STANDARD_ERRORS = 30, 8
SAVING = 3


def windows(text: str) -> list[bytes]:
    found = text.lower().split()
    return [f" {' '.join(found[i : i + WINDOW])} ".encode() for i in range(0, len(found), WINDOW)]


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=14, hash_log=15, search_log=4, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


@lru_cache(maxsize=4)
def compressors(toxic: bytes, ordinary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
    return compressor(toxic + ordinary), compressor(ordinary)


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray | None = None

    def features(self, text: str) -> tuple[float, ...]:
        """1, then mean, largest and share of notable savings in bytes per window, and the log of the number of windows."""
        with_toxic, without = compressors(self.toxic, self.ordinary)
        found = windows(text)
        if not found:
            return (1.0, 0.0, 0.0, 0.0, 0.0)
        savings = [len(without.compress(w)) - len(with_toxic.compress(w)) for w in found]
        notable = sum(s >= SAVING for s in savings)
        return (1.0, sum(savings) / len(savings), float(max(savings)), notable / len(savings), math.log(len(savings)))

    def score(self, texts: list[str | None]) -> np.ndarray:
        features = np.array([self.features(t or "") for t in texts]).reshape(len(texts), 5)
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def dictionary(samples: list[bytes], size: int) -> bytes:
    """The pieces that a trained Zstandard dictionary of the samples holds; all of them if they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def typical_words(toxic: list[str], ordinary: list[str]) -> list[str]:
    """The words of toxic texts that hold an n-gram typical of them, as often as they occur."""

    def counts(texts: list[str]) -> Counter:
        found: Counter = Counter()
        for text in texts:
            joined = f" {' '.join(text.lower().split())} "
            found.update({joined[i : i + GRAM] for i in range(len(joined) - GRAM + 1)})
        return found

    here, there = counts(toxic), counts(ordinary)
    typical = set()
    for gram, n in here.items():
        share, other = n / len(toxic), there[gram] / len(ordinary)
        both = (n + there[gram]) / (len(toxic) + len(ordinary))
        error = math.sqrt(both * (1 - both) * (1 / len(toxic) + 1 / len(ordinary))) or 1.0
        if share >= LIFT * (there[gram] + 1) / len(ordinary) and share - other >= STANDARD_ERRORS * error:
            typical.add(gram)
    found = []
    for text in toxic:
        for word in text.lower().split():
            edged = f" {word} "
            if any(edged[i : i + GRAM] in typical for i in range(len(edged) - GRAM + 1)):
                found.append(word)
    return found


def logistic(features: np.ndarray, labels: np.ndarray, rounds: int = 50) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (chance - labels) + 0.01 * weights
        curve = (features.T * (chance * (1 - chance))) @ features + 0.01 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(labelled: DataFrame, docs: DataFrame, id_column: str = "doc_id") -> ToxicityModel:
    """A model from labelled (id, toxic 0 or 1) and their texts in docs.

    Learns from at most MAX_TOXIC and MAX_ORDINARY documents, picked by the hash of
    their id: two thirds make the dictionaries, one third calibrates the score.
    """
    order = F.xxhash64(id_column)
    picked = (
        labelled.filter("toxic = 1").orderBy(order).limit(MAX_TOXIC)
        .unionByName(labelled.filter("toxic = 0").orderBy(order).limit(MAX_ORDINARY))
    )
    rows = docs.select(id_column, "text").join(F.broadcast(picked), id_column).select("text", "toxic", id_column)
    sample = sorted((r[2], r[0] or "", r[1]) for r in rows.collect())
    random.Random(1).shuffle(sample)
    third = len(sample) // 3
    toxic, ordinary = ([t for _, t, y in sample[third:] if y == label] for label in (1, 0))
    typical = typical_words(toxic, ordinary) if toxic and ordinary else []
    plain = [w for t in ordinary for w in windows(t)]
    random.Random(2).shuffle(plain)
    model = ToxicityModel(
        dictionary(windows(" ".join(typical)), TOXIC_BYTES), dictionary(plain[:60_000], ORDINARY_BYTES)
    )
    features = np.array([model.features(t) for _, t, _ in sample[:third]]).reshape(third, 5)
    model.weights = logistic(features, np.array([y for *_, y in sample[:third]], float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id") -> DataFrame:
    """One row per row of docs: id, score (0 to 1, higher is likelier toxic) and predicted (1 from 0.5 on).

    Reads whole texts and nothing else. Null counts as empty, which has the score of
    a text without any saving. Ids may repeat or be null; other columns are ignored; an empty
    table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = shared.value.score(batch.column("text").to_pylist())
            predicted = pa.array((scores >= 0.5).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores), predicted], ["id", "score", "predicted"])

    rows = docs.select(docs[id_column].alias("id"), docs["text"])
    return rows.mapInArrow(score, f"id {id_type}, score double, predicted int").withColumnRenamed("id", id_column)
