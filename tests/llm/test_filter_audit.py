"""The filter audit against applying the filters one by one, in every order. All texts are made up for the test."""

import random
import re
from itertools import permutations

import numpy as np
import pytest

from rowtide.llm.filter_audit import audit_filters, bit_counts

FAILS = {
    "A": lambda t, w: len(w) < 200,
    "B": lambda t, w: 100 * len(set(w)) < 50 * len(w),
    "C": lambda t, w: 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
    "D": lambda t, w: bool(re.search(r"[#$%&*|]", t)),
}


@pytest.mark.parametrize("n", [0, 1, 2, 3, 1000])
def test_bit_counts(n):
    words = np.random.default_rng(n).integers(0, 1 << 32, n).astype(np.uint32)
    assert bit_counts(words).tolist() == [int((words >> i & 1).sum()) for i in range(32)]


def expected_effects(docs, labels):
    seen, failed = set(), {}
    for doc, text, part in sorted(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed[doc] = {f for f, fails in FAILS.items() if fails(text, words)} | ({"E"} if text in seen else set())
        seen.add(text)
    rows = {}
    for part in {p or "" for _, _, p in docs}:
        ids = [d for d, _, p in docs if (p or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            alive = set(ids)
            for step, f in enumerate(order, 1):
                lost = {d for d in alive if f in failed[d]}
                redundant = sum(f in failed[d] for d in ids) - len(lost)
                alive -= lost
                good, toxic = (sum(labels.get(d, (0, 0))[i] == 1 for d in lost) for i in range(2))
                unique = sum(failed[d] == {f} for d in ids)
                rows[part, order, step] = [len(alive), len(lost), redundant, unique, good, toxic, f]
                shapley[f] += len(lost)
        for key, row in rows.items():
            if key[0] == part:
                row[-1] = shapley[row[-1]]
    return rows


def test_effects_equal_filtering_in_every_order(spark):
    rng = random.Random(3)
    vocabulary = ["river", "Stone", "été", "100%", "a|b", "ROOF", "cloud", "lamp", " ", "x"] + [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "Short"] + [
        " ".join(rng.choices(vocabulary[rng.choice([0, 8, 10]) :][: rng.choice([20, 400])], k=rng.choice([50, 199, 200, 400])))
        for _ in range(30)
    ]
    docs = [(n, rng.choice(texts), rng.choice(["web", "book", None, ""])) for n in range(150)]
    labels = {n: (rng.choice([0, 1, None]), rng.choice([0, 1])) for n in range(0, 150, 2)}
    # Besides the text the table has columns with names that the audit uses itself.
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, source string, part int, failed int")
    marks = spark.createDataFrame([(n, *label) for n, label in labels.items()], "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: list(r)[3:] for r in audit_filters(table.repartition(5), marks).collect()}
    assert got == expected_effects(docs, labels)
    assert audit_filters(table.limit(0), marks).isEmpty()


def test_repeated_rows_and_null_ids_are_counted_once_each(spark):
    docs = spark.createDataFrame([(1, "same", "s"), (1, "same", "s"), (None, "same", "s"), (None, "other", "s")], "doc_id long, text string, source string")
    marks = spark.createDataFrame([(1, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int")
    row = audit_filters(docs, marks).filter("filter_order = 'EABCD' and step = 1").first()
    assert (row["kept"], row["removed"], row["good_lost"]) == (2, 2, 1)
