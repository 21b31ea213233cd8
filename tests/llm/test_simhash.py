"""Fingerprints and their groups against brute force. All texts are made up for the test."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rowtide.llm import simhash
from rowtide.llm.simhash import Part, fingerprint, links_within, near_links, similar_fingerprints


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, ids, limit=4):
    """Smallest id reachable from each row."""
    label = dict(enumerate(ids))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            low = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= limit)
            changed |= low < label[i]
            label[i] = low
    return [label[i] for i in range(len(prints))]


@pytest.mark.parametrize("chunk", [3, 1 << 16])
def test_fingerprint(monkeypatch, chunk):
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    for text in ["", " \t", "One", "one two", "É é\x0bx\x1cy A B c d", "a b c d " * 50, "Long " * 300 + "tail"]:
        assert fingerprint(text.encode(), 4) % (1 << 64) == plain_fingerprint(text)


def test_groups_equal_brute_force(spark, table):
    rng = random.Random(5)
    texts = [None, "", "  ", "one", "One"]
    for _ in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 40, 120]))]
        for _ in range(rng.randrange(1, 6)):
            words[rng.randrange(len(words))] = f"v{rng.randrange(500)}"
            texts.append(" ".join(words))
    texts += texts[:20]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    got = {r["doc_id"]: r for r in similar_fingerprints(table(texts, ids)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] % (1 << 64) for i in ids] == prints
    assert [got[i]["component_id"] for i in ids] == components(prints, ids)
    assert len(set(components(prints, ids))) < len(set(prints)), "some fingerprints are linked"
    assert similar_fingerprints(table([])).isEmpty()


@pytest.mark.parametrize("thresholds", [(0,) * 5, (1, 0, 0, 0), (-1, 0, 0, 0, 1), (1, 1, 0), (2, 1), (-1, 4)])
def test_every_plan_finds_all_links(spark, monkeypatch, thresholds):
    """Thresholds plus one add up to five; a chain of fingerprints four bits apart must hold together,
    also in crowded places that are split into blocks."""
    assert sum(t + 1 for t in thresholds) == 5
    monkeypatch.setattr(simhash, "BLOCK", 7)
    rng = random.Random(6)
    chain = [rng.getrandbits(64)]
    for _ in range(20 if max(thresholds) < 4 else 3):
        chain.append(chain[-1] ^ sum(1 << b for b in rng.sample(range(64), 4)))
    # Bits of the part with the largest threshold are few, as it is tried with all its changes.
    widths = [8 if t > 1 else (64 - 8 * sum(u > 1 for u in thresholds)) // sum(u <= 1 for u in thresholds) for t in thresholds]
    widths[thresholds.index(min(thresholds))] += 64 - sum(widths)
    bits = iter(rng.sample(range(64), 64))
    parts = [Part([next(bits) for _ in range(w)], t) for w, t in zip(widths, thresholds)]
    signed = [int(np.uint64(p).astype(np.int64)) for p in chain + [rng.getrandbits(64)]]
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), parts, 4).collect()
    reached = {signed[0]}
    for _ in signed:
        reached |= {x for a, b in links if a in reached or b in reached for x in (a, b)}
    assert reached == set(signed[:-1])


def test_many_links_are_thinned_out(monkeypatch):
    monkeypatch.setattr(simhash, "MANY_LINKS", 10)
    prints = np.arange(64) * 3
    a, b = links_within(np.zeros(64, np.int64), prints, np.ones(64, bool), 4)
    assert len(a) == 63 and set(a) | set(b) == set(prints)
