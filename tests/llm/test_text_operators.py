"""Text operators against brute force, exact round trips and held-out accuracy.

All texts, secrets and personal data are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest

from rowtide.llm import language as L
from rowtide.llm import near_duplicates as N
from rowtide.llm import surrogates as S
from rowtide.llm.encoding import encode_documents
from rowtide.llm.language import fit_languages, identify_languages
from rowtide.llm.packing import pack_documents
from rowtide.llm.quality import judge_quality
from rowtide.llm.secrets import scan_secrets
from rowtide.llm.sharding import best_fit_decreasing, shard_documents
from rowtide.llm.surrogates import replace_personal_data
from rowtide.llm.toxicity import fit_toxicity, score_toxicity

WORD_TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
RANKS = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
ODD = [None, "", "  \n\t ", "one", "a b c d", "same text here", "same text here", "x" * 5000, "Ünïcode ΣΑΣ İ 漢字 don't <|endoftext|> \x1c ok"]


def long_text(rng, n, words=("alpha", "beta", "gamma", "delta", "tree", "stone", "river", "cloud", "light", "road")):
    return " ".join(rng.choice(words) + str(rng.randrange(30)) for _ in range(n))


def library():
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(WORD_TOKENIZER)
    found.no_truncation()
    found.no_padding()
    return found


def test_encoding_equals_the_library(table):
    rng = random.Random(3)
    texts = ODD + [long_text(rng, 50).title() + "!" for _ in range(20)]
    got = {r[0]: tuple(r)[1:] for r in encode_documents(table(texts), WORD_TOKENIZER).collect()}
    tokenizer = library()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        digests = [" ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)]
        assert got[i] == (len(ids), *[hashlib.sha256(d.encode()).hexdigest() for d in digests]), text


def test_packing_cuts_only_long_documents_and_fills_sequences(table):
    rng = random.Random(4)
    texts = ODD + [long_text(rng, rng.randrange(1, 60)) for _ in range(60)] + [long_text(rng, 300)]
    rows = pack_documents(table(texts), WORD_TOKENIZER, capacity=256).collect()
    tokenizer, by_sequence = library(), {}
    for r in rows:
        ids = tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [1]
        part = ids[r["start"] : r["start"] + r["length"]]
        assert r["start"] == 256 * r["piece"] and len(part) == r["length"]
        assert r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert Counter(r["doc_id"] for r in rows).keys() == set(range(len(texts)))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(by_sequence) <= sum(r["length"] for r in rows) / 256 * 1.1 + 1


def test_shards_are_level_whole_and_gapless(table):
    rng = random.Random(5)
    texts = ODD + [long_text(rng, rng.randrange(1, 200)) for _ in range(200)] + ["copy of a text"] * 50
    rows = shard_documents(table(texts), 4).collect()
    assert len(rows) == len(texts)
    sizes, slots, shard_of = Counter(), {}, {}
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        assert shard_of.setdefault(text, r["shard"]) == r["shard"]
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values())


def test_best_fit_takes_the_tightest_bin():
    runs = best_fit_decreasing([(size, 1) for size in (7, 6, 3, 4, 12)], 10)
    assert {size: number for size, _, _, number in runs} == {7: 1, 6: 2, 3: 1, 4: 2, 12: 0}


@pytest.mark.parametrize("capacity", [30, 47, 200])
def test_best_fit_equals_a_linear_search(capacity):
    rng = random.Random(capacity)
    sizes = sorted(rng.choices(range(1, 40), k=300), reverse=True)
    fills = []
    for size in sizes:
        open_bins = [(capacity - fill, n) for n, fill in enumerate(fills) if capacity - fill >= size]
        if open_bins:
            fills[min(open_bins)[1]] += size
        else:
            fills.append(size)
    found = Counter()
    runs = best_fit_decreasing(list(Counter(sizes).items()), capacity)
    for size, first, last, number in runs:
        found[number] += size * (last - first + 1)
    assert [found[n] for n in range(len(fills))] == fills
    numbers = sorted((size, n) for size, first, last, _ in runs for n in range(first, last + 1))
    assert numbers == sorted((size, n) for size, count in Counter(sizes).items() for n in range(count))


def brute_components(texts):
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        sets[i] = {tuple(lowered[k : k + 5]) for k in range(max(1, len(lowered) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("large", [64, 4])
def test_near_duplicates_equal_all_pairs(table, monkeypatch, large):
    monkeypatch.setattr(N, "LARGE_COMPONENT", large)
    monkeypatch.setattr(N, "BLOCK", 8)
    rng = random.Random(6)
    texts = list(ODD)
    for _ in range(12):
        words = long_text(rng, 60).split()
        for _ in range(rng.randrange(1, 15)):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(60)] = "changed"
            texts.append(" ".join(copy))
    got = {r[0]: (r[1], r[2]) for r in N.near_duplicates(table(texts)).collect()}
    assert got == brute_components(texts)


def test_secrets(table):
    token = "Zq8" + "x9Kf2LmQ7vR4tB1nW6"
    texts = [None, f'Password = "{token}" and', "token: short", "AKIA" + "A1" * 8, "d" * 32, f"see {token}/{token[::-1]} now", "an ordinary-sentence-of-long-words"]
    rows = {r["doc_id"]: r for r in scan_secrets(table(texts), RANKS).collect()}
    assert [rows[i]["spans"].split(":")[0] for i in range(7)] == ["", "assign", "", "access", "hex", "random", ""]
    assert rows[0]["redacted"] is None and rows[1]["redacted"] == '[SECRET]" and'
    assert rows[2]["redacted"] == texts[2]


def brute_repeats(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)})


def test_quality_counts_and_verdicts(table):
    rng = random.Random(7)
    good = [long_text(rng, 80) for _ in range(60)]
    bad = [" ".join(w + "***" for w in long_text(rng, 80).split()) for _ in range(6)]
    texts = ODD + ["a line\nb\na line\n\n\na line", "p q r s t u p q r s t v p q r s t"] + good + bad
    rows = {r["doc_id"]: r for r in judge_quality(table(texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert (rows[i]["n_words"], rows[i]["word_chars"], rows[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), brute_repeats(words))
    assert rows[len(ODD)]["n_dup_lines"] == 2
    kept = [rows[i]["kept"] for i in range(len(ODD) + 2, len(texts))]
    assert kept == [True] * len(good) + [False] * len(bad)


def test_languages_of_held_out_texts(spark, table):
    rng = random.Random(8)
    parts = {"aa": ["ta", "ki", "mo", "ru"], "bb": ["schl", "ung", "ein", "ach"]}
    texts = {x: [" ".join("".join(rng.choices(p, k=3)) for _ in range(40)) for _ in range(30)] for x, p in parts.items()}
    known = spark.createDataFrame([(t, x) for x in texts for t in texts[x][:20]], "text string, lang string")
    models = fit_languages(known)
    tested = [t for x in texts for t in texts[x][20:]]
    got = {r["doc_id"]: r["lang_pred"] for r in identify_languages(table(tested + [None, "", "12 34"]), models).collect()}
    assert [got[i] for i in range(23)] == ["aa"] * 10 + ["bb"] * 10 + ["und"] * 3


def test_a_rare_language_keeps_its_model_beside_a_large_one(spark, table, monkeypatch):
    monkeypatch.setattr(L, "PART_GRAMS", 500)
    monkeypatch.setattr(L, "MAX_GRAMS", 500, raising=False)
    rng = random.Random(10)
    large = ["".join(rng.choices("abcdefghij", k=400)) for _ in range(40)]
    rare = "ωκεανός ποταμός θάλασσα"  # each n-gram occurs about once
    known = spark.createDataFrame([(t, "aa") for t in large] + [(rare, "rr")], "text string, lang string")
    models = fit_languages(known)
    assert models.languages == ["aa", "rr"]
    got = {r["doc_id"]: (r["lang_pred"], r["rejected"]) for r in identify_languages(table([rare, large[0]]), models).collect()}
    assert got == {0: ("rr", False), 1: ("aa", False)}


def test_rejection_does_not_depend_on_the_order_of_rows(spark):
    rng = random.Random(11)
    rows = [("ta ta ta ta", "aa")] * 600 + [("".join(rng.choices("abcdefghijklm", k=60)), "aa") for _ in range(60)]
    limits = [fit_languages(spark.createDataFrame(r, "text string, lang string")).reject_above for r in (rows, rows[::-1])]
    assert limits[0] == pytest.approx(limits[1])


def test_toxicity_of_held_out_texts(spark, table):
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(400):
        words, toxic = long_text(rng, 60).split(), i % 4 == 0
        for _ in range(4 * toxic):
            words[rng.randrange(60)] = rng.choice(["grumbleface", "nastywort"])  # made-up insults
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    docs = table(texts)
    model = fit_toxicity(spark.createDataFrame(labels[:300], "doc_id long, toxic int"), docs)
    got = {r["doc_id"]: r["predicted"] for r in score_toxicity(docs, model).collect()}
    assert sum(got[i] == y for i, y in labels[300:]) >= 97
    assert score_toxicity(table([None, ""]), model).filter("score between 0 and 1").count() == 2


def test_surrogates_are_distinct_consistent_and_of_the_same_form(table):
    mails = [f"jan.{i}@mail{i}.example.com" for i in range(30)]
    texts = [f"write to {m} or +1 (212) 555-01{i:02d}, ip 10.0.0.{i}, Frau Anna Berg" for i, m in enumerate(mails)] + [mails[0], None, ""]
    rows = {r["doc_id"]: r["text"] for r in replace_personal_data(table(texts), "key").collect()}
    new = [re.fullmatch(r"write to (\S+@\S+) or (\+1 \(\d{3}\) \d{3}-\d{4}), ip (\d+\.\d+\.\d+\.\d+), (Frau \w+ \w+)", rows[i]) for i in range(30)]
    assert all(new) and len({m[1] for m in new}) == 30 and len({m[2] for m in new}) == 30 and len({m[4] for m in new}) == 1
    assert rows[30] == new[0][1] and rows[31] is None and rows[32] == ""
    assert not any(m in (t or "") for m in mails for t in rows.values())


def replaced_texts(table, texts):
    return [r["text"] for r in replace_personal_data(table(texts), "key").orderBy("doc_id").collect()]


def test_mentions_of_one_entity_match_in_any_format(table):
    names = replaced_texts(table, ["Mr John Smith", "Mr Smith", "Mr. Smith", "Mrs SMITH", "Mr Jack Smith"])
    assert len({n.split()[-1].lower() for n in names}) == 1 and "smith" not in names[0].lower()
    assert [n.split()[0] for n in names] == ["Mr", "Mr", "Mr.", "Mrs", "Mr"] and names[3].split()[1].isupper()
    assert names[0] != names[4]
    a, b, c, d = replaced_texts(table, ["212 555-0142", "212-555-0142", "Jan@mail.example.com", "jan@MAIL.example.com"])
    assert a.replace(" ", "-") == b and a[3] == " " and a != "212 555-0142" and c == d


def test_more_surnames_than_short_surrogates(table, monkeypatch):
    # Two syllables make 16 short surnames.
    monkeypatch.setattr(S, "SYLLABLES", {name: x[:2] * 8 for name, x in S.SYLLABLES.items()})
    monkeypatch.setattr(S, "saved", limited(S.saved, 40))
    names = [f"Mr N{a}{b}" for a in "abcdef" for b in "ghijk"]
    assert len(set(replaced_texts(table, names))) == len(names)


def limited(function, calls):
    """function, which fails when called more often."""
    left = iter(range(calls))

    def call(*args):
        assert next(left, None) is not None, "no end in sight"
        return function(*args)

    return call


def test_international_numbers_of_any_grouping(table):
    numbers = ["+49 30 1234567", "+33 1 23 45 67 89", "+34 612 345 678", "+44 (0)20 7946 0958", "0049 30 1234567", "+1 212 555 0142"]
    new = replaced_texts(table, [f"ruf {n} 2024 an" for n in numbers[1:4]] + [f"ruf {n}, bitte" for n in numbers])
    for text, number in zip(new, numbers[1:4] + numbers):
        form = re.escape(number[:3]) + re.sub(r"\d", r"\\d", re.escape(number[3:]))
        assert re.fullmatch(f"ruf {form}(, bitte| 2024 an)", text) and number not in text
    assert new[3][7:] == new[7][8:]


def test_no_known_name_stays(table):
    texts = [
        "Mr John Smith called. John Smith was late, said Smith. SMITH'S car.", "Mrs Smith-Jones", "Mr. O'Neil and O'Neil's dog",
        "Dr Anna Berg", "Herr Prof. Dr. Berg", "0171 2345678", "ruf 06 12 34 56 78 an", "am 01-02-2024 um 15 Uhr, Smith",
    ]
    new = replaced_texts(table, texts)
    first, last = re.fullmatch(r"Mr (\w+) (\w+) called\. \1 \2 was late, said \2\. \w+'S car\.", new[0]).groups()
    assert {first, last}.isdisjoint({"John", "Smith"}) and f"{last.upper()}'S" in new[0]
    assert re.fullmatch(r"Mrs \w+", new[1]) and re.fullmatch(r"Mr\. (\w+) and \1's dog", new[2])
    assert re.fullmatch(r"Dr \w+ (\w+)", new[3])[1] == re.fullmatch(r"Herr Prof\. Dr\. (\w+)", new[4])[1] != "Berg"
    assert re.fullmatch(r"0\d{3} \d{7}", new[5]) and re.fullmatch(r"ruf 0\d( \d\d){4} an", new[6])
    assert new[5] != texts[5] and new[6] != texts[6] and new[7] == texts[7]


def test_empty_tables(spark, table):
    docs = table(["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    frames = [
        encode_documents(docs, WORD_TOKENIZER), pack_documents(docs, WORD_TOKENIZER), shard_documents(docs, 4),
        N.near_duplicates(docs), scan_secrets(docs, RANKS), judge_quality(docs), replace_personal_data(docs, "key"),
        identify_languages(docs, None), score_toxicity(docs, fit_toxicity(labels, docs)),
    ]
    assert [df.count() for df in frames] == [0] * len(frames)
