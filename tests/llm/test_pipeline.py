"""The corpus pipeline over a small table. All texts and secrets are made up for the test."""

import random

import corpus_pipeline

SYLLABLES = ["ta", "ki", "mo", "ru", "sel", "von"]


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)

    def prose():
        return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(60))

    texts = [prose() for _ in range(40)]
    secret = "Zq8x9Kf2LmQ7vR4tB1nW6"
    rows = [(i, t, "aa", "web", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "aa", "web", 1), (101, "too few words", "aa", "web", 1), (102, None, None, None, None), (103, "", "aa", "web", 0)]
    # A row that occurs twice stays two rows.
    rows += 2 * [(104, f"{prose()} password={secret}", "aa", "web", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs.columns, corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), "stage")
        kept[name] = sorted(r["doc_id"] for r in docs.select("doc_id").collect())
        if name == "without secrets":
            found = [r["text"] for r in docs.filter("doc_id = 104").collect()]
            assert len(found) == 2 and all("[SECRET]" in t and secret not in t for t in found)
        assert name == "packed" or docs.columns == before
    clean = [*range(40), 104, 104]
    assert 102 not in kept["known language"] and 103 not in kept["known language"]
    assert kept["good quality"] == sorted([*clean, 100])
    assert kept["one of each group"] == kept["without secrets"] == kept["packed"] == clean
