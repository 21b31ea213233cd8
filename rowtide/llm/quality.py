"""Judges text quality by weak supervision, in DataFrame functions only.

Rules vote good or bad, or abstain. Expectation-maximisation over the counts of
vote patterns estimates how accurate each rule is, without labels, and a
document's posterior probability of being good takes the place of a filter that
all rules must pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.tables import saved

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
#: Rules as a name with the measure above which it votes bad and that below which it votes good.
#: A rule for one kind of fault says nothing of texts without it: it never votes good.
RULES = {
    "symbols_per_word": (0.2, None),
    "repeated_word_share": (0.2, None),
    "duplicate_line_share": (0.3, None),
    "capital_share": (0.5, None),
    "exclamations_per_word": (0.3, None),
    "adjacent_repeat_share": (0.3, None),
    "distance_from_usual_word_length": (4.0, 2.5),
}
USUAL_WORD_LENGTH = 6.0
#: First guess of how often a rule's bad votes are right.
BAD_VOTE_RIGHT = 0.95


def replaced(text: Column, characters: str, by: str = "") -> Column:
    return F.translate(text, characters, by * len(characters))


def bound(value: Column, use) -> Column:
    """use(value), where value is computed once however often use refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of WINDOW words that occur twice or more."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)]),
    )

    def repeated_starts(placed: Column) -> Column:
        def same(a: Column, i: Column) -> Column:
            return F.coalesce(F.get(placed, i)["hash"] == a["hash"], F.lit(False))

        starts = F.filter(placed, lambda a, i: same(a, i - 1) | same(a, i + 1))
        return F.sort_array(F.transform(starts, lambda a: a["start"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0),
            lambda total, words: total + words,
        )

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, bound(bound(placed, repeated_starts), covered)).otherwise(0)

    return bound(windows, count).cast("long")


def measure(docs: DataFrame, id_column: str) -> DataFrame:
    """Counts per document that the rules are stated over."""
    text = F.coalesce(docs["text"], F.lit(""))
    counted = (
        docs.select(docs[id_column].alias("id"), text.alias("text"), replaced(text, SPACES, " ").alias("spaced"))
        .withColumn("words", F.array_remove(F.split("spaced", " "), ""))
        .withColumn("joined", F.replace("spaced", F.lit(" "), F.lit("")))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.length(replaced(line, SPACES)) > 0))
    )
    length = F.length("joined")

    def count_of(characters: str) -> Column:
        return length - F.length(replaced(F.col("joined"), characters))

    return counted.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        length.cast("long").alias("word_chars"),
        count_of(SYMBOLS).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        count_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        count_of("!").alias("n_exclamations"),
        F.size(F.array_compact(F.transform("words", lambda w, i: F.when(w == F.get("words", i - 1), 1)))).alias("n_adjacent"),
    )


def votes() -> dict[str, Column]:
    """-1 (bad), 1 (good) or 0 (abstains) per rule."""

    def per_word(column: str) -> Column:
        return F.col(column) / F.greatest("n_words", F.lit(1))

    measures = {
        "symbols_per_word": per_word("n_symbols"),
        "repeated_word_share": per_word("n_repeat_words"),
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "capital_share": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "exclamations_per_word": per_word("n_exclamations"),
        "adjacent_repeat_share": per_word("n_adjacent"),
        "distance_from_usual_word_length": F.abs(per_word("word_chars") - USUAL_WORD_LENGTH),
    }
    return {
        name: F.when(measures[name] > bad, -1).when(measures[name] < F.lit(good).cast("double"), 1).otherwise(0)
        for name, (bad, good) in RULES.items()
    }


def log_odds(chance: float) -> float:
    chance = min(max(chance, 1e-6), 1 - 1e-6)
    return math.log(chance / (1 - chance))


def fit_rules(patterns: Iterable[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Log odds of being good before any vote, and what each vote of each rule adds.

    patterns are (votes, documents). The balance of good and bad is that of documents
    without and with a bad vote, and never in favour of bad. Estimates, in turn, how
    likely each pattern is good and how often each rule's votes are right. A rule's
    first guess counts as much as its votes: no other rule may see the fault that it looks
    for, and votes alone could not tell it from a rule that is always wrong. An
    abstention adds nothing.
    """
    patterns = list(patterns)
    total = sum(n for _, n in patterns)
    clean = sum(n for votes, n in patterns if -1 not in votes)
    share = max(0.5, (clean + 1) / (total + 2))
    prior, guess = log_odds(share), {-1: 1 - BAD_VOTE_RIGHT, 1: share}
    good = [guess[-1] if -1 in votes else share for votes, _ in patterns]
    for _ in range(rounds):
        weights = []
        for rule in range(len(RULES)):
            weight = {0: 0.0}
            for vote in (-1, 1):
                cast = sum(n for v, n in patterns if v[rule] == vote) + 1
                found = sum(g * n for g, (v, n) in zip(good, patterns) if v[rule] == vote) + guess[vote]
                weight[vote] = log_odds((found / cast + guess[vote]) / 2) - prior
            weights.append(weight)
        before, good = good, []
        for pattern, _ in patterns:
            odds = prior + sum(w[v] for w, v in zip(weights, pattern))
            good.append(1 / (1 + math.exp(-max(-500.0, min(500.0, odds)))))
        if max((abs(a - b) for a, b in zip(before, good)), default=0) < 1e-6:
            break
    return prior, weights


def judge_quality(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per row of docs: id, the counts of `measure`, base_failed, good_probability and kept.

    base_failed marks documents with fewer than MIN_WORDS words or with over a
    fifth of their words in repeated windows; these are never kept. Others are kept
    if they are more likely good than bad. Null text counts as empty. Ids may
    repeat or be null; other columns are ignored; an empty table gives an empty result.
    """
    judged = saved(measure(docs, id_column).withColumns({f"vote_{n}": v for n, v in votes().items()}), "quality-votes")
    names = [f"vote_{n}" for n in RULES]
    counts = judged.groupBy(*names).count().collect()  # at most 3 ** len(RULES) rows
    prior, weights = fit_rules((tuple(r[:-1]), r[-1]) for r in sorted(counts))
    odds = F.lit(prior)
    for name, weight in zip(names, weights):
        odds = odds + F.when(F.col(name) == -1, weight[-1]).when(F.col(name) == 1, weight[1]).otherwise(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        judged.withColumn("base_failed", failed)
        .withColumn("good_probability", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5))
        .withColumnRenamed("id", id_column)
    )
