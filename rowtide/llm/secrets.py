"""Finds secrets in texts: key assignments, access keys, long hex strings, and strings
that a tokenizer can hardly shorten.

Words of natural language and of code take few tokens; random strings take one
for every two characters or fewer. The test covers strings that known patterns miss. Digests and
identifiers are as random but no secret, and are excluded by their form.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.llm.text_batches import slices

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")

#: Strings the token test looks at: long ones of the base64 alphabets that mix letters with digits.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: Digests (MD5, SHA-1, SHA-2 in hex of one case), UUIDs, and plain numbers.
KNOWN_FORM = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9_/+-]+",
    re.IGNORECASE,
)
#: The split pattern of the byte-level rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHARACTERS_PER_TOKEN = 2.0

Span = tuple[int, int, int]


@lru_cache(maxsize=1)
def token_counter(ranks: bytes):
    import tiktoken

    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of the secrets that patterns find; kind indexes KINDS."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def random_spans(text: str, known: list[Span], count_tokens, ratio: float) -> list[Span]:
    """Candidates with fewer characters per token than ratio that overlap no known span."""
    found, known = [], sorted(known)
    starts, reach = [start for start, *_ in known], list(accumulate((end for *_, end in known), max))
    for m in CANDIDATE.finditer(text):
        value = m[0]
        if not any(c.isdigit() for c in value) or not any(c.isalpha() for c in value) or KNOWN_FORM.fullmatch(value):
            continue
        before = bisect_left(starts, m.end())
        if before and reach[before - 1] > m.start():
            continue
        if len(value) < ratio * count_tokens(value):
            found.append((m.start(), 3, m.end()))
    return found


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def redacted(text: str, spans: list[Span], mark: str) -> str:
    """The text with every run of overlapping spans replaced by one mark."""
    parts, done = [], 0
    for start, _, end in sorted(spans):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def scan_secrets(
    docs: DataFrame,
    ranks_path: str,
    id_column: str = "doc_id",
    ratio: float = CHARACTERS_PER_TOKEN,
    mark: str = "[SECRET]",
) -> DataFrame:
    """One row per row of docs: id, counts n_assign, n_access, n_hex and n_random, base_spans and
    spans (kind:start:end in code points, end exclusive, comma-joined), and the redacted text.

    ranks_path names a byte-level vocabulary in rank format. Null counts as empty
    and stays null when redacted. Ids may repeat or be null; other columns are
    ignored; an empty table gives an empty result.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_column].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = token_counter(ranks.value)
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                base = pattern_spans(text or "")
                spans = base + random_spans(text or "", base, count_tokens, ratio)
                counts = [sum(kind == k for _, kind, _ in spans) for k in range(4)]
                rows.append((*counts, listed(base), listed(spans), redacted(text, spans, mark) if spans else text))
            types = [pa.int64()] * 4 + [pa.string()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, zip(*rows), types)],
                ["id", "n_assign", "n_access", "n_hex", "n_random", "base_spans", "spans", "redacted"],
            )

    schema = f"id {id_type}, n_assign long, n_access long, n_hex long, n_random long, base_spans string, spans string, redacted string"
    return docs.select(docs[id_column].alias("id"), docs["text"]).mapInArrow(scan, schema).withColumnRenamed("id", id_column)
