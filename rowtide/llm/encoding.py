"""Byte-pair encoding of texts, word by word over a shared prefix trie.

The distinct words of a batch form a trie. Walked depth first, each node keeps
the last token of its prefix's encoding; the encoding before that token belongs
to an ancestor. A prefix that many words share is so encoded once. A token can
be last if merging leaves it apart from the last token of the prefix before it,
and for every prefix exactly one token is.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rowtide.llm.text_batches import slices, words

WORD_END = "</w>"
#: The longest token that can end at a place is looked up by so many last characters.
TAIL = 4
#: Letters whose lower case depends on their neighbours in Python only.
UNLIKE_LOWER = "Σİ"
#: Bytes of text encoded at once: more text shares more words.
ENCODED_BYTES = 12 << 20
#: Entries after which a worker's caches start anew; this bounds memory, not what is encoded.
CACHE_ENTRIES = 1_000_000


class TrieEncoder:
    """Encodes words for a vocabulary whose last tokens of words end in WORD_END."""

    def __init__(self, vocabulary: dict[str, int], merges: list) -> None:
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in merges]
        self.rank = {(vocabulary[a], vocabulary[b]): r for r, (a, b) in enumerate(pairs)}
        self.made_of = {}
        for a, b in reversed(pairs):
            self.made_of[vocabulary[a + b]] = (vocabulary[a], vocabulary[b])
        usable = {t: i for t, i in vocabulary.items() if i in self.made_of or len(t.removesuffix(WORD_END)) == 1}
        self.final = {t.removesuffix(WORD_END): i for t, i in usable.items() if t.endswith(WORD_END)}
        self.inner = {t: i for t, i in usable.items() if not t.endswith(WORD_END)}
        self.length = {i: len(t.removesuffix(WORD_END)) for t, i in usable.items()}
        self.longest = longest_by_ending(self.inner), longest_by_ending(self.final)
        self.edges: tuple[dict, dict] = {}, {}
        self.stays_apart: dict[int, bool] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at the left (0) or right (1) edge of a token while it is being merged,
        innermost first, each with the rank of the merge that absorbs it."""
        if token not in self.edges[side]:
            if token in self.made_of:
                parts = self.made_of[token]
                inner = self.edge(parts[side], side)
                found = [*inner[:-1], (parts[side], self.rank[parts]), (token, inf)]
            else:
                found = [(token, inf)]
            self.edges[side][token] = found
        return self.edges[side][token]

    def apart(self, a: int, b: int) -> bool:
        """Whether merging in rank order, leftmost first, leaves a and b two tokens when side by side."""
        left, right, i, j = self.edge(a, 1), self.edge(b, 0), 0, 0
        while True:
            (x, x_until), (y, y_until) = left[i], right[j]
            across = self.rank.get((x, y), inf)
            if across < x_until and across <= y_until and across < inf:
                return False
            if x_until == y_until == inf:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def encode(self, distinct: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """The token ids of every word."""
        if len(self.stays_apart) > CACHE_ENTRIES:
            self.stays_apart.clear()
        known, length, encoded, path, last = self.stays_apart, self.length, {}, "", []
        for word in sorted(distinct):  # the order of a depth-first walk
            size, shared = len(word), 0
            most = min(len(path), size) - 1
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del last[shared:]
            for end in range(shared + 1, size + 1):
                tokens, longest = (self.inner, self.longest[0]) if end < size else (self.final, self.longest[1])
                start = max(0, end - longest.get(word[end - TAIL : end], TAIL))
                while True:
                    token = tokens.get(word[start:end])
                    if token is not None:
                        if start == 0:
                            break
                        pair = last[start - 1] << 32 | token
                        fits = known.get(pair)
                        if fits is None:
                            fits = known[pair] = self.apart(last[start - 1], token)
                        if fits:
                            break
                    elif start == end:
                        raise ValueError(f"the vocabulary lacks a character of {word!r}")
                    start += 1
                last.append(token)
            path, end, ids = word, size, [last[-1]]
            while end := end - length[ids[-1]]:
                ids.append(last[end - 1])
            encoded[word] = tuple(ids[::-1])
        return encoded


def longest_by_ending(tokens: Iterable[str]) -> dict[str, int]:
    """The length of the longest token for each ending of TAIL characters; other tokens are no longer than that."""
    found: dict[str, int] = {}
    for token in tokens:
        if len(token) > TAIL:
            found[token[-TAIL:]] = max(len(token), found.get(token[-TAIL:], 0))
    return found


class ChunkEncoder:
    """Encodes strings without ASCII white space as the tokenizers library does."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(tokenizer_json)
        self.trie = TrieEncoder(spec["model"]["vocab"], spec["model"]["merges"])
        self.special = [t["content"] for t in spec["added_tokens"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.ascii_words = re.compile(
            split.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9").replace(r"\s", " ").replace("[[", "[").replace("]]", "]")
        )
        self.token = {i: t for t, i in self.library.get_vocab(with_added_tokens=True).items()}
        # The letter that stands for each byte of an accented character.
        accented = [c for c in map(chr, range(0x80, 0x800)) if c.isalpha()]
        as_letters = [self.library.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in accented]
        self.byte_letters = {b: x for c, letters in zip(accented, as_letters) for b, x in zip(c.encode(), letters)}
        self.known: dict[str, tuple[int, ...]] = {}

    def parts(self, chunk: str) -> list[str]:
        """The words that the library's normalizer and splitter make of a chunk."""
        if chunk.isascii():
            if chunk.isalpha():
                return [chunk.lower()]
            if chunk.isprintable():
                return self.ascii_words.findall(chunk.lower())
        elif is_normalized("NFC", chunk) and not any(c in chunk for c in UNLIKE_LOWER):
            letters = chunk.rstrip(",.")
            if letters.isalpha():
                word = letters.lower().encode().decode("latin-1").translate(self.byte_letters)
                return [word] if letters == chunk else [word, chunk[len(letters) :]]
        normal = self.library.normalizer.normalize_str(chunk)
        return [part for part, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def ids(self, pieces: list[str]) -> list[tuple[int, ...]]:
        """The token ids of every piece of text."""
        if len(self.known) > CACHE_ENTRIES:
            self.known.clear()
        known, new = self.known, [p for p in pieces if p not in self.known]
        parts = [self.parts(p) for p in new]
        words = self.trie.encode({w for found in parts for w in found})
        for piece, found in zip(new, parts):
            if "<" in piece and any(s in piece for s in self.special):
                known[piece] = tuple(self.library.encode(piece, add_special_tokens=False).ids)
            elif len(found) == 1:
                known[piece] = words[found[0]]
            else:
                known[piece] = tuple([i for w in found for i in words[w]])
        return [known[p] for p in pieces]

    def encode(self, chunks: pa.Array) -> np.ndarray:
        """The token ids of every chunk, each a tuple. Words are looked up in lower case and without
        the commas and points behind them, which are words of their own."""
        lower = pc.utf8_lower(chunks)
        bare = pc.utf8_rtrim(lower, characters=",.")
        plain = pc.and_not(pc.utf8_is_alpha(bare), pc.match_substring_regex(chunks, f"[{UNLIKE_LOWER}]"))
        pieces = pc.if_else(plain, bare, chunks).dictionary_encode()
        found = np.empty(len(pieces.dictionary), object)
        found[:] = self.ids(pieces.dictionary.to_pylist())
        encoded = found[pieces.indices.to_numpy()]
        cut = pc.subtract(pc.binary_length(lower), pc.binary_length(bare)).to_numpy(zero_copy_only=False)
        ended = np.flatnonzero(plain.to_numpy(zero_copy_only=False) & (cut > 0))
        ends = [text[-n:] for text, n in zip(lower.take(pa.array(ended)).to_pylist(), cut[ended].tolist())]
        ids = dict(zip(set(ends), self.ids(list(set(ends)))))
        for row, end in zip(ended.tolist(), ends):
            encoded[row] += ids[end]
        return encoded


@lru_cache(maxsize=1)
def chunk_encoder(tokenizer_json: str) -> ChunkEncoder:
    """One encoder for each Python worker, kept between tasks."""
    return ChunkEncoder(tokenizer_json)


def joined_sha256(parts: np.ndarray) -> str:
    return hashlib.sha256(" ".join(parts).encode()).hexdigest()


def tokenizer_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of docs: id, n_tokens, ids_sha256 (of the decimal ids joined by a space)
    and decoded_sha256 (of the decoded text).

    Null counts as empty and has no tokens. Special tokens written out in a text
    are single tokens, as in the library. Ids may repeat or be null; other columns
    are ignored; an empty table gives an empty result.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer_path))
    id_type = docs.schema[id_column].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(spec.value)
        for batch in slices(batches, limit=ENCODED_BYTES):
            split = words(batch.column("text"))
            found = encoder.encode(split.column)
            counts = np.fromiter(map(len, found), np.int64, len(found))
            # Encoded and decoded form of each distinct chunk; texts join them with a space.
            as_ids = np.array([" ".join(map(str, ids)) for ids in found], object)
            as_text = np.array([" ".join([encoder.token[i] for i in ids]) for ids in found], object)
            ids, texts = as_ids[split.codes], as_text[split.codes]
            spans = list(zip(split.bounds[:-1].tolist(), split.bounds[1:].tolist()))
            columns = [
                batch.column("id"),
                pa.array(split.sums(counts).astype(np.int64)),
                pa.array([joined_sha256(ids[a:b]) for a, b in spans], pa.string()),
                pa.array([joined_sha256(texts[a:b]) for a, b in spans], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return rows.mapInArrow(
        encoded, f"id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    ).withColumnRenamed("id", id_column)
