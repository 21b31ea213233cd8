"""Token ids of whole text columns, by the tokenizers library."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide.llm.text_batches import gather, words

WORD_END = "</w>"
#: The library keeps some hundred bytes for each token of a call.
WORDS_AT_ONCE = 20_000
#: Letters whose lower case depends on their neighbours or has several characters.
UNLIKE_LOWER = "[Σİ]"


class ColumnTokenizer:
    """Encodes each distinct word of a column once.

    For a tokenizer that lowers case, splits at white space, letters and other characters, and marks the ends of words.
    Nothing is kept between columns, so memory follows the size of one.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        # Plain words need no normalizing and no splitting, which take most of the library's time.
        self.plain = Tokenizer(self.library.model)
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        special = (re.escape(token.content) for token in self.library.get_added_tokens_decoder().values())
        self.special = re.compile(f"({'|'.join(special) or '(?!)'})")
        vocabulary = self.library.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def plain_ids(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of lower-case words of letters, one after another, and how many each has."""
        parts = [np.zeros(0, np.uint32)]
        for start in range(0, len(found), WORDS_AT_ONCE):
            some = [found[start : start + WORDS_AT_ONCE]]
            encoded = self.plain.encode_batch_fast(some, is_pretokenized=True, add_special_tokens=False)[0]
            parts.append(np.array(encoded.ids, np.uint32))
        ids = np.concatenate(parts)
        return ids, np.diff(np.flatnonzero(self.is_last[ids]), prepend=-1)

    def other_ids(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any strings."""
        lists = [e.ids for e in self.library.encode_batch_fast(found, add_special_tokens=False)]
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter(chain.from_iterable(lists), np.uint32, int(counts.sum())), counts

    def encode_distinct(self, found: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of composed strings without white space, one after another, and how many each has.

        A string is a word of letters with the commas and points behind it, or is encoded as it is.
        """
        lower = pc.utf8_lower(found)
        bare = pc.utf8_rtrim(lower, characters=",.")
        usual = pc.and_not(pc.utf8_is_alpha(bare), pc.match_substring_regex(found, UNLIKE_LOWER))
        plain = bare.filter(usual).dictionary_encode()
        others = found.filter(pc.invert(usual)).to_pylist()
        cut = pc.subtract(pc.binary_length(lower), pc.binary_length(bare)).filter(usual).to_numpy(zero_copy_only=False)
        ended = np.flatnonzero(cut)
        ends = [text[-n:] for text, n in zip(lower.filter(usual).take(pa.array(ended)).to_pylist(), cut[ended].tolist())]
        end_codes = {end: code for code, end in enumerate(dict.fromkeys(ends))}
        plain_words = plain.dictionary.to_pylist()
        tables = self.plain_ids(plain_words), self.other_ids(others), self.other_ids(list(end_codes))
        ids, counts = (np.concatenate(arrays) for arrays in zip(*tables))
        counts = np.append(counts, 0)
        # Each string is two entries of the tables; the second is the last one, of no ids, where nothing was cut.
        usual = usual.to_numpy(zero_copy_only=False)
        entries = np.full((len(found), 2), len(counts) - 1)
        entries[~usual, 0] = len(plain_words) + np.arange(len(others))
        second = np.full(len(cut), len(counts) - 1)
        second[ended] = len(plain_words) + len(others) + np.fromiter((end_codes[e] for e in ends), np.int64, len(ends))
        entries[usual] = np.column_stack((plain.indices.to_numpy(), second))
        starts = np.cumsum(counts) - counts
        return ids[gather(starts[entries.ravel()], counts[entries.ravel()])], counts[entries].sum(axis=1)

    def composed(self, text: str | None) -> str | None:
        """The text with letters and accents in one character. Special tokens don't join what follows them."""
        if text is None or text.isascii():
            return text
        return "".join([normalize("NFC", part) for part in self.special.split(text)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the bounds of each text in them. Null has none."""
        split = words(pa.array([self.composed(text) for text in texts.to_pylist()], pa.string()))
        ids, counts = self.encode_distinct(split.column)
        starts = np.cumsum(counts) - counts
        bounds = np.concatenate(([0], np.cumsum(counts[split.codes])))[split.bounds]
        return ids[gather(starts[split.codes], counts[split.codes])], bounds


@lru_cache(maxsize=1)
def column_tokenizer(tokenizer_json: str) -> ColumnTokenizer:
    """One tokenizer for each Python worker, kept between tasks."""
    return ColumnTokenizer(tokenizer_json)
