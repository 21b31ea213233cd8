"""Token ids of columns against the tokenizers library. All texts are made up for the test."""

import os

import pyarrow as pa
from tokenizers import Tokenizer

from rowtide.llm.encoding import tokenizer_text
from rowtide.llm.token_ids import ColumnTokenizer

TEXTS = [
    "Plain words, and more words. Plain, words,.",
    "été été, È Straße. ẞ ǅ",
    "İstanbul, ΟΔΟΣ. Kelvin Å. ﬁn.",
    "don't a1b2 x,.y ,. .. A.B. 12,5 日本語。 १२.",
    "<|endoftext|>, a<|endoftext|>b <|endoftext|≯ a≮ ça",
    None,
    "",
    " \n\t",
    "word " * 5000,
]


def test_ids_equal_the_library():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    library.no_truncation()
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    tokenizer = ColumnTokenizer(tokenizer_text(path))
    ids, bounds = tokenizer.encode(pa.array(TEXTS))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected
    ids, bounds = tokenizer.encode(pa.array([], pa.string()))
    assert len(ids) == 0 and bounds.tolist() == [0]
