"""White-space separated words of Arrow text columns as integer codes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 16 << 20


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of up to `limit` bytes of text, which bounds a task's memory.
    A longer text gets a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = total = 0
        for row, size in enumerate(sizes.tolist()):
            if total and total + size > limit:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)


@dataclass
class Words:
    """The words of n texts: codes[bounds[i]:bounds[i + 1]] index the distinct words for text i."""

    bounds: np.ndarray
    codes: np.ndarray
    column: pa.Array

    @cached_property
    def distinct(self) -> list[str]:
        return self.column.to_pylist()

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text the sum over its words of values[code]; values has one row per distinct word."""
        columns = []
        for column in values.reshape(len(values), -1).T:
            running = np.concatenate(([0.0], np.cumsum(column[self.codes])))
            columns.append(running[self.bounds[1:]] - running[self.bounds[:-1]])
        return np.column_stack(columns).reshape(-1, *values.shape[1:])


def words(texts: pa.Array) -> Words:
    """Splits at space, tab, line feed, vertical tab, form feed and carriage return; null has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    bounds = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), coded.dictionary
    bounds = bounds - bounds[0]
    empty = pc.index(distinct, pa.scalar("", distinct.type)).as_py()
    if empty >= 0:  # leading and trailing white space
        real = codes != empty
        bounds = np.concatenate(([0], np.cumsum(real)))[bounds]
        codes = codes[real]
    return Words(bounds, codes, distinct)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run of the given length, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
