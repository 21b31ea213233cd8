"""Small matrices summed over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists have equal lengths and no nulls, as one row per list."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def summed(rows: DataFrame, measure: Callable[[pa.Array], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of measure(batch of the only column) over all batches of rows.

    Each task adds up its own batches, Spark adds the tasks' cells, and only
    one matrix reaches the driver.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += measure(batch.column(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"]
        )

    cells = rows.mapInArrow(partial, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.toArrow()
    total = np.zeros(shape[0] * shape[1])
    total[found["cell"].to_numpy()] = found["value"].to_numpy()
    return total.reshape(shape)
