import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parents[2]))
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def table(spark):
    """Builds a table of documents. Besides text it has columns with names that operators use themselves."""

    def build(texts, ids=None):
        rows = [(i, t, "x", 1, 2) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, id string, size int, row int")

    return build
