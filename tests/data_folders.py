"""Where the tests' tables lie."""

import os
from pathlib import Path


def data_dir(name: str) -> str:
    """The folder `name` of the test data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
