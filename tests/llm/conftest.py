import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from corpus_texts import SCHEMA, texts


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with null, empty, very long and repeated texts, and columns of clashing names."""
    rows = [(i, t, "en", f"s{(i or 0) % 4}" if i != 7 else None, 0, 1, "x") for i, t in texts()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
