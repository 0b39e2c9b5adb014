import os
from pathlib import Path

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(
        spark,
        [(*row, None, None) for row in EDGE_CASE_ROWS],
        "lang string, source string",
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [], "lang string, source string")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    """Return a data directory with enough labelled documents to evaluate a classifier."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
