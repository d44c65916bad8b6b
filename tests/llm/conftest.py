import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    """Folder of public vocabulary files."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty, blank, repeated and very long ones, a null id, and columns that clash with results."""
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "a text without an id"), (5, "word " * 40_000), (6, "ünï 漢字 😀 x" * 3)]
    return spark.createDataFrame([(i, t, 0.5, "kept", 7) for i, t in rows], "doc_id long, text string, score double, key string, n_words int")
