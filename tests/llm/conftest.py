import os

import pytest

ROWS = "doc_id long, text string, lang string, source string, n_chars long, shard string, kept string, spans string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with missing values, repeats, empty and long texts, and columns named like results."""
    texts = [None, "", " \n ", "one two", "é😀 ÀB c" * 3000, "same text again " * 40, "same text again " * 40,
             "a b\tc\r\nd", "x" * 100_000]
    rows = [(i if i % 4 else None, t, "en" if i % 3 else None, "s" if i % 2 else None, None, "x", "y", "z")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[3:5], ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ROWS)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
