import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, component_id string, `place.cut` int"


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd(spark):
    """Documents made up for the tests: nulls, blanks, ties, repeated rows, a very long text, and columns with clashing names."""
    long = " ".join(f"word{i % 9973} of the text" for i in range(30_000))
    texts = [None, "", " \n\t", "one", "Hello there, general reader.", "Hello there, general reader.", long, "Überraschung für 日本 readers\x1c!"]
    rows = [(i, t, "en" if i % 2 else None, "web", None, "x", None, i) for i, t in enumerate(texts)]
    rows += [rows[4], (None, "no id", None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
