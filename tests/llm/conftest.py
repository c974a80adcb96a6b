from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, shard string, n_shingles string, found string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Small documents made up for the tests, with extra columns whose names the operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, text, "x", "y", "z") for i, text in rows], COLUMNS)

    return make


#: Made-up texts for every operator: null, empty, white space, one word, repeated, very long, non-Latin.
ODD_TEXTS = [None, "", " \n\t ", "word", "word", "ein Übermaß an Wörtern " * 20_000, "日本語 текст ½ _x_\x1c  end  ", "a" * 50_000]


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs([*enumerate(ODD_TEXTS), (0, None), (3, "word"), (None, "word"), (None, None)])


@pytest.fixture(scope="session")
def no_docs(make_docs, odd_docs):
    return odd_docs.limit(0)
